"""claimlens: Medicare-style claims analytics on Spark.

The package turns three raw text extracts (yearly beneficiary summaries,
inpatient stays and outpatient visits) into typed staging datasets, keyed
intermediate datasets and four reporting marts, and runs data-quality checks
and analyses over them. Every step is a function from DataFrames to a
DataFrame, so Catalyst plans a whole build as one query.

Layout:

* ``functions``  column expressions: parsing, labels, rounding, keys
* ``sources``    extract discovery, text ingest and raw-table writes
* ``operators``  reusable relational building blocks (dedup, unpivot, checks,
                 graph walks, sketches, least squares)
* ``plans``      the datasets: staging, intermediate, marts, analyses, quality
* ``streaming``  incremental versions of the staging, mart and upsert jobs
* ``jobs``       entry points taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
