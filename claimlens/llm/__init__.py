"""Operators that prepare documents for training language models.

Each module holds one operator over Spark DataFrames and a job of
``(spark, folder)`` that applies it to a whole table: exact, near-duplicate,
repeated-passage and boilerplate-line removal, toxicity scores, licence
detection, token encoding, token files, sequence packing, nearest-neighbour
search, near-equal embeddings, filter audits and dataset manifests. Nothing outside this package imports it.
"""
