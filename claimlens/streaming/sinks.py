"""Idempotent batch writers used by ``foreachBatch`` sinks.

``write_batch_partition`` appends a micro-batch as its own ``_batch_id``
partition; replaying the batch after a restart overwrites that partition.
Tables that batches update by key are in :mod:`claimlens.sources.keyed_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch_id"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0)


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append ``batch`` as partition ``_batch_id=batch_id`` (replays replace it)."""
    (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH)
