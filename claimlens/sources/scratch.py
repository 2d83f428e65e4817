"""Intermediate tables in the folder that a cluster's executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.lake import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder, deleted when the session's JVM ends."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read files instead of computing their input again, and a lost
    executor costs no more than reading those files once more.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
