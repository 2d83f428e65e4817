"""Session settings sized from the input volume.

Shuffle partitions are sized so each holds about ``target_partition_bytes``
of the largest shuffle (the claims with their people), file splits stay large
enough to keep task counts sane on big inputs, and adaptive execution is on so
partitions are coalesced, skewed join partitions split and small join sides
broadcast only after their size is measured at runtime.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MB = 1024 * 1024
# Staged, joined claim rows are wider than their text extract; size the shuffle for that.
SHUFFLE_EXPANSION = 1.5


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a metadata call on the file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def recommended_settings(total_bytes: int, cores: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a build over ``total_bytes`` of extracts on ``cores`` executor cores."""
    partitions = max(2 * cores, math.ceil(total_bytes * SHUFFLE_EXPANSION / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
    }


@contextmanager
def tuned_for_input(spark: SparkSession, source_dir: str, target_partition_bytes: int = 256 * MB) -> Iterator[dict[str, str]]:
    """Apply :func:`recommended_settings` for ``source_dir`` inside the block, keeping anything set at launch."""
    launch = spark.sparkContext.getConf()
    settings = recommended_settings(input_bytes(spark, source_dir), spark.sparkContext.defaultParallelism,
                                    target_partition_bytes)
    applied = {key: value for key, value in settings.items() if not launch.contains(key)}
    before = {key: spark.conf.get(key, None) for key in applied}
    try:
        for key, value in applied.items():
            spark.conf.set(key, value)
        yield applied
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
