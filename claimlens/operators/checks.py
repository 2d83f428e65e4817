"""Generic data checks. A check returns its violating rows; it passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once: ``value, occurrences``.

    A plain group-by: partial aggregation collapses repeats of a hot value on
    the map side before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_value_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact match): ``value, occurrences``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field`` (anti join)."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )
