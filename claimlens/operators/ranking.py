"""Global row positions without funnelling rows through one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MID = "__mid"
_PART = "__part"
_OFFSET = "__offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row under a total ``order``.

    A global ``row_number()`` window would move every row into one partition.
    Instead the rows are range-partitioned and sorted (``orderBy``), each row
    gets its partition index and in-partition index, and per-partition row
    counts (one row per partition) give each partition's starting offset. The
    sorted rows are checkpointed to the shared checkpoint folder first, so both
    uses see the same partitioning.
    """
    from claimlens.sources.lake import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(_MID), _LOCAL_BITS)
    sizes = sorted_rows.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running sum over that tiny frame is cheap.
    offsets = sizes.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET),
    ).fillna(0, [_OFFSET])
    local = F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = sorted_rows.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
    return joined.withColumn(name, F.col(_OFFSET) + local + F.lit(1)).drop(_MID, _PART, _OFFSET)
