"""Reshaping helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def explode_rows(df: DataFrame, keep: Sequence[str], rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows.

    ``rows`` lists, per output row, the new columns as expressions over the
    input row; every entry must give the same names in the same order. Used to
    unpivot already-aggregated results (one ``Generate`` node, no self-union).
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows]
    names = list(rows[0].keys())
    exploded = df.select(*[F.col(k) for k in keep], F.explode(F.array(*structs)).alias(_ROW))
    return exploded.select(*keep, *[F.col(f"{_ROW}.{n}").alias(n) for n in names])


def attach_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: its size
    is one row whatever the data volume.
    """
    key = "__single_row_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(single.withColumn(key, F.lit(1))), key).drop(key)
