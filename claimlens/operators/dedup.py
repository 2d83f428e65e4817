"""Keep one row per key by an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    Written as ``row_number() == 1`` so Catalyst plans a partial
    ``WindowGroupLimit`` on the map side: each task forwards at most one row per
    key, which keeps a heavily repeated key from landing whole on one reducer.
    The ordering must be total for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
