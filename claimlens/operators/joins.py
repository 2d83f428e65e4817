"""Joins that stay balanced when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.sources.scratch import stored


def join_per_key(rows: DataFrame, per_key: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with a table of one row per key that was aggregated from a large one.

    Adaptive execution deals the rows of a frequent key to several tasks, but
    not while the other side is still being aggregated by that key in the same
    stage. So that side is stored first. Both sides are merged at every size.
    """
    return rows.join(stored(per_key, "per-key").hint("merge"), on, how)
