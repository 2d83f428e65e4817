"""Approximate aggregates and sampling with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the HLL sketch's register count: 4096 registers give about 1.6%
# relative standard error (a 10% bound is six standard errors), and a group's
# state never exceeds a few kilobytes.
DISTINCT_LG_K = 12
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Distinct count estimated with a DataSketches HLL sketch, as a double.

    Small groups keep an exact list of hashed ids, so their count is exact
    (a register-only HyperLogLog can undercount a group of a few ids when two
    share a register); large groups switch to the fixed-size sketch. NULLs are
    ignored, so an all-NULL group estimates 0. The sketches are mergeable.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_quantiles(c: Column | str, probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Greenwald-Khanna quantiles: each result is an input value of near rank ``q * n``."""
    return F.percentile_approx(c, list(probabilities), accuracy)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; same seed and rows, same sample.

    The draw depends on a row's values alone, not on files or partitions.
    Repeated rows are counted, and each copy has a draw of its own.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    draw = lambda copy: F.pmod(F.xxhash64(F.lit(seed), copy, *df.columns), F.lit(1 << 30)) < int(fraction * (1 << 30))
    kept = F.filter(F.sequence(F.lit(1).cast("long"), F.col("_copies")), draw)
    return counted.withColumn("_copy", F.explode(kept)).select(*df.columns)
