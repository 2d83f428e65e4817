"""Decodes and banding of codes, ages and counts into report labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.domain import AGE_BANDS, PROVIDER_SIZE_TIERS, RISK_TIERS, UNKNOWN


def decode(c: Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Exact-match code decode; any other value, NULL included, gives ``default``."""
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, label) if out is None else out.when(c == code, label)
    return out.otherwise(default)


def flag_is_set(c: Column) -> Column:
    """``'1'`` is true; anything else, NULL included, is false."""
    return c.eqNullSafe("1")


def _band(value: Column, bands: Sequence[tuple[str, int | None, int | None]], null_label: str | None) -> Column:
    out = None
    for label, lo, hi in bands:
        if lo is None:
            cond = value <= hi
        elif hi is None:
            cond = value >= lo
        else:
            cond = value.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(null_label) if null_label is not None else out


def age_group(age: Column) -> Column:
    """Five age bands (below 18 includes negatives); NULL age is ``Unknown``."""
    return _band(age, AGE_BANDS, UNKNOWN)


def risk_tier(condition_count: Column) -> Column:
    """Risk tier by chronic-condition count; NULL is ``Unknown``."""
    return _band(condition_count, RISK_TIERS, UNKNOWN)


def provider_size_tier(claim_count: Column) -> Column:
    """Large, Medium, Small or Micro by total claim count (NULL counts as Micro)."""
    return _band(claim_count, PROVIDER_SIZE_TIERS, "Micro")
