"""Arithmetic helpers: NULL-safe totals, exact means, half-up rates and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.domain import KEY_NULL_PLACEHOLDER

WHOLE = "decimal(38,0)"


def null_safe_total(cols: Sequence[Column], dtype: str | None = None) -> Column:
    """Sum of the columns with NULL counted as 0."""
    out = None
    for c in cols:
        term = F.coalesce(c, F.lit(0))
        out = term if out is None else out + term
    return out.cast(dtype) if dtype else out


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in days; negative allowed, NULL if either is NULL."""
    return F.datediff(end, start)


def years_between(birth: Column, at: Column) -> Column:
    """Calendar-year difference (not whole years lived): ``year(at) - year(birth)``."""
    return F.year(at) - F.year(birth)


def mean(c: Column) -> Column:
    """Mean as a double from the exact sum; NULL when no value is present.

    Summing decimals exactly and dividing once keeps the result independent of
    how rows are partitioned.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def _whole(c: Column, scale: int) -> Column:
    """Unscaled integer of a value with at most ``scale`` decimal places."""
    return (c.cast("decimal(38,%d)" % scale) * F.lit(10**scale)).cast(WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole decimals.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient is an exact
    integer whatever scale Spark gives the division.
    """
    return ((a - a % b) / b).cast(WHOLE)


def rate_half_up(num: Column, den: Column, factor: int = 1, places: int = 2, num_scale: int = 0,
                 den_scale: int = 0) -> Column:
    """``round(factor * num / den, places)``, half away from zero, from the exact value.

    ``num`` and ``den`` are whole numbers or decimals with at most ``num_scale`` /
    ``den_scale`` places. Working on unscaled integers avoids the double rounding
    of a fixed-scale decimal quotient. NULL when ``den`` is 0 or either is NULL.
    """
    n = (_whole(num, num_scale) * F.lit(factor * 10**places * 10**den_scale)).cast(WHOLE)
    d = (_whole(den, den_scale) * F.lit(10**num_scale)).cast(WHOLE)
    two_d = (F.abs(d) * F.lit(2)).cast(WHOLE)
    units = _floor_div((F.abs(n) * F.lit(2) + F.abs(d)).cast(WHOLE), two_d)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def payment_ratio(paid: Column, total: Column) -> Column:
    """``paid / total`` half-up to 4 places when ``total > 0``, else NULL; may exceed 1."""
    return F.when(total > 0, F.round(paid / total, 4)).cast("double")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts use a placeholder."""
    texts = [F.coalesce(p.cast("string"), F.lit(KEY_NULL_PLACEHOLDER)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
