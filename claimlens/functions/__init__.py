"""Column expressions shared by every dataset (all JVM-side, codegen friendly)."""

from claimlens.functions.parsing import parse_date, parse_money, parse_whole_number, null_tokens
from claimlens.functions.labels import (
    age_group,
    decode,
    flag_is_set,
    provider_size_tier,
    risk_tier,
)
from claimlens.functions.arith import (
    days_between,
    mean,
    null_safe_total,
    payment_ratio,
    rate_half_up,
    surrogate_key,
    years_between,
)

__all__ = [
    "age_group",
    "days_between",
    "decode",
    "flag_is_set",
    "mean",
    "null_safe_total",
    "null_tokens",
    "parse_date",
    "parse_money",
    "parse_whole_number",
    "payment_ratio",
    "provider_size_tier",
    "rate_half_up",
    "risk_tier",
    "surrogate_key",
    "years_between",
]
