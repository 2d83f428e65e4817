"""Relational building blocks reused by the datasets, checks and analyses."""

from claimlens.operators.dedup import keep_first_per_key
from claimlens.operators.reshape import explode_rows

__all__ = ["explode_rows", "keep_first_per_key"]
