"""Parsing of extract text into typed values; bad text becomes NULL, never an error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.domain import MISSING_TOKENS

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """A SQL identifier for a column name."""
    return "`" + name.replace("`", "``") + "`"


def null_tokens_sql(name: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """SQL text of :func:`null_tokens` for a named column.

    Built as one SQL expression because wide extracts need it on every column
    and expression strings cost one JVM call per ``select``.
    """
    q = quote_name(name)
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {q} IN ({listed}) THEN NULL ELSE {q} END"


def null_tokens(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text equals a missing-value token exactly, else the text unchanged."""
    if isinstance(c, str):
        return F.expr(null_tokens_sql(c, tokens))
    return F.when(~c.isin(*tokens), c)


def parse_date(c: Column | str) -> Column:
    """Exactly eight digits forming a valid ``yyyyMMdd`` date, else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_money(c: Column | str) -> Column:
    """Decimal text (spaces and exponent allowed) to ``decimal(18,2)``, half-up to cents.

    NULL when the text is not a number or needs more than 16 integer digits.
    """
    return _col(c).try_cast(MONEY)


def parse_whole_number(c: Column | str) -> Column:
    """Parse as money, then round half up to a whole number (``12.5`` -> 13)."""
    return F.round(parse_money(c), 0).cast("bigint")
