"""Boundary values of the column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.functions import (
    age_group,
    flag_is_set,
    parse_date,
    parse_money,
    parse_whole_number,
    provider_size_tier,
    rate_half_up,
    risk_tier,
    surrogate_key,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_date(spark):
    values = ["20080229", "20090229", "2008011", "200801011", "2008-01-01", "00000000", "", " 20080115", None]
    got = [r[0] for r in one_column(spark, values).select(parse_date(F.col("v"))).collect()]
    assert got == [dt.date(2008, 2, 29)] + [None] * 8


def test_parse_money(spark):
    values = ["1.005", "1e3", " 12.345 ", "1,000", "$5", "abc", "12345678901234567", "-40.00"]
    got = [r[0] for r in one_column(spark, values).select(parse_money(F.col("v"))).collect()]
    assert got == [Decimal("1.01"), Decimal("1000.00"), Decimal("12.35"), None, None, None, None, Decimal("-40.00")]


def test_parse_whole_number(spark):
    got = [r[0] for r in one_column(spark, ["12.5", "-12.5", "4.0", "x", "12"]).select(
        parse_whole_number(F.col("v"))).collect()]
    assert got == [13, -13, 4, None, 12]


def test_rate_half_up(spark):
    df = spark.createDataFrame([(23, 160), (41, 40), (1, 0), (-41, 40), (2, 3), (None, 3)], "n long, d long")
    pct = [r[0] for r in df.select(rate_half_up(F.col("n"), F.col("d"), 100)).collect()]
    ratio = [r[0] for r in df.select(rate_half_up(F.col("n"), F.col("d"))).collect()]
    assert pct == [14.38, 102.5, None, -102.5, 66.67, None]
    assert ratio == [0.14, 1.03, None, -1.03, 0.67, None]


def test_flags(spark):
    got = [r[0] for r in one_column(spark, ["1", "2", "Y", None, " 1"]).select(flag_is_set(F.col("v"))).collect()]
    assert got == [True, False, False, False, False]


def test_age_groups(spark):
    ages = [-1, 17, 18, 44, 45, 64, 65, 79, 80, None]
    got = [r[0] for r in one_column(spark, ages, "int").select(age_group(F.col("v"))).collect()]
    assert got == ["Pediatric (0-17)", "Pediatric (0-17)", "Adult (18-44)", "Adult (18-44)", "Middle-Aged (45-64)",
                   "Middle-Aged (45-64)", "Senior (65-79)", "Senior (65-79)", "Elderly (80+)", "Unknown"]


def test_risk_tiers(spark):
    got = [r[0] for r in one_column(spark, [0, 1, 2, 3, 5, 6, 11, None], "int").select(
        risk_tier(F.col("v"))).collect()]
    assert got == ["Low Risk", "Moderate Risk", "Moderate Risk", "High Risk", "High Risk", "Very High Risk",
                   "Very High Risk", "Unknown"]


def test_provider_size_tiers(spark):
    got = [r[0] for r in one_column(spark, [99, 100, 999, 1000, 9999, 10000], "long").select(
        provider_size_tier(F.col("v"))).collect()]
    assert got == ["Micro", "Small", "Small", "Medium", "Medium", "Large"]


def test_surrogate_key(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit("C1"), F.lit("inpatient"), F.to_date(F.lit("2008-01-01"))).alias("a"),
        surrogate_key(F.lit("C3"), F.lit("inpatient"), F.lit(None).cast("date")).alias("b"),
    ).first()
    assert row.a == "3e88bdae01d94254ac3ad7028284660d"
    assert row.b == "4ee39bafcf8cc1207220b6f9fd05ea49"
