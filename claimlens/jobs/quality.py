"""Data-quality jobs over one consistent build of an extract folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import quality
from claimlens.plans.build import ClaimsBuild


def _build(spark: SparkSession, source_dir: str, as_of=None) -> ClaimsBuild:
    return ClaimsBuild.from_extracts(spark, source_dir, as_of)


def _materialized(spark: SparkSession, source_dir: str, as_of=None) -> ClaimsBuild:
    """A build whose staged and intermediate datasets are written once and read from there."""
    build = _build(spark, source_dir, as_of)
    build.materialize()
    return build


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violating row counts of the 19 declared not-null checks, zeros included (one shared build)."""
    return quality.not_null_report(_materialized(spark, source_dir))


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values of the six declared uniqueness checks."""
    return quality.unique_key_violations(_build(spark, source_dir))


def accepted_value_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label values outside their accepted lists."""
    return quality.accepted_value_violations(_build(spark, source_dir))


def raw_claim_relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw claim rows whose person id is missing from the raw beneficiaries."""
    return quality.raw_claim_relationship_violations(_build(spark, source_dir))


def future_claim_dates(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Error check: claims dated after ``as_of`` (default: the run date)."""
    return quality.future_claim_dates(_build(spark, source_dir).claims, as_of)


def negative_claim_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warning check: claims with a negative program payment."""
    return quality.negative_claim_payments(_build(spark, source_dir).claims)


def discharge_before_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error check: stays discharged before admission."""
    return quality.discharge_before_admission(_build(spark, source_dir).inpatient)


def implausible_age_at_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error check: age at claim outside 0 to 125."""
    return quality.implausible_age_at_claim(_build(spark, source_dir).claims_with_beneficiary)


def payment_ratio_above_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warning check: primary-payer ratio above 1."""
    return quality.payment_ratio_above_one(_build(spark, source_dir).claims)


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error check: claims whose person is not among the staged people."""
    b = _build(spark, source_dir)
    return quality.orphan_claims(b.claims, b.people)


def quality_report(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """All 40 checks with violation counts and pass, warn or error status.

    The datasets several checks read are written once, so every check sees one
    consistent build.
    """
    return quality.quality_report(_materialized(spark, source_dir, as_of))
