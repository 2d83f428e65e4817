"""Jobs that return the staged, intermediate and mart datasets of an extract folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.build import ClaimsBuild
from claimlens.sources import Lake
from claimlens.sources.published import publish_version, read_version, write_version


def stage_beneficiaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed, decoded row per beneficiary from the yearly summary rows."""
    return ClaimsBuild.from_extracts(spark, source_dir).people


def stage_inpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inpatient stays with length of stay and out-of-pocket cost."""
    return ClaimsBuild.from_extracts(spark, source_dir).inpatient


def stage_outpatient_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed outpatient visits with claim duration and out-of-pocket cost."""
    return ClaimsBuild.from_extracts(spark, source_dir).outpatient


def claims_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both claim types stacked into one keyed table with calendar parts and payment ratio."""
    return ClaimsBuild.from_extracts(spark, source_dir).claims


def claims_with_beneficiary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim with demographics, age at claim, age group and risk tier."""
    return ClaimsBuild.from_extracts(spark, source_dir).claims_with_beneficiary


def beneficiaries_enriched(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every person with current age, bands and inpatient and outpatient claim history."""
    return ClaimsBuild.from_extracts(spark, source_dir, as_of).enriched


def providers_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient and outpatient claim counts, payments, patients and stay per provider."""
    return ClaimsBuild.from_extracts(spark, source_dir).providers


def _build_and_publish(spark: SparkSession, source_dir: str, mart: str, as_of, lake: Lake | None,
                       fmt: str) -> DataFrame:
    lake = lake or Lake.for_source(spark, source_dir)
    build = ClaimsBuild.from_ingest(spark, source_dir, lake, as_of, fmt)
    version = write_version({mart: build.mart(mart)}, lake.built(mart))
    publish_version(spark, lake.built(mart), version)
    return read_version(spark, lake.built(mart), version, mart)


def build_claims_summary_mart(spark: SparkSession, source_dir: str, lake: Lake | None = None,
                              fmt: str = "parquet") -> DataFrame:
    """Raw extracts to the published monthly claims mart (volume and spend by month and segment)."""
    return _build_and_publish(spark, source_dir, "claims_summary", None, lake, fmt)


def build_beneficiary_outcomes_mart(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                                    lake: Lake | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw extracts to the published population outcomes mart."""
    return _build_and_publish(spark, source_dir, "beneficiary_outcomes", as_of, lake, fmt)


def build_provider_performance_mart(spark: SparkSession, source_dir: str, lake: Lake | None = None,
                                    fmt: str = "parquet") -> DataFrame:
    """Raw extracts to the published provider scorecard."""
    return _build_and_publish(spark, source_dir, "provider_performance", None, lake, fmt)


def build_condition_analysis_mart(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                                  lake: Lake | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw extracts to the published chronic-condition cost mart."""
    return _build_and_publish(spark, source_dir, "condition_analysis", as_of, lake, fmt)
