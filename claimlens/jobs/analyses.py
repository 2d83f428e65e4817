"""Analysis jobs over an extract folder (no tables written)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import analyses as A
from claimlens.plans import benchmarks, histories
from claimlens.plans.build import ClaimsBuild


def _build(spark: SparkSession, source_dir: str, as_of=None) -> ClaimsBuild:
    return ClaimsBuild.from_extracts(spark, source_dir, as_of)


def condition_cost_impact(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Prevalence, cost and stay difference of each chronic condition over everyone."""
    return A.condition_cost_impact(_build(spark, source_dir, as_of).enriched)


def condition_cost_drivers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Conditions ranked by prevalence, cost of the affected and total excess cost."""
    return A.condition_cost_drivers(A.condition_cost_impact(_build(spark, source_dir, as_of).enriched))


def risk_tier_validation(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Payment per claim, conditions, mortality and cost multiple per risk tier."""
    return A.risk_tier_validation(_build(spark, source_dir, as_of).enriched)


def high_burden_segments(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                         k: int = 10) -> DataFrame:
    """Top k demographic and risk segments by mean payment per person."""
    return A.high_burden_segments(_build(spark, source_dir, as_of).enriched, k)


def provider_stay_outliers(spark: SparkSession, source_dir: str, factor: float = 1.5) -> DataFrame:
    """Providers whose mean stay is at least ``factor`` times the cohort mean."""
    return A.provider_stay_outliers(_build(spark, source_dir).provider_performance, factor)


def beneficiary_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose yearly rows disagree on identifying attributes."""
    return A.beneficiary_attribute_conflicts(_build(spark, source_dir).raw_beneficiaries)


def condition_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of chronic conditions: joint counts, lift and overlap."""
    return A.condition_cooccurrence(_build(spark, source_dir).people)


def cost_concentration_deciles(spark: SparkSession, source_dir: str,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Share of claim payments carried by each tenth of people, costliest first."""
    return A.cost_concentration_deciles(_build(spark, source_dir, as_of).enriched)


def drg_cost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient volume, cost and stay per diagnosis related group."""
    return A.drg_cost_summary(_build(spark, source_dir).inpatient)


def attending_physician_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, patients, providers and payments per attending physician."""
    return A.attending_physician_summary(_build(spark, source_dir).claims)


def claim_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar table spanning the claim dates."""
    return A.claim_date_dimension(_build(spark, source_dir).claims)


def provider_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly claims, patients and payments per provider and claim type."""
    return A.provider_monthly_trend(_build(spark, source_dir).claims)


def provider_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change in each provider's claim volume."""
    return A.provider_yearly_growth(_build(spark, source_dir).claims)


def state_claims_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims by state, claim type and year with subtotals and a grand total."""
    return A.state_claims_rollup(_build(spark, source_dir).claims_with_beneficiary)


def monthly_spend_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and cumulative claims and payments per claim type."""
    return A.monthly_spend_running_total(_build(spark, source_dir).claims)


def payment_percentiles_by_claim_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact payment percentiles per claim type and year."""
    return A.payment_percentiles_by_claim_type(_build(spark, source_dir).claims)


def diagnosis_code_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis code frequency by claim type."""
    b = _build(spark, source_dir)
    return A.diagnosis_code_frequency(b.raw_inpatient, b.raw_outpatient)


def procedure_code_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure code frequency by claim type and code family."""
    b = _build(spark, source_dir)
    return A.procedure_code_frequency(b.raw_inpatient, b.raw_outpatient)


def inpatient_readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays followed by another admission within 30 days of discharge."""
    return A.inpatient_readmissions_30d(_build(spark, source_dir).inpatient)


def provider_payment_outliers(spark: SparkSession, source_dir: str, min_claims: int = 30,
                              threshold: float = 3.0) -> DataFrame:
    """Providers whose mean payment lies far above peers of the same claim type."""
    return A.provider_payment_outliers(_build(spark, source_dir).claims, min_claims, threshold)


def top_cost_beneficiaries_by_state(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                                    k: int = 10) -> DataFrame:
    """The k costliest people of each state."""
    return A.top_cost_beneficiaries_by_state(_build(spark, source_dir, as_of).enriched, k)


def provider_state_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider share of each state's claims, ranked within the state."""
    return A.provider_state_market_share(_build(spark, source_dir).claims_with_beneficiary)


def consolidated_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per claim: repeats dropped, segments added up."""
    b = _build(spark, source_dir)
    return histories.consolidated_claims(b.inpatient, b.outpatient)


def inpatient_episode_costs(spark: SparkSession, source_dir: str, window_days: int = 90) -> DataFrame:
    """Cost of hospital stays with all care up to ``window_days`` after discharge."""
    b = _build(spark, source_dir)
    return histories.inpatient_episode_costs(b.inpatient, b.outpatient, window_days)


def risk_adjusted_provider_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's payments and stays against those expected for its patient mix."""
    return benchmarks.risk_adjusted_provider_benchmark(_build(spark, source_dir).claims_with_beneficiary)


def prospective_cost_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2010-01-01") -> DataFrame:
    """Each person's forecast payments for the year from ``cutoff`` on, beside what was paid."""
    build = _build(spark, source_dir)
    return benchmarks.prospective_cost_forecast(build.people, build.claims, cutoff)
