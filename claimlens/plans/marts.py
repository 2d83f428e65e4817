"""The four reporting marts: monthly claims, population outcomes, provider
scorecard and chronic-condition cost analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.domain import CONDITIONS_REPORT_ORDER, RATED_CONDITIONS
from claimlens.functions import mean, provider_size_tier, rate_half_up
from claimlens.operators import explode_rows

TOTAL = "decimal(38,2)"

CLAIMS_SUMMARY_KEYS = (
    "claim_year", "claim_month", "claim_month_start", "claim_type", "age_group", "risk_tier", "gender",
    "race", "state_code",
)
OUTCOME_KEYS = ("age_group", "gender", "race", "state_code", "risk_tier")
CONDITION_SEGMENT_KEYS = ("age_group", "gender", "race")


def _ratio_mean(ratio: Column) -> Column:
    # Ratios carry 4 decimals; averaging them as decimals keeps the mean exact.
    return mean(ratio.cast("decimal(18,4)"))


def claims_summary_keyed(claims: DataFrame) -> DataFrame:
    """Dated claims with the monthly mart's grouping keys."""
    return claims.where(F.col("claim_from_date").isNotNull()).withColumn(
        "claim_month_start", F.trunc("claim_from_date", "month")
    )


def claims_summary(claims: DataFrame) -> DataFrame:
    """Monthly volume and spend by claim type and demographic segment.

    Input is ``claims_with_beneficiary``. Distinct patient and provider counts
    are exact; claims of unknown people add no patient.
    """
    return claims_summary_keyed(claims).groupBy(*CLAIMS_SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_distinct("beneficiary_id").alias("unique_patients"),
        F.count_distinct("provider_id").alias("unique_providers"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_medicare_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_medicare_payment"),
        F.min("claim_payment_amount").alias("min_claim_payment"),
        F.max("claim_payment_amount").alias("max_claim_payment"),
        F.sum("beneficiary_out_of_pocket").cast(TOTAL).alias("total_beneficiary_out_of_pocket"),
        mean(F.col("beneficiary_out_of_pocket")).alias("avg_beneficiary_out_of_pocket"),
        F.sum("primary_payer_paid_amount").cast(TOTAL).alias("total_primary_payer_paid"),
        F.avg("duration_days").alias("avg_duration_days"),
        F.max("duration_days").alias("max_duration_days"),
        _ratio_mean(F.col("medicare_payment_ratio")).alias("avg_medicare_payment_ratio"),
    )


def beneficiary_outcomes(people: DataFrame) -> DataFrame:
    """Mortality, prevalence, use and cost per demographic and risk segment.

    Input is ``beneficiaries_enriched``.
    """
    counts = {c.stem: F.count_if(F.col(c.has)).alias(f"{c.stem}_count") for c in CONDITIONS_REPORT_ORDER}
    agg = people.groupBy(*OUTCOME_KEYS).agg(
        F.count(F.lit(1)).alias("total_beneficiaries"),
        F.count_if(F.col("is_deceased")).alias("deceased_count"),
        F.count_if(F.col("total_claims") > 0).alias("beneficiaries_with_claims"),
        *counts.values(),
        F.avg("total_chronic_conditions").alias("avg_chronic_conditions"),
        F.max("total_chronic_conditions").alias("max_chronic_conditions"),
        F.avg("total_claims").alias("avg_claims_per_beneficiary"),
        F.avg("total_inpatient_claims").alias("avg_inpatient_claims"),
        F.avg("total_outpatient_claims").alias("avg_outpatient_claims"),
        F.sum("total_claims").alias("total_claims"),
        F.sum("total_claim_payments").cast(TOTAL).alias("total_payments"),
        mean(F.col("total_claim_payments")).alias("avg_payments_per_beneficiary"),
        F.avg("avg_length_of_stay").alias("avg_length_of_stay"),
        F.max("max_length_of_stay").alias("max_length_of_stay"),
    )
    total = F.col("total_beneficiaries")
    return agg.select(
        *OUTCOME_KEYS,
        "total_beneficiaries",
        "deceased_count",
        "beneficiaries_with_claims",
        rate_half_up(F.col("deceased_count"), total, 100).alias("mortality_rate_pct"),
        *[f"{c.stem}_count" for c in CONDITIONS_REPORT_ORDER],
        *[rate_half_up(F.col(f"{s}_count"), total, 100).alias(f"{s}_rate_pct") for s in RATED_CONDITIONS],
        "avg_chronic_conditions", "max_chronic_conditions", "avg_claims_per_beneficiary",
        "avg_inpatient_claims", "avg_outpatient_claims", "total_claims", "total_payments",
        "avg_payments_per_beneficiary", "avg_length_of_stay", "max_length_of_stay",
    )


def provider_patient_mix(claims: DataFrame) -> DataFrame:
    """Claim-weighted patient age and condition count, distinct patients by segment, active years.

    Two aggregation levels replace six distinct counts: first one row per
    provider and person (spreading large providers over many tasks), then one
    row per provider. Active years are a separate distinct count joined on
    the provider (both sides have one row per provider).
    """
    per_person = claims.groupBy("provider_id", "beneficiary_id").agg(
        F.sum("age_at_claim").alias("age_sum"),
        F.count("age_at_claim").alias("age_n"),
        F.sum("total_chronic_conditions").alias("cc_sum"),
        F.count("total_chronic_conditions").alias("cc_n"),
        F.max((F.col("age_group") == "Senior (65-79)").cast("int")).alias("senior"),
        F.max((F.col("age_group") == "Elderly (80+)").cast("int")).alias("elderly"),
        F.max((F.col("risk_tier") == "High Risk").cast("int")).alias("high_risk"),
        F.max((F.col("risk_tier") == "Very High Risk").cast("int")).alias("very_high_risk"),
        F.max((F.col("gender") == "Female").cast("int")).alias("female"),
        F.max((F.col("gender") == "Male").cast("int")).alias("male"),
    )
    known = F.col("beneficiary_id").isNotNull()

    def patients(flag: str) -> Column:
        return F.count_if(known & (F.col(flag) == 1)).alias(f"{flag}_patients")

    mix = per_person.groupBy("provider_id").agg(
        F.try_divide(F.sum("age_sum").cast("double"), F.sum("age_n").cast("double")).alias("avg_patient_age"),
        F.try_divide(F.sum("cc_sum").cast("double"), F.sum("cc_n").cast("double")).alias(
            "avg_patient_chronic_conditions"),
        patients("senior"), patients("elderly"), patients("high_risk"), patients("very_high_risk"),
        patients("female"), patients("male"),
    )
    years = claims.groupBy("provider_id").agg(F.count_distinct("claim_year").alias("years_active"))
    return mix.join(years, "provider_id")


def provider_performance(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Provider scorecard: ``providers_summary`` plus per-patient rates, patient mix and size tier.

    ``claims`` is ``claims_with_beneficiary``. Rows with a NULL provider id get
    NULL mix columns, as NULL never equals NULL in the join.
    """
    mix = provider_patient_mix(claims.where(F.col("provider_id").isNotNull()))
    p = providers.alias("p")
    joined = p.join(mix.alias("m"), F.col("p.provider_id") == F.col("m.provider_id"), "left")
    patients = F.col("p.total_unique_patients")
    return joined.select(
        F.col("p.provider_id").alias("provider_id"),
        "total_claim_count", "inpatient_claim_count", "outpatient_claim_count",
        "total_unique_patients", "inpatient_unique_patients", "outpatient_unique_patients",
        "total_payments", "inpatient_total_payments", "outpatient_total_payments",
        "inpatient_avg_payment", "outpatient_avg_payment",
        rate_half_up(F.col("total_payments"), patients, 1, 2, num_scale=2).alias("revenue_per_patient"),
        rate_half_up(F.col("total_claim_count"), patients).alias("claims_per_patient"),
        "avg_length_of_stay",
        "avg_patient_age", "avg_patient_chronic_conditions",
        "senior_patients", "elderly_patients", "high_risk_patients", "very_high_risk_patients",
        "female_patients", "male_patients", "years_active",
        rate_half_up(F.col("high_risk_patients") + F.col("very_high_risk_patients"), patients, 100).alias(
            "high_risk_patient_rate_pct"),
        provider_size_tier(F.col("total_claim_count")).alias("provider_size_tier"),
    )


def condition_side_aggregates(people: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per group: for each condition, counts and sums over people with and without it.

    One pass over people; the eleven-way unpivot happens afterwards on the
    aggregated rows, so people are never multiplied by eleven. Counts and the
    exact (decimal and integer) sums of the "without" side are group totals
    minus the "with" side, which keeps the aggregate narrow enough for
    whole-stage code generation; stay means are summed per side as doubles.
    """
    pay = F.col("total_claim_payments")
    claims = F.col("total_claims")
    los = F.col("avg_length_of_stay")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(pay).alias("all_pay"), F.sum(claims).alias("all_claims")]
    for c in CONDITIONS_REPORT_ORDER:
        has = F.col(c.has)
        aggs += [
            F.count_if(has).alias(f"{c.stem}_w_n"),
            F.sum(F.when(has, pay)).alias(f"{c.stem}_w_pay"),
            F.sum(F.when(has, claims)).alias(f"{c.stem}_w_claims"),
            F.sum(F.when(has, los)).alias(f"{c.stem}_w_los"),
            F.sum(F.when(~has, los)).alias(f"{c.stem}_wo_los"),
        ]
    grouped = people.groupBy(*keys) if keys else people
    agg = grouped.agg(*aggs)
    derived = []
    for c in CONDITIONS_REPORT_ORDER:
        w_n = F.col(f"{c.stem}_w_n")
        derived += [
            (F.col("n") - w_n).alias(f"{c.stem}_wo_n"),
            (F.col("all_pay") - F.coalesce(F.col(f"{c.stem}_w_pay"), F.lit(0))).alias(f"{c.stem}_wo_pay"),
            (F.col("all_claims") - F.coalesce(F.col(f"{c.stem}_w_claims"), F.lit(0))).alias(f"{c.stem}_wo_claims"),
        ]
    return agg.select("*", *derived)


def _side_mean(stem: str, side: str, measure: str) -> Column:
    return F.try_divide(F.col(f"{stem}_{side}_{measure}").cast("double"), F.col(f"{stem}_{side}_n").cast("double"))


def condition_analysis(people: DataFrame) -> DataFrame:
    """Prevalence and the cost, claims and stay of people with against without each condition.

    Input is ``beneficiaries_enriched``; one row per condition and age, gender
    and race segment.
    """
    agg = condition_side_aggregates(people, CONDITION_SEGMENT_KEYS)
    rows = []
    for c in CONDITIONS_REPORT_ORDER:
        with_pay, without_pay = _side_mean(c.stem, "w", "pay"), _side_mean(c.stem, "wo", "pay")
        rows.append({
            "condition_name": F.lit(c.label),
            "total_beneficiaries": F.col("n"),
            "beneficiaries_with_condition": F.col(f"{c.stem}_w_n"),
            "beneficiaries_without_condition": F.col(f"{c.stem}_wo_n"),
            "condition_prevalence_pct": rate_half_up(F.col(f"{c.stem}_w_n"), F.col("n"), 100),
            "avg_payments_with_condition": with_pay,
            "avg_payments_without_condition": without_pay,
            "avg_cost_impact": with_pay - without_pay,
            "avg_claims_with_condition": _side_mean(c.stem, "w", "claims"),
            "avg_claims_without_condition": _side_mean(c.stem, "wo", "claims"),
            "avg_los_with_condition": _side_mean(c.stem, "w", "los"),
            "avg_los_without_condition": _side_mean(c.stem, "wo", "los"),
        })
    out = explode_rows(agg, list(CONDITION_SEGMENT_KEYS), rows)
    return out.select("condition_name", *CONDITION_SEGMENT_KEYS, *list(rows[0].keys())[1:])
