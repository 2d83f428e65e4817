"""Intermediate datasets: one keyed claims table, claims with demographics,
people with claim history, and providers with both claim types side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.domain import CONDITIONS_REPORT_ORDER, INPATIENT, OUTPATIENT
from claimlens.functions import age_group, mean, payment_ratio, risk_tier, surrogate_key, years_between

TOTAL = "decimal(38,2)"

CLAIMS_COMBINED_COLUMNS = (
    "claim_key", "claim_id", "beneficiary_id", "claim_type", "claim_from_date", "claim_thru_date",
    "claim_year", "claim_month", "provider_id", "attending_physician_npi", "primary_diagnosis_code",
    "drg_code", "duration_days", "claim_payment_amount", "primary_payer_paid_amount",
    "beneficiary_out_of_pocket", "part_b_deductible_amount", "medicare_payment_ratio",
)

PERSON_COLUMNS = (
    "beneficiary_id", "gender", "race", "state_code", "birth_date", "death_date", "is_deceased",
    "total_chronic_conditions", "total_reimbursement",
) + tuple(c.has for c in CONDITIONS_REPORT_ORDER)


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The reference date as a column; ``None`` means the run date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _align(staged: DataFrame, duration: str, diagnosis: Column, drg: Column, part_b: Column, *kept: str) -> DataFrame:
    b = F.col
    return staged.select(
        surrogate_key(b("claim_id"), b("claim_type"), b("claim_from_date")).alias("claim_key"),
        b("claim_id"),
        b("beneficiary_id"),
        b("claim_type"),
        b("claim_from_date"),
        b("claim_thru_date"),
        F.year("claim_from_date").alias("claim_year"),
        F.month("claim_from_date").alias("claim_month"),
        b("provider_id"),
        b("attending_physician_npi"),
        diagnosis.alias("primary_diagnosis_code"),
        drg.alias("drg_code"),
        b(duration).alias("duration_days"),
        b("claim_payment_amount"),
        b("primary_payer_paid_amount"),
        b("beneficiary_out_of_pocket"),
        part_b.cast("decimal(18,2)").alias("part_b_deductible_amount"),
        payment_ratio(b("primary_payer_paid_amount"), b("claim_payment_amount")).alias("medicare_payment_ratio"),
        *kept,
    )


def keyed_inpatient(inpatient: DataFrame, *kept: str) -> DataFrame:
    """Staged inpatient claims in the columns of the keyed claims table, then the columns ``kept``."""
    return _align(inpatient, "length_of_stay_days", F.col("admitting_diagnosis_code"), F.col("drg_code"), F.lit(None), *kept)


def keyed_outpatient(outpatient: DataFrame, *kept: str) -> DataFrame:
    """Staged outpatient claims in the columns of the keyed claims table, then the columns ``kept``."""
    none = F.lit(None).cast("string")
    return _align(outpatient, "claim_duration_days", none, none, F.col("part_b_deductible_amount"), *kept)


def claims_combined(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Staged inpatient and outpatient claims stacked into one keyed table (repeats kept)."""
    return keyed_inpatient(inpatient).unionByName(keyed_outpatient(outpatient))


def claims_with_beneficiary(claims: DataFrame, people: DataFrame) -> DataFrame:
    """Every claim with its person's demographics, age at claim, age group and risk tier.

    A left join keeps claims of unknown people; their person columns, the
    beneficiary id included, are NULL. The people side is not broadcast by
    force: it grows with the data, and adaptive execution picks the strategy.
    """
    c = claims.alias("c")
    p = people.select(*PERSON_COLUMNS).alias("p")
    joined = c.join(p, F.col("c.beneficiary_id") == F.col("p.beneficiary_id"), "left")
    claim_cols = [
        "claim_key", "claim_id", "claim_type", "claim_from_date", "claim_thru_date", "claim_year",
        "claim_month", "provider_id", "attending_physician_npi", "primary_diagnosis_code", "drg_code",
        "duration_days", "claim_payment_amount", "primary_payer_paid_amount", "beneficiary_out_of_pocket",
        "medicare_payment_ratio",
    ]
    age = years_between(F.col("p.birth_date"), F.col("c.claim_from_date")).cast("int")
    return joined.select(
        *[F.col(f"c.{n}") for n in claim_cols],
        *[F.col(f"p.{n}") for n in PERSON_COLUMNS],
        age.alias("age_at_claim"),
        age_group(age).alias("age_group"),
        risk_tier(F.col("p.total_chronic_conditions")).alias("risk_tier"),
    )


def inpatient_history(inpatient: DataFrame) -> DataFrame:
    """Per person: stays, payments, stay lengths and first and last claim date."""
    return inpatient.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("total_inpatient_claims"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_inpatient_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_inpatient_payment"),
        F.avg("length_of_stay_days").alias("avg_length_of_stay"),
        F.max("length_of_stay_days").alias("max_length_of_stay"),
        F.min("claim_from_date").alias("first_inpatient_date"),
        F.max("claim_from_date").alias("last_inpatient_date"),
    )


def outpatient_history(outpatient: DataFrame) -> DataFrame:
    """Per person: visits, payments and first and last claim date."""
    return outpatient.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("total_outpatient_claims"),
        F.sum("claim_payment_amount").cast(TOTAL).alias("total_outpatient_payments"),
        mean(F.col("claim_payment_amount")).alias("avg_outpatient_payment"),
        F.min("claim_from_date").alias("first_outpatient_date"),
        F.max("claim_from_date").alias("last_outpatient_date"),
    )


def _zero(c: str, dtype: str | None = None) -> Column:
    zero = F.lit(0).cast(dtype) if dtype else F.lit(0)
    out = F.coalesce(F.col(c), zero)
    return (out.cast(dtype) if dtype else out).alias(c)


def enrich_people(people: DataFrame, ip_history: DataFrame, op_history: DataFrame,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Join per-person histories to people; measures zero-filled, dates left NULL."""
    age = years_between(F.col("birth_date"), as_of_column(as_of)).cast("int")
    joined = people.join(ip_history, "beneficiary_id", "left").join(op_history, "beneficiary_id", "left")
    ip_claims = F.coalesce(F.col("total_inpatient_claims"), F.lit(0).cast("bigint"))
    op_claims = F.coalesce(F.col("total_outpatient_claims"), F.lit(0).cast("bigint"))
    ip_paid = F.coalesce(F.col("total_inpatient_payments"), F.lit(0).cast(TOTAL))
    op_paid = F.coalesce(F.col("total_outpatient_payments"), F.lit(0).cast(TOTAL))
    return joined.select(
        "beneficiary_id", "birth_date", "death_date", "gender", "race", "state_code", "is_deceased",
        "total_chronic_conditions", "total_reimbursement", *[c.has for c in CONDITIONS_REPORT_ORDER],
        age.alias("current_age"),
        age_group(age).alias("age_group"),
        risk_tier(F.col("total_chronic_conditions")).alias("risk_tier"),
        _zero("total_inpatient_claims", "bigint"),
        _zero("total_inpatient_payments", TOTAL),
        _zero("avg_inpatient_payment", "double"),
        _zero("avg_length_of_stay", "double"),
        _zero("max_length_of_stay", "int"),
        "first_inpatient_date",
        "last_inpatient_date",
        _zero("total_outpatient_claims", "bigint"),
        _zero("total_outpatient_payments", TOTAL),
        _zero("avg_outpatient_payment", "double"),
        "first_outpatient_date",
        "last_outpatient_date",
        (ip_claims + op_claims).alias("total_claims"),
        (ip_paid + op_paid).cast(TOTAL).alias("total_claim_payments"),
    )


def beneficiaries_enriched(people: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """Every staged person with current age, bands and claim history.

    Histories are aggregated before the join (partial aggregation absorbs
    heavily repeated people), so both joins are one-row-per-person.
    """
    return enrich_people(people, inpatient_history(inpatient), outpatient_history(outpatient), as_of)


def _provider_side(claims: DataFrame, kind: str, prefix: str, with_stay: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias(f"{prefix}_claim_count"),
        F.sum("claim_payment_amount").cast(TOTAL).alias(f"{prefix}_total_payments"),
        mean(F.col("claim_payment_amount")).alias(f"{prefix}_avg_payment"),
        F.count_distinct("beneficiary_id").alias(f"{prefix}_unique_patients"),
    ]
    if with_stay:
        aggs.insert(3, F.avg("duration_days").alias("avg_length_of_stay"))
    return claims.where(F.col("claim_type") == kind).groupBy("provider_id").agg(*aggs)


def providers_summary(claims: DataFrame) -> DataFrame:
    """Inpatient and outpatient totals per provider, side by side.

    The two rollups meet in a full outer join on provider id; a NULL provider
    never matches, so each claim type can contribute its own NULL-provider row.
    Patients seen in both settings count on both sides.
    """
    ip = _provider_side(claims, INPATIENT, "inpatient", True)
    op = _provider_side(claims, OUTPATIENT, "outpatient", False)
    joined = ip.alias("i").join(op.alias("o"), F.col("i.provider_id") == F.col("o.provider_id"), "full")
    z = {
        n: F.coalesce(F.col(n), F.lit(0).cast(t))
        for n, t in (
            ("inpatient_claim_count", "bigint"), ("inpatient_total_payments", TOTAL),
            ("inpatient_avg_payment", "double"), ("avg_length_of_stay", "double"),
            ("inpatient_unique_patients", "bigint"), ("outpatient_claim_count", "bigint"),
            ("outpatient_total_payments", TOTAL), ("outpatient_avg_payment", "double"),
            ("outpatient_unique_patients", "bigint"),
        )
    }
    return joined.select(
        F.coalesce(F.col("i.provider_id"), F.col("o.provider_id")).alias("provider_id"),
        *[z[n].alias(n) for n in z],
        (z["inpatient_claim_count"] + z["outpatient_claim_count"]).alias("total_claim_count"),
        (z["inpatient_total_payments"] + z["outpatient_total_payments"]).cast(TOTAL).alias("total_payments"),
        (z["inpatient_unique_patients"] + z["outpatient_unique_patients"]).alias("total_unique_patients"),
    )
