"""Staging: typed, decoded and deduplicated versions of the raw extracts.

Inputs are raw extract rows as text (see ``claimlens.sources``). Bad text
becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.domain import (
    BENEFICIARY_HEADERS,
    CONDITIONS_SOURCE_ORDER,
    GENDER_LABELS,
    INPATIENT,
    OUTPATIENT,
    RACE_LABELS,
)
from claimlens.functions import (
    days_between,
    decode,
    flag_is_set,
    null_safe_total,
    parse_date,
    parse_money,
    parse_whole_number,
)
from claimlens.operators import keep_first_per_key

OUT_OF_POCKET = "decimal(20,2)"
RAW_BENEFICIARY_COLUMNS = tuple(BENEFICIARY_HEADERS.values())


def beneficiary_survivor_order():
    """Greatest raw birth date text first (NULL last), then the other raw columns ascending, NULL last."""
    others = [c for c in RAW_BENEFICIARY_COLUMNS if c not in ("beneficiary_id", "birth_date")]
    return [F.col("birth_date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]


def type_beneficiaries(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed person columns from raw rows (no deduplication), then the columns ``kept`` as they are."""
    b = F.col
    flags = [flag_is_set(b(c.flag)).alias(c.has) for c in CONDITIONS_SOURCE_ORDER]
    condition_count = sum((flag_is_set(b(c.flag)).cast("int") for c in CONDITIONS_SOURCE_ORDER), F.lit(0))
    money = {
        "inpatient_reimbursement": parse_money(b("inpatient_reimbursement")),
        "outpatient_reimbursement": parse_money(b("outpatient_reimbursement")),
        "carrier_reimbursement": parse_money(b("carrier_reimbursement")),
    }
    return raw.select(
        b("beneficiary_id"),
        parse_date(b("birth_date")).alias("birth_date"),
        parse_date(b("death_date")).alias("death_date"),
        decode(b("gender_code"), GENDER_LABELS).alias("gender"),
        decode(b("race_code"), RACE_LABELS).alias("race"),
        b("state_code"),
        b("county_code"),
        b("esrd_indicator"),
        parse_whole_number(b("hi_coverage_months")).alias("hi_coverage_months"),
        parse_whole_number(b("smi_coverage_months")).alias("smi_coverage_months"),
        parse_whole_number(b("hmo_coverage_months")).alias("hmo_coverage_months"),
        parse_whole_number(b("part_d_coverage_months")).alias("part_d_coverage_months"),
        *flags,
        condition_count.cast("int").alias("total_chronic_conditions"),
        # Deceased follows the raw text, so an unparseable death date still counts.
        b("death_date").isNotNull().alias("is_deceased"),
        *[expr.alias(name) for name, expr in money.items()],
        null_safe_total(list(money.values()), OUT_OF_POCKET).alias("total_reimbursement"),
        *kept,
    )


def stage_beneficiaries(raw: DataFrame, recency: str | None = None) -> DataFrame:
    """One typed row per beneficiary from yearly raw rows.

    Rows without an id are dropped; the survivor of each id has the greatest
    raw birth-date text, ties broken by the other raw columns ascending. Where
    the rows carry a year, ``recency`` names its column and the latest year wins.
    """
    newest = [F.col(recency).desc_nulls_last()] if recency else []
    kept = keep_first_per_key(raw.where(F.col("beneficiary_id").isNotNull()), ["beneficiary_id"],
                              newest + beneficiary_survivor_order())
    return type_beneficiaries(kept)


def _claim_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("claim_id").isNotNull() & F.col("beneficiary_id").isNotNull())


def stage_inpatient(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed inpatient stays with length of stay and out-of-pocket cost, then the columns ``kept`` as they are."""
    b = F.col
    admission = parse_date(b("admission_date"))
    discharge = parse_date(b("discharge_date"))
    deductible = parse_money(b("inpatient_deductible_amount"))
    coinsurance = parse_money(b("coinsurance_amount"))
    return _claim_rows(raw).select(
        b("claim_id"),
        b("beneficiary_id"),
        b("segment"),
        parse_date(b("claim_from_date")).alias("claim_from_date"),
        parse_date(b("claim_thru_date")).alias("claim_thru_date"),
        admission.alias("admission_date"),
        discharge.alias("discharge_date"),
        days_between(admission, discharge).cast("int").alias("length_of_stay_days"),
        b("provider_id"),
        b("attending_physician_npi"),
        b("operating_physician_npi"),
        b("other_physician_npi"),
        b("admitting_diagnosis_code"),
        b("drg_code"),
        parse_money(b("claim_payment_amount")).alias("claim_payment_amount"),
        parse_money(b("primary_payer_paid_amount")).alias("primary_payer_paid_amount"),
        deductible.alias("inpatient_deductible_amount"),
        coinsurance.alias("coinsurance_amount"),
        parse_money(b("per_diem_amount")).alias("per_diem_amount"),
        parse_whole_number(b("utilization_day_count")).alias("utilization_day_count"),
        # The blood deductible is not part of the inpatient out-of-pocket cost.
        null_safe_total([deductible, coinsurance], OUT_OF_POCKET).alias("beneficiary_out_of_pocket"),
        F.lit(INPATIENT).alias("claim_type"),
        *kept,
    )


def stage_outpatient(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed outpatient visits with claim duration and out-of-pocket cost, then the columns ``kept`` as they are."""
    b = F.col
    start = parse_date(b("claim_from_date"))
    end = parse_date(b("claim_thru_date"))
    deductible = parse_money(b("part_b_deductible_amount"))
    coinsurance = parse_money(b("part_b_coinsurance_amount"))
    blood = parse_money(b("blood_deductible_amount"))
    return _claim_rows(raw).select(
        b("claim_id"),
        b("beneficiary_id"),
        b("segment"),
        start.alias("claim_from_date"),
        end.alias("claim_thru_date"),
        days_between(start, end).cast("int").alias("claim_duration_days"),
        b("provider_id"),
        b("attending_physician_npi"),
        b("operating_physician_npi"),
        b("other_physician_npi"),
        parse_money(b("claim_payment_amount")).alias("claim_payment_amount"),
        parse_money(b("primary_payer_paid_amount")).alias("primary_payer_paid_amount"),
        deductible.alias("part_b_deductible_amount"),
        coinsurance.alias("part_b_coinsurance_amount"),
        blood.alias("blood_deductible_amount"),
        null_safe_total([deductible, coinsurance, blood], OUT_OF_POCKET).alias("beneficiary_out_of_pocket"),
        F.lit(OUTPATIENT).alias("claim_type"),
        *kept,
    )
