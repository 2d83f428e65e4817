"""The 40-check data-quality suite over one consistent build.

Checks never alter datasets. Row-level checks on the same dataset share a
single aggregate (one pass per dataset); uniqueness checks are group-bys and
the raw relationship checks are anti joins. Only publishing reads statuses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.domain import (
    AGE_GROUP_VALUES,
    GENDER_VALUES,
    INPATIENT,
    OUTPATIENT,
    RISK_TIER_VALUES,
    SIZE_TIER_VALUES,
)
from claimlens.operators import checks
from claimlens.operators.reshape import explode_rows
from claimlens.plans.build import ClaimsBuild
from claimlens.plans.intermediate import as_of_column

WARN = "warn"
ERROR = "error"

# Declared not-null checks: (dataset, column), in report order.
NOT_NULL_CHECKS = (
    ("raw_beneficiaries", "beneficiary_id"),
    ("raw_inpatient_claims", "claim_id"),
    ("raw_inpatient_claims", "beneficiary_id"),
    ("raw_outpatient_claims", "claim_id"),
    ("raw_outpatient_claims", "beneficiary_id"),
    ("stage_beneficiaries", "beneficiary_id"),
    ("stage_beneficiaries", "birth_date"),
    ("stage_inpatient_claims", "claim_id"),
    ("stage_inpatient_claims", "beneficiary_id"),
    ("stage_outpatient_claims", "claim_id"),
    ("stage_outpatient_claims", "beneficiary_id"),
    ("claims_combined", "claim_key"),
    ("claims_with_beneficiary", "claim_key"),
    ("beneficiaries_enriched", "beneficiary_id"),
    ("providers_summary", "provider_id"),
    ("claims_summary", "total_claims"),
    ("beneficiary_outcomes", "total_beneficiaries"),
    ("provider_performance", "provider_id"),
    ("condition_analysis", "condition_name"),
)

# Declared uniqueness checks.
UNIQUE_CHECKS = (
    ("stage_beneficiaries", "beneficiary_id"),
    ("claims_combined", "claim_key"),
    ("claims_with_beneficiary", "claim_key"),
    ("beneficiaries_enriched", "beneficiary_id"),
    ("providers_summary", "provider_id"),
    ("provider_performance", "provider_id"),
)

# Declared accepted-value checks.
ACCEPTED_VALUE_CHECKS = (
    ("stage_beneficiaries", "gender", GENDER_VALUES),
    ("stage_inpatient_claims", "claim_type", (INPATIENT,)),
    ("stage_outpatient_claims", "claim_type", (OUTPATIENT,)),
    ("claims_combined", "claim_type", (INPATIENT, OUTPATIENT)),
    ("claims_with_beneficiary", "age_group", AGE_GROUP_VALUES),
    ("claims_with_beneficiary", "risk_tier", RISK_TIER_VALUES),
    ("provider_performance", "provider_size_tier", SIZE_TIER_VALUES),
)

RELATIONSHIP_CHECKS = (
    ("raw_inpatient_claims", "beneficiary_id"),
    ("raw_outpatient_claims", "beneficiary_id"),
)

# Custom row checks with their severity, in report order.
ROW_CHECKS = (
    ("future_claim_dates", ERROR),
    ("negative_claim_payments", WARN),
    ("discharge_before_admission", ERROR),
    ("implausible_age_at_claim", ERROR),
    ("payment_ratio_above_one", WARN),
    ("orphan_claims", ERROR),
)


def datasets_of(build: ClaimsBuild) -> dict[str, DataFrame]:
    """Every checked dataset of a build, by the name the checks use."""
    return {
        "raw_beneficiaries": build.raw_beneficiaries,
        "raw_inpatient_claims": build.raw_inpatient,
        "raw_outpatient_claims": build.raw_outpatient,
        "stage_beneficiaries": build.people,
        "stage_inpatient_claims": build.inpatient,
        "stage_outpatient_claims": build.outpatient,
        "claims_combined": build.claims,
        "claims_with_beneficiary": build.claims_with_beneficiary,
        "beneficiaries_enriched": build.enriched,
        "providers_summary": build.providers,
        "claims_summary": build.claims_summary,
        "beneficiary_outcomes": build.beneficiary_outcomes,
        "provider_performance": build.provider_performance,
        "condition_analysis": build.condition_analysis,
    }


# ---- the six row checks, as violating rows -------------------------------------------------

def row_failures(as_of: dt.date | str | None = None) -> dict[str, Column]:
    """What marks a violating row in the checks that need no other table."""
    age = F.col("age_at_claim")
    return {
        "future_claim_dates": F.col("claim_from_date") > as_of_column(as_of),
        "negative_claim_payments": F.col("claim_payment_amount") < 0,
        "discharge_before_admission": F.col("discharge_date") < F.col("admission_date"),
        "implausible_age_at_claim": (age < 0) | (age > 125),
        "payment_ratio_above_one": F.col("medicare_payment_ratio") > 1,
    }


def future_claim_dates(claims: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Error: claims dated after ``as_of`` (NULL dates pass)."""
    return claims.where(row_failures(as_of)["future_claim_dates"]).select(
        "claim_id", "claim_type", "claim_from_date")


def negative_claim_payments(claims: DataFrame) -> DataFrame:
    """Warning: claims with a negative program payment."""
    return claims.where(row_failures()["negative_claim_payments"]).select("claim_id", "claim_type", "claim_payment_amount")


def discharge_before_admission(inpatient: DataFrame) -> DataFrame:
    """Error: stays discharged before they were admitted."""
    return inpatient.where(row_failures()["discharge_before_admission"]).select(
        "claim_id", "admission_date", "discharge_date", "length_of_stay_days")


def implausible_age_at_claim(claims_with_people: DataFrame) -> DataFrame:
    """Error: age at claim below 0 or above 125 (0, 125 and NULL pass)."""
    return claims_with_people.where(row_failures()["implausible_age_at_claim"]).select("claim_id", "beneficiary_id", "age_at_claim")


def payment_ratio_above_one(claims: DataFrame) -> DataFrame:
    """Warning: the rounded primary-payer to program-payment ratio exceeds 1."""
    return claims.where(row_failures()["payment_ratio_above_one"]).select(
        "claim_id", "claim_type", "claim_payment_amount", "primary_payer_paid_amount", "medicare_payment_ratio")


def orphan_claims(claims: DataFrame, people: DataFrame) -> DataFrame:
    """Error: claims whose person is missing from the staged people (exact id match)."""
    return checks.relationship_violations(claims, "beneficiary_id", people, "beneficiary_id").select(
        "claim_id", "claim_type", "beneficiary_id")


def raw_claim_relationship_violations(build: ClaimsBuild) -> DataFrame:
    """Raw claim rows whose non-NULL person id is absent from the raw beneficiaries."""
    parts = []
    for kind, raw in ((INPATIENT, build.raw_inpatient), (OUTPATIENT, build.raw_outpatient)):
        bad = checks.relationship_violations(raw, "beneficiary_id", build.raw_beneficiaries, "beneficiary_id")
        parts.append(bad.select(F.lit(kind).alias("claim_type"), "claim_id", "beneficiary_id"))
    return parts[0].unionByName(parts[1])


# ---- declared checks as listings -------------------------------------------------------------

def not_null_report(build: ClaimsBuild) -> DataFrame:
    """``dataset, column_name, violations`` for the 19 not-null checks (zeros included)."""
    return _declared_counts(build, [(d, c, F.count_if(F.col(c).isNull())) for d, c in NOT_NULL_CHECKS])


def unique_key_violations(build: ClaimsBuild) -> DataFrame:
    """Every repeated non-NULL key value of the six uniqueness checks, with its count."""
    data = datasets_of(build)
    parts = [
        checks.unique_violations(data[d], c).select(F.lit(d).alias("dataset"), F.lit(c).alias("column_name"),
                                                      "value", "occurrences")
        for d, c in UNIQUE_CHECKS
    ]
    return _union(parts)


def accepted_value_violations(build: ClaimsBuild) -> DataFrame:
    """Every value outside its accepted list in the seven label checks, with its count."""
    data = datasets_of(build)
    parts = [
        checks.accepted_value_violations(data[d], c, vals).select(
            F.lit(d).alias("dataset"), F.lit(c).alias("column_name"), "value", "occurrences")
        for d, c, vals in ACCEPTED_VALUE_CHECKS
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _declared_counts(build: ClaimsBuild, specs) -> DataFrame:
    """Evaluate count checks with one aggregate per dataset, then list them as rows."""
    data = datasets_of(build)
    by_dataset: dict[str, list] = {}
    for dataset, column, expr in specs:
        by_dataset.setdefault(dataset, []).append((column, expr))
    parts = []
    for dataset, items in by_dataset.items():
        agg = data[dataset].agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, e) in enumerate(items)])
        rows = [{"dataset": F.lit(dataset), "column_name": F.lit(col), "violations": F.col(f"c{i}")}
                for i, (col, _) in enumerate(items)]
        parts.append(explode_rows(agg, [], rows))
    return _union(parts)


def quality_report(build: ClaimsBuild, severities: Mapping[str, str] | None = None) -> DataFrame:
    """``check_name, severity, violations, status`` for all 40 checks.

    ``severities`` sets checks, by their name in the report, to ``error`` or
    ``warn``; the others keep their own severity.

    Violations count rows for not-null, relationship and row checks and
    distinct offending values for uniqueness and accepted-value checks.
    """
    chosen = dict(severities or {})
    if not set(chosen.values()) <= {WARN, ERROR}:
        raise ValueError(f"severities are {ERROR!r} or {WARN!r}")
    data = datasets_of(build)
    counts: dict[str, list[tuple[str, str, Column]]] = {}

    def add(dataset: str, name: str, severity: str, expr: Column) -> None:
        counts.setdefault(dataset, []).append((name, chosen.pop(name, severity), expr))

    def listed(count: DataFrame, name: str) -> DataFrame:
        return count.select(F.lit(name).alias("check_name"), F.lit(chosen.pop(name, ERROR)).alias("severity"), "violations")

    for d, c in NOT_NULL_CHECKS:
        add(d, f"not_null:{d}.{c}", ERROR, F.count_if(F.col(c).isNull()))
    severity, fails = dict(ROW_CHECKS), row_failures(build.as_of)
    for d, name in (("claims_combined", "future_claim_dates"), ("claims_combined", "negative_claim_payments"),
                    ("stage_inpatient_claims", "discharge_before_admission"), ("claims_with_beneficiary", "implausible_age_at_claim"),
                    ("claims_combined", "payment_ratio_above_one")):
        add(d, name, severity[name], F.count_if(fails[name]))
    # Staged claims always carry a person id, so after the left join a NULL
    # person id marks exactly the claims whose person is missing.
    add("claims_with_beneficiary", "orphan_claims", ERROR, F.count_if(F.col("beneficiary_id").isNull()))

    parts = []
    for dataset, items in counts.items():
        agg = data[dataset].agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, _, e) in enumerate(items)])
        rows = [{"check_name": F.lit(n), "severity": F.lit(s), "violations": F.col(f"c{i}")}
                for i, (n, s, _) in enumerate(items)]
        parts.append(explode_rows(agg, [], rows))
    for d, c in UNIQUE_CHECKS:
        n = checks.unique_violations(data[d], c).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(listed(n, f"unique:{d}.{c}"))
    for d, c, vals in ACCEPTED_VALUE_CHECKS:
        # A filtered group-by per label column keeps the row-check aggregates above
        # free of set-valued buffers (and inside whole-stage code generation).
        n = checks.accepted_value_violations(data[d], c, vals).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(listed(n, f"accepted_values:{d}.{c}"))
    for d, c in RELATIONSHIP_CHECKS:
        bad = checks.relationship_violations(data[d], c, build.raw_beneficiaries, "beneficiary_id")
        parts.append(listed(bad.agg(F.count(F.lit(1)).alias("violations")), f"relationships:{d}.{c}"))
    if chosen:
        raise ValueError(f"no such checks: {', '.join(sorted(chosen))}")
    report = _union(parts)
    return report.withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    ).select("check_name", "severity", "violations", "status")
