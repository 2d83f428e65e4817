"""Hand-worked answers for a tiny input with every trap in it."""

from decimal import Decimal

import pytest

from claimlens.plans import quality
from tests.golden import golden_build


@pytest.fixture(scope="module")
def build(spark):
    return golden_build(spark)


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_people(build):
    people = by(build.people.collect(), "beneficiary_id")
    assert set(people) == {"B1", "B2", "B3", "B4"}
    assert people["B1"].gender == "Female" and people["B1"].total_chronic_conditions == 3
    assert people["B2"].is_deceased and people["B2"].death_date is None
    assert people["B3"].birth_date is None and people["B3"].gender == "Unknown" and people["B3"].race == "Unknown"


def test_staged_claims(build):
    stays = by(build.inpatient.collect(), "claim_id")
    assert [stays[c].length_of_stay_days for c in ("C1", "C2", "C3")] == [4, -2, None]
    assert [stays[c].beneficiary_out_of_pocket for c in ("C1", "C2", "C3")] == [Decimal("100.00"), 0, 0]
    visits = by(build.outpatient.collect(), "claim_id")
    assert [visits[c].claim_duration_days for c in ("C1", "C4", "C5")] == [0, 2, 0]
    assert [visits[c].beneficiary_out_of_pocket for c in ("C1", "C4", "C5")] == [Decimal("35.00"), 0, 0]


def test_combined_claims(build):
    rows = {(r.claim_type, r.claim_id): r for r in build.claims.collect()}
    assert len(rows) == 6
    ratios = [rows[k].medicare_payment_ratio for k in (
        ("inpatient", "C1"), ("inpatient", "C2"), ("inpatient", "C3"), ("outpatient", "C1"), ("outpatient", "C4"),
        ("outpatient", "C5"))]
    assert ratios == [0.25, None, None, 3.0, 0.0, None]
    assert rows[("inpatient", "C1")].claim_key == "3e88bdae01d94254ac3ad7028284660d"
    assert rows[("inpatient", "C3")].claim_key == "4ee39bafcf8cc1207220b6f9fd05ea49"


def test_claims_with_people(build):
    rows = {(r.claim_type, r.claim_id): r for r in build.claims_with_beneficiary.collect()}
    ages = [rows[k].age_at_claim for k in (
        ("inpatient", "C1"), ("inpatient", "C2"), ("inpatient", "C3"), ("outpatient", "C1"), ("outpatient", "C4"),
        ("outpatient", "C5"))]
    assert ages == [65, 80, None, 65, 79, 170]
    orphan = rows[("inpatient", "C3")]
    assert orphan.beneficiary_id is None and orphan.gender is None
    assert orphan.age_group == "Unknown" and orphan.risk_tier == "Unknown"


def test_enriched_people(build):
    people = by(build.enriched.collect(), "beneficiary_id")
    got = {k: (p.total_claims, p.total_claim_payments, p.avg_length_of_stay, p.current_age) for k, p in people.items()}
    assert got == {
        "B1": (2, Decimal("1100.00"), 4.0, 68),
        "B2": (3, Decimal("-150.00"), -2.0, 82),
        "B3": (0, Decimal("0.00"), 0.0, None),
        "B4": (0, Decimal("0.00"), 0.0, 71),
    }


def test_providers(build):
    rows = build.providers.collect()
    assert len(rows) == 4
    p1 = [r for r in rows if r.provider_id == "P1"][0]
    assert (p1.total_claim_count, p1.total_payments, p1.total_unique_patients) == (3, Decimal("1150.00"), 3)
    p2 = [r for r in rows if r.provider_id == "P2"][0]
    assert (p2.total_claim_count, p2.total_payments, p2.total_unique_patients) == (1, Decimal("0.00"), 1)
    assert sum(1 for r in rows if r.provider_id is None) == 2


def test_marts(build):
    summary = build.claims_summary.collect()
    assert len(summary) == 5 and all(r.total_claims == 1 for r in summary)
    outcomes = build.beneficiary_outcomes.collect()
    assert len(outcomes) == 4
    assert sorted(r.mortality_rate_pct for r in outcomes) == [0.0, 0.0, 0.0, 100.0]
    perf = by(build.provider_performance.collect(), "provider_id")
    p1 = perf["P1"]
    assert (p1.revenue_per_patient, p1.claims_per_patient, p1.senior_patients) == (383.33, 1.0, 2)
    assert p1.avg_patient_age == pytest.approx(69.666667, abs=1e-6)
    assert (p1.high_risk_patient_rate_pct, p1.provider_size_tier) == (33.33, "Micro")
    p2 = perf["P2"]
    assert p2.senior_patients == 0 and p2.avg_patient_age is None
    nulls = [r for r in build.provider_performance.collect() if r.provider_id is None]
    assert len(nulls) == 2 and all(r.senior_patients is None and r.years_active is None for r in nulls)
    conditions = build.condition_analysis.collect()
    assert len(conditions) == 33
    target = [r for r in conditions if (r.age_group, r.gender, r.race) == ("Senior (65-79)", "Female", "White")
              and r.condition_name in ("Diabetes", "CHF", "COPD")]
    assert len(target) == 3
    assert all(r.condition_prevalence_pct == 50.0 and r.avg_cost_impact == 1100.0 for r in target)
    assert sum(1 for r in conditions if r.avg_cost_impact is None) == 30


def test_quality_report(build):
    report = by(quality.quality_report(build).collect(), "check_name")
    assert len(report) == 40
    assert report["not_null:raw_beneficiaries.beneficiary_id"].violations == 1
    assert report["not_null:stage_beneficiaries.birth_date"].violations == 1
    assert report["not_null:providers_summary.provider_id"].violations == 2
    assert report["not_null:provider_performance.provider_id"].violations == 2
    assert report["relationships:raw_inpatient_claims.beneficiary_id"].violations == 1
    assert report["relationships:raw_outpatient_claims.beneficiary_id"].status == "pass"
    for name in ("future_claim_dates", "negative_claim_payments", "discharge_before_admission",
                 "implausible_age_at_claim", "payment_ratio_above_one", "orphan_claims"):
        assert report[name].violations == 1, name
    assert report["negative_claim_payments"].status == "warn"
    assert report["payment_ratio_above_one"].status == "warn"
    assert report["orphan_claims"].status == "error"
    assert report["unique:claims_combined.claim_key"].status == "pass"


def test_row_checks_name_the_right_claims(build):
    assert [r.claim_id for r in quality.future_claim_dates(build.claims, "2011-01-01").collect()] == ["C5"]
    assert [r.claim_id for r in quality.negative_claim_payments(build.claims).collect()] == ["C2"]
    assert [r.claim_id for r in quality.discharge_before_admission(build.inpatient).collect()] == ["C2"]
    assert [r.claim_id for r in quality.implausible_age_at_claim(build.claims_with_beneficiary).collect()] == ["C5"]
    assert [(r.claim_type, r.claim_id) for r in quality.payment_ratio_above_one(build.claims).collect()] == [
        ("outpatient", "C1")]
    assert [r.claim_id for r in quality.orphan_claims(build.claims, build.people).collect()] == ["C3"]


def test_datasets_are_queryable_as_views(spark, build):
    from claimlens.plans.build import register_views

    names = register_views(build, "golden_")
    assert "golden_claims_combined" in names and len(names) == 14
    assert spark.sql("SELECT count(*) FROM golden_claims_combined").first()[0] == 6
    assert spark.sql("SELECT count(*) FROM golden_condition_analysis").first()[0] == 33
