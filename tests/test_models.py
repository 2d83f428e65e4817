"""Models scored on held-out people, exact labels and brute-force statistics."""

import statistics
from bisect import bisect_left, bisect_right

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimlens.plans import models
from claimlens.plans.build import ClaimsBuild


@pytest.fixture(scope="module")
def build(spark, sf01):
    return ClaimsBuild.from_extracts(spark, sf01, "2011-01-01")


def test_high_cost_model_beats_chance_on_held_out_people(build):
    scored = models.high_cost_risk_model(build.enriched)
    n = build.enriched.count()
    assert scored.count() == n
    assert scored.where(F.col("actual")).count() == n // 10
    held_out = scored.where(F.col("split") == "test").select(
        F.col("actual").cast("double").alias("label"), F.col("risk_score").alias("rawPrediction"))
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out) > 0.65


def test_mortality_model_scores_everyone(build):
    scored = models.mortality_risk_model(build.enriched)
    rows = scored.collect()
    assert len(rows) == build.enriched.count()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}


def test_clusters_cover_everyone_once(build):
    out = models.beneficiary_cost_clusters(build.enriched, k=4)
    rows = out.collect()
    assert len(rows) == len({r.beneficiary_id for r in rows}) == build.enriched.count()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r)
    assert len(by_cluster) <= 4
    ranked = sorted(by_cluster.values(), key=lambda rs: rs[0].cost_rank)
    means = [statistics.fmean(float(r.total_claim_payments) for r in rs) for rs in ranked]
    assert means == sorted(means, reverse=True)
    for rs in by_cluster.values():
        assert rs[0].cluster_people == len(rs)


def test_anomaly_scores_use_peer_medians(build):
    scored = models.claim_payment_anomaly_scores(build.claims)
    peers = scored.where((F.col("claim_type") == "inpatient") & (F.col("stay_band") == "3-5")).groupBy(
        "drg_code").count().orderBy(F.col("count").desc()).first()
    group = scored.where((F.col("claim_type") == "inpatient") & (F.col("stay_band") == "3-5")
                         & (F.col("drg_code") == peers.drg_code)).collect()
    payments = sorted(float(r.claim_payment_amount) for r in group)
    expected = group[0].expected_payment
    below = sum(1 for p in payments if p <= expected)
    assert abs(below - len(payments) / 2) <= 0.01 * len(payments) + 1
    for r in group:
        if r.payment_scale:
            assert r.anomaly_score == pytest.approx((float(r.claim_payment_amount) - expected) / r.payment_scale)


def test_claims_without_diagnosis_group_have_peers(build):
    rows = models.claim_payment_anomaly_scores(build.claims).where(F.col("claim_type") == "outpatient").collect()
    bands = {}
    for r in rows:
        bands.setdefault(r.stay_band, []).append(r)
    for peers in bands.values():
        paid = sorted(float(r.claim_payment_amount) for r in peers)
        assert {r.peer_claims for r in peers} == {len(paid)}
        expected, = {r.expected_payment for r in peers}
        assert bisect_left(paid, expected) <= 0.51 * len(paid) + 1
        assert len(paid) - bisect_right(paid, expected) <= 0.51 * len(paid) + 1
    assert len({r.anomaly_score for r in rows}) > 10
