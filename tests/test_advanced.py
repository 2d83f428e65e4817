"""Networks, regression, estimates and sampling against brute-force versions."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.domain import CONDITIONS_REPORT_ORDER
from claimlens.operators import regression
from claimlens.plans import analyses
from claimlens.plans.build import ClaimsBuild


@pytest.fixture(scope="module")
def build(spark, sf001):
    return ClaimsBuild.from_extracts(spark, sf001, "2011-01-01")


@pytest.fixture(scope="module")
def edges(build):
    rows = build.claims.where(F.col("provider_id").isNotNull()).select("provider_id", "beneficiary_id").collect()
    providers_of = defaultdict(set)
    patients_of = defaultdict(set)
    for r in rows:
        providers_of[r.beneficiary_id].add(r.provider_id)
        patients_of[r.provider_id].add(r.beneficiary_id)
    return providers_of, patients_of


def test_regression_flags_unidentifiable_terms():
    # Two features where the second is always zero: its coefficient has no unique value.
    xtx = np.array([[4.0, 2.0, 0.0], [2.0, 2.0, 0.0], [0.0, 0.0, 0.0]])
    xty = np.array([10.0, 6.0, 0.0])
    coef = regression.least_squares(xtx, xty)
    assert coef[2] is None
    assert coef[0] == pytest.approx(2.0) and coef[1] == pytest.approx(1.0)


def test_cooccurrence_counts(build):
    people = build.people.collect()
    rows = {(r.condition_a, r.condition_b): r for r in analyses.condition_cooccurrence(build.people).collect()}
    assert len(rows) == 55
    a, b = CONDITIONS_REPORT_ORDER[0], CONDITIONS_REPORT_ORDER[1]
    both = sum(1 for p in people if p[a.has] and p[b.has])
    assert rows[(a.label, b.label)].both_count == both
