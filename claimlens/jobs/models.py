"""Model jobs over an extract folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import models
from claimlens.plans.build import ClaimsBuild


def beneficiary_cost_clusters(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                              k: int = 6) -> DataFrame:
    """Cost segments of people for care management (k-means)."""
    return models.beneficiary_cost_clusters(ClaimsBuild.from_extracts(spark, source_dir, as_of).enriched, k)


def high_cost_risk_model(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-person chance of being in the costliest tenth (logistic regression, held-out split)."""
    return models.high_cost_risk_model(ClaimsBuild.from_extracts(spark, source_dir, as_of).enriched)


def mortality_risk_model(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-person risk of death (logistic regression, held-out split)."""
    return models.mortality_risk_model(ClaimsBuild.from_extracts(spark, source_dir, as_of).enriched)


def claim_payment_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust z-score of each claim's payment among its peers."""
    return models.claim_payment_anomaly_scores(ClaimsBuild.from_extracts(spark, source_dir).claims)
