"""Models over people and claims: cost segments, risk scores and payment anomalies.

All fitting runs in Spark ML (distributed, JVM-side); Python only wires the
stages together. People are split into training and held-out sets by a hash
of their id, so a split is reproducible and never depends on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.domain import CONDITIONS_REPORT_ORDER
from claimlens.operators.joins import join_per_key
from claimlens.operators.ranking import with_global_position
from claimlens.operators.sketches import QUANTILE_ACCURACY

HOLDOUT_PERCENT = 20
FLAGS = [c.has for c in CONDITIONS_REPORT_ORDER]


def holdout_split(key: Column, percent: int = HOLDOUT_PERCENT) -> Column:
    """``'test'`` for a stable ``percent`` of keys, else ``'train'``."""
    return F.when(F.pmod(F.xxhash64(key), F.lit(100)) < percent, F.lit("test")).otherwise(F.lit("train"))


def _person_features(people: DataFrame, with_history: bool, keep_extra: tuple[str, ...] = ()) -> tuple[
        DataFrame, list[str]]:
    cols = [F.col(f).cast("double").alias(f) for f in FLAGS]
    cols += [F.col("current_age").cast("double").alias("age"),
             F.col("current_age").isNull().cast("double").alias("age_missing")]
    numeric = FLAGS + ["age", "age_missing"]
    if with_history:
        cols += [F.log1p(F.greatest(F.col("total_inpatient_claims").cast("double"), F.lit(0.0))).alias("ip_claims"),
                 F.log1p(F.greatest(F.col("total_outpatient_claims").cast("double"), F.lit(0.0))).alias("op_claims"),
                 F.col("avg_length_of_stay").alias("avg_los"),
                 F.sign(F.col("total_claim_payments")).cast("double").alias("payment_sign"),
                 F.log1p(F.abs(F.col("total_claim_payments").cast("double"))).alias("log_payments")]
        numeric += ["ip_claims", "op_claims", "avg_los", "payment_sign", "log_payments"]
    keep = ["beneficiary_id", "gender", "race", *keep_extra]
    return people.select(*keep, *cols), numeric


def _classifier(people: DataFrame, label: Column, with_history: bool) -> DataFrame:
    labelled = people.withColumn("label", label.cast("double"))
    features, numeric = _person_features(labelled, with_history, ("label",))
    data = features.withColumn("split", holdout_split(F.col("beneficiary_id")))
    stages = [
        Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="mean"),
        StringIndexer(inputCols=["gender", "race"], outputCols=["gender_ix", "race_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["gender_ix", "race_ix"], outputCols=["gender_vec", "race_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[c if c != "age" else "age_filled" for c in numeric] + ["gender_vec", "race_vec"],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "beneficiary_id", "split", (F.col("label") == 1.0).alias("actual"),
        vector_to_array(F.col("probability"))[1].alias("risk_score"),
    )


def high_cost_risk_model(people: DataFrame) -> DataFrame:
    """Chance of landing in the costliest tenth, from demographics and chronic conditions.

    The label is exact: people ranked by total claim payments (ties by id) and
    the first tenth of positions marked. Returns ``beneficiary_id, split,
    actual, risk_score`` for every person; score the held-out split to evaluate it.
    """
    ranked = with_global_position(
        people.select("beneficiary_id", "total_claim_payments"),
        [F.col("total_claim_payments").desc(), F.col("beneficiary_id").asc()],
    )
    n = people.count()
    top = ranked.select("beneficiary_id", (F.ceil(F.col("position") * 10 / F.lit(n)) == 1).alias("high_cost"))
    labelled = people.join(top, "beneficiary_id")
    return _classifier(labelled, F.col("high_cost"), with_history=False)


def mortality_risk_model(people: DataFrame) -> DataFrame:
    """Risk of death from age, demographics, conditions and claim history.

    Returns ``beneficiary_id, split, actual, risk_score`` for every person.
    """
    return _classifier(people, F.col("is_deceased"), with_history=True)


def beneficiary_cost_clusters(people: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Care-management segments: k-means over condition flags, age and claim use.

    Each person gets a cluster and that cluster's size, mean payments, mean
    condition count and cost rank (1 = costliest). Cluster summaries have k rows.
    """
    features, numeric = _person_features(people, with_history=True)
    numeric = [c for c in numeric if c not in ("payment_sign", "log_payments")]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="mean"),
        VectorAssembler(inputCols=[c if c != "age" else "age_filled" for c in numeric], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    clustered = pipeline.fit(features).transform(features).select("beneficiary_id", "cluster")
    joined = people.select("beneficiary_id", "total_claim_payments", "total_chronic_conditions").join(
        clustered, "beneficiary_id")
    summary = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_people"),
        F.avg(F.col("total_claim_payments").cast("double")).alias("cluster_avg_payments"),
        F.avg("total_chronic_conditions").alias("cluster_avg_conditions"),
    )
    # ``summary`` has at most k rows.
    ranked = summary.withColumn(
        "cost_rank", F.rank().over(Window.orderBy(F.col("cluster_avg_payments").desc())).cast("int"))
    return joined.join(F.broadcast(ranked), "cluster").select(
        "beneficiary_id", F.col("cluster").cast("int").alias("cluster"), "cost_rank", "cluster_people",
        "cluster_avg_payments", "cluster_avg_conditions", "total_claim_payments")


def stay_band(days: Column) -> Column:
    """Coarse length-of-stay band used to pick payment peers."""
    return (F.when(days.isNull(), "unknown").when(days <= 0, "0").when(days <= 2, "1-2").when(days <= 5, "3-5")
            .when(days <= 10, "6-10").when(days <= 30, "11-30").otherwise("31+"))


def claim_payment_anomaly_scores(claims: DataFrame) -> DataFrame:
    """How unusual each claim's payment is among peers of its type, DRG and stay band.

    The expected payment is the peers' median and the scale their median
    absolute deviation (both sketch quantiles, so a huge peer group costs no
    more than a small one); ``anomaly_score`` is the robust z-score. Claims
    without a DRG, as all outpatient ones, are peers of each other. There are at
    most a few thousand peer groups (types, three-character codes and bands), so
    their table is broadcast. The
    provider's mean score shows whether a provider is unusual overall.
    """
    paid = claims.where(F.col("claim_payment_amount").isNotNull()).withColumn(
        "payment", F.col("claim_payment_amount").cast("double")).withColumn("stay_band", stay_band(F.col("duration_days"))).withColumn(
        "peer_drg", F.coalesce("drg_code", F.lit("")))
    peers = ["claim_type", "peer_drg", "stay_band"]
    medians = paid.groupBy(*peers).agg(
        F.percentile_approx("payment", 0.5, QUANTILE_ACCURACY).alias("expected_payment"),
        F.count(F.lit(1)).alias("peer_claims"))
    with_median = paid.join(F.broadcast(medians), peers, "left")
    spreads = with_median.groupBy(*peers).agg(
        F.percentile_approx(F.abs(F.col("payment") - F.col("expected_payment")), 0.5, QUANTILE_ACCURACY).alias("mad"),
        F.avg(F.abs(F.col("payment") - F.col("expected_payment"))).alias("mean_abs_dev"))
    scored = with_median.join(F.broadcast(spreads), peers, "left")
    scale = F.when(F.col("mad") > 0, F.col("mad") * 1.4826).when(F.col("mean_abs_dev") > 0,
                                                                 F.col("mean_abs_dev") * 1.2533)
    score = F.when(scale.isNotNull(), (F.col("payment") - F.col("expected_payment")) / scale).otherwise(F.lit(0.0))
    out = scored.select("claim_key", "claim_id", "claim_type", "provider_id", "drg_code", "duration_days",
                        "stay_band", "claim_payment_amount", "expected_payment", "peer_claims",
                        scale.alias("payment_scale"), score.alias("anomaly_score"))
    # A group-by (partial aggregation) rather than a window, so a provider with a
    # large share of all claims is not gathered into one task.
    provider_means = out.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.avg("anomaly_score").alias("provider_mean_score"))
    return join_per_key(out, provider_means, "provider_id", "left").select(*out.columns, "provider_mean_score")
