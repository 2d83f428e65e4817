"""Streaming jobs over the claim extracts."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import parse_date, parse_money, payment_ratio
from claimlens.operators import explode_rows, keep_first_per_key
from claimlens.plans.intermediate import CLAIMS_COMBINED_COLUMNS, as_of_column, claims_combined, claims_with_beneficiary
from claimlens.plans.marts import CLAIMS_SUMMARY_KEYS, claims_summary, claims_summary_keyed
from claimlens.plans.staging import stage_beneficiaries, stage_inpatient, stage_outpatient
from claimlens.sources import read_beneficiary_extract
from claimlens.sources.keyed_tables import KeyedTable, replace_rows
from claimlens.sources.lake import Lake
from claimlens.streaming.runner import locate, run_until_caught_up
from claimlens.streaming.sinks import read_batches, table_exists, write_batch_partition
from claimlens.streaming.sources import extract_stream
from claimlens.tuning import MB

MONTH = "claim_month_start"


def staged_claims_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving claim files of both types, staged and combined exactly as in batch."""
    ip = stage_inpatient(extract_stream(spark, source_dir, "inpatient", fmt, max_files_per_trigger))
    op = stage_outpatient(extract_stream(spark, source_dir, "outpatient", fmt, max_files_per_trigger))
    return claims_combined(ip, op)


def _read_or_empty(spark: SparkSession, path: str, reader, schema) -> DataFrame:
    if table_exists(spark, path):
        return reader(path)
    return spark.createDataFrame([], schema)


def stream_claims_staging(spark: SparkSession, source_dir: str, lake: Lake | None = None, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving claim, staged and keyed, to one combined claims table."""
    loc = locate(spark, source_dir, "claims_combined", lake)
    claims = staged_claims_stream(spark, source_dir, fmt, max_files_per_trigger)
    run_until_caught_up(claims, loc.checkpoint, lambda df, bid: write_batch_partition(df, bid, loc.table))
    return _read_or_empty(spark, loc.table, lambda p: read_batches(spark, p), claims.schema).select(
        *CLAIMS_COMBINED_COLUMNS)


def stream_monthly_claims_summary(spark: SparkSession, source_dir: str, lake: Lake | None = None,
                                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly claims mart current as claims arrive.

    Each batch's dated claims (joined to the static staged people) are
    appended to a month-partitioned history; then only the months the batch
    touched are recomputed from that history and overwritten in the mart, so a
    late claim updates its own month and distinct counts stay exact.
    """
    history = locate(spark, source_dir, "claims_with_beneficiary_by_month", lake)
    mart = locate(spark, source_dir, "claims_summary", lake)
    people = stage_beneficiaries(read_beneficiary_extract(spark, source_dir, fmt)).persist(
        StorageLevel.MEMORY_AND_DISK)
    claims = claims_with_beneficiary(staged_claims_stream(spark, source_dir, fmt, max_files_per_trigger), people)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dated = claims_summary_keyed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        # Months are few (bounded by the calendar span), so the list is small.
        months = [r[0] for r in dated.select(MONTH).distinct().collect()]
        if months:
            (dated.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, "_batch_id").parquet(history.table))
            touched = spark.read.parquet(history.table).where(F.col(MONTH).isin(months)).drop("_batch_id")
            (claims_summary(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(MONTH).parquet(mart.table))
        dated.unpersist()

    try:
        run_until_caught_up(claims, history.checkpoint, on_batch)
    finally:
        people.unpersist()
    if not table_exists(spark, mart.table):
        return claims_summary(claims_summary_keyed(spark.createDataFrame([], claims.schema)))
    out = spark.read.parquet(mart.table)
    return out.select(*CLAIMS_SUMMARY_KEYS, *[c for c in out.columns if c not in CLAIMS_SUMMARY_KEYS])


def stream_provider_running_totals(spark: SparkSession, source_dir: str, lake: Lake | None = None,
                                   fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running claim count, payments and latest claim date per provider.

    A stateful streaming aggregation keeps one row per provider in the state
    store; each batch's complete result replaces the output table.
    """
    loc = locate(spark, source_dir, "provider_running_totals", lake)
    totals = staged_claims_stream(spark, source_dir, fmt, max_files_per_trigger).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_payment_amount").cast("decimal(38,2)").alias("total_payments"),
        F.max("claim_from_date").alias("last_claim_date"),
    )
    run_until_caught_up(totals, loc.checkpoint, lambda df, bid: df.write.mode("overwrite").parquet(loc.table),
                        output_mode="complete")
    return _read_or_empty(spark, loc.table, spark.read.parquet, totals.schema)


def _quality_rows(stream: DataFrame, kind: str) -> DataFrame:
    rejected = F.col("claim_id").isNull() | F.col("beneficiary_id").isNull()
    payment = parse_money(F.col("claim_payment_amount"))
    primary = parse_money(F.col("primary_payer_paid_amount"))
    if kind == "inpatient":
        late_discharge = parse_date(F.col("discharge_date")) < parse_date(F.col("admission_date"))
    else:
        late_discharge = F.lit(False)
    return stream.select(
        parse_date(F.col("claim_from_date")).alias("claim_date"),
        rejected.alias("rejected"),
        (~rejected).alias("staged"),
        (~rejected & (payment < 0)).alias("negative"),
        (~rejected & late_discharge).alias("discharge"),
        (~rejected & (payment_ratio(primary, payment) > 1)).alias("ratio"),
    )


def stream_quality_counts(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                          lake: Lake | None = None, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of rejected and suspicious claim rows (five rows).

    Counts are kept per claim date, so every call applies its own ``as_of``.
    """
    loc = locate(spark, source_dir, "quality_counts_by_date", lake)
    kinds = ("inpatient", "outpatient")
    inpatient, outpatient = (_quality_rows(extract_stream(spark, source_dir, kind, fmt, max_files_per_trigger), kind) for kind in kinds)
    flags = ("rejected", "staged", "negative", "discharge", "ratio")
    counts = inpatient.unionByName(outpatient).groupBy("claim_date").agg(
        *[F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias(flag) for flag in flags])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(loc.table)

    run_until_caught_up(counts, loc.checkpoint, on_batch, output_mode="complete")
    by_date = _read_or_empty(spark, loc.table, spark.read.parquet, counts.schema)
    totals = by_date.withColumn("future", F.when(F.col("claim_date") > as_of_column(as_of), F.col("staged")))
    names = {"rejected": "rejected_rows", "future": "future_claim_dates", "negative": "negative_claim_payments",
             "discharge": "discharge_before_admission", "ratio": "payment_ratio_above_one"}
    totals = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    return explode_rows(totals, [], [{"check_name": F.lit(n), "violations": F.col(c)} for c, n in names.items()])


def merge_claims_by_key(spark: SparkSession, source_dir: str, bucket_bytes: int = 256 * MB, lake: Lake | None = None,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving combined claims into a table keyed by ``claim_key``.

    A later batch replaces earlier rows of the same key; repeats of a key
    within one batch resolve to one deterministic row. Only hash buckets a
    batch touches are written anew, and a stop at any step loses no row.
    """
    loc = locate(spark, source_dir, "claims_by_key", lake)
    table = KeyedTable(loc.table, "claim_key", bucket_bytes)
    claims = staged_claims_stream(spark, source_dir, fmt, max_files_per_trigger)
    tiebreak = [F.col(c).desc_nulls_last() for c in CLAIMS_COMBINED_COLUMNS if c != "claim_key"]
    run_until_caught_up(claims, loc.checkpoint, lambda df, bid: table.merge(
        keep_first_per_key(df, ["claim_key"], tiebreak), replace_rows("claim_key")))
    merged = table.read(spark)
    return spark.createDataFrame([], claims.schema) if merged is None else merged.select(*CLAIMS_COMBINED_COLUMNS)


def windowed_claim_counts_with_watermark(spark: SparkSession, source_dir: str, delay: str = "30 days",
                                         as_of: dt.date | str | None = None, lake: Lake | None = None, fmt: str = "parquet",
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily claim counts and payments per claim type over event-time windows.

    Claims arriving later than ``delay`` behind the latest claim date seen are
    dropped; a day's row is emitted once the watermark passes it. Claims dated
    after ``as_of`` are left out, as one of them would make all real ones late.
    """
    loc = locate(spark, source_dir, "daily_claim_windows", lake)
    claims = staged_claims_stream(spark, source_dir, fmt, max_files_per_trigger).where(
        F.col("claim_from_date") <= as_of_column(as_of)).withColumn("event_time", F.col("claim_from_date").cast("timestamp"))
    daily = claims.withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 day"), "claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_payment_amount").cast("decimal(38,2)").alias("total_payments"),
    ).select(F.col("window.start").cast("date").alias("day"), "claim_type", "claims", "total_payments")
    run_until_caught_up(daily, loc.checkpoint, lambda df, bid: write_batch_partition(df, bid, loc.table))
    return _read_or_empty(spark, loc.table, lambda p: read_batches(spark, p), daily.schema)
