"""Streaming jobs over extracts split into several files end equal to the batch results."""

import os

import pytest

from claimlens.domain import INPATIENT_EXTRACT_COLUMNS, OUTPATIENT_EXTRACT_COLUMNS
from claimlens.plans.build import ClaimsBuild
from claimlens.sources import Lake
from claimlens.streaming import claims as stream_claims
from claimlens.streaming import people as stream_people
from tests.compare import assert_same_rows, spark_rows
from tests.files import split_extracts, write_parquet

AS_OF = "2011-01-01"


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split"))
    split_extracts(sf001, target, 3)
    return target


@pytest.fixture()
def lake(scratch_dir):
    return Lake(os.path.join(scratch_dir, "lake"))


def batch(spark, folder):
    return ClaimsBuild.from_extracts(spark, folder, AS_OF)


def same(df, expected):
    assert_same_rows(spark_rows(df), spark_rows(expected.select(*df.columns)), df.columns)


def test_claims_staging(spark, split_dir, lake):
    out = stream_claims.stream_claims_staging(spark, split_dir, lake=lake, max_files_per_trigger=1)
    same(out, batch(spark, split_dir).claims)
    again = stream_claims.stream_claims_staging(spark, split_dir, lake=lake, max_files_per_trigger=1)
    assert again.count() == out.count()


def test_monthly_summary(spark, split_dir, lake):
    out = stream_claims.stream_monthly_claims_summary(spark, split_dir, lake=lake, max_files_per_trigger=1)
    same(out, batch(spark, split_dir).claims_summary)


def test_provider_totals(spark, split_dir, lake):
    from pyspark.sql import functions as F

    out = stream_claims.stream_provider_running_totals(spark, split_dir, lake=lake, max_files_per_trigger=1)
    expected = batch(spark, split_dir).claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_payment_amount").alias("total_payments"),
        F.max("claim_from_date").alias("last_claim_date"))
    same(out, expected)


def test_quality_counts(spark, split_dir, lake):
    from claimlens.plans import quality

    out = {r.check_name: r.violations for r in stream_claims.stream_quality_counts(
        spark, split_dir, AS_OF, lake=lake, max_files_per_trigger=1).collect()}
    b = batch(spark, split_dir)
    raw = b.raw_inpatient.count() + b.raw_outpatient.count()
    assert out["rejected_rows"] == raw - b.claims.count()
    assert out["future_claim_dates"] == quality.future_claim_dates(b.claims, AS_OF).count()
    assert out["negative_claim_payments"] == quality.negative_claim_payments(b.claims).count()
    assert out["discharge_before_admission"] == quality.discharge_before_admission(b.inpatient).count()
    assert out["payment_ratio_above_one"] == quality.payment_ratio_above_one(b.claims).count()


def test_people_dimension(spark, split_dir, lake):
    out = stream_people.upsert_beneficiary_dimension(spark, split_dir, bucket_bytes=20_000, lake=lake, max_files_per_trigger=1)
    same(out, batch(spark, split_dir).people)


def test_incremental_history(spark, split_dir, lake):
    out = stream_people.incremental_beneficiary_history(spark, split_dir, AS_OF, bucket_bytes=20_000, lake=lake,
                                                        max_files_per_trigger=1)
    same(out, batch(spark, split_dir).enriched)


def test_merge_by_key(spark, split_dir, lake):
    out = stream_claims.merge_claims_by_key(spark, split_dir, bucket_bytes=20_000, lake=lake, max_files_per_trigger=1)
    keys = [r.claim_key for r in out.select("claim_key").collect()]
    assert len(keys) == len(set(keys))
    expected = {r.claim_key for r in batch(spark, split_dir).claims.select("claim_key").distinct().collect()}
    assert set(keys) == expected


def test_history_has_the_ages_of_every_call(spark, split_dir, lake):
    for as_of in (AS_OF, "2021-01-01"):
        out = stream_people.incremental_beneficiary_history(spark, split_dir, as_of, bucket_bytes=20_000, lake=lake)
        same(out, ClaimsBuild.from_extracts(spark, split_dir, as_of).enriched)


def test_windowed_counts_drop_late_claims_only(spark, lake, scratch_dir):
    # Made-up visits in the order of their arrival; one is dated far ahead by mistake.
    arrivals = [["20090101", "20090101", "20300101"], ["20090102", "20090210"], ["20090330"], ["20090105", "20090401"]]
    for i, dates in enumerate(arrivals):
        rows = [{"desynpuf_id": "A", "clm_id": f"{i}{j}", "clm_from_dt": date, "clm_pmt_amt": "5.00"} for j, date in enumerate(dates)]
        path = os.path.join(scratch_dir, f"outpatient_claims_{i}.parquet")
        write_parquet(path, rows, OUTPATIENT_EXTRACT_COLUMNS)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    write_parquet(os.path.join(scratch_dir, "inpatient_claims.parquet"), [], INPATIENT_EXTRACT_COLUMNS)
    out = stream_claims.windowed_claim_counts_with_watermark(spark, scratch_dir, as_of=AS_OF, lake=lake, max_files_per_trigger=1)
    assert {(r.day.isoformat(), r.claims, float(r.total_payments)) for r in out.collect()} == {
        ("2009-01-01", 2, 10.0), ("2009-01-02", 1, 5.0), ("2009-02-10", 1, 5.0)}
