"""Extract discovery, header handling, missing-value tokens and idempotent loads."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimlens.domain import BENEFICIARY_HEADERS, INPATIENT_HEADERS
from claimlens.plans.build import ingest_raw_table
from claimlens.sources import Lake, raw_tables, read_beneficiary_extract, read_inpatient_extract
from claimlens.sources.extracts import find_extract
from claimlens.sources.raw_tables import read_raw_table
from tests.files import write_parquet


def test_finds_files_in_any_case_and_depth(spark, scratch_dir):
    write_parquet(os.path.join(scratch_dir, "2008", "DE1_Beneficiary_Summary_A.parquet"),
                  [{"DESYNPUF_ID": "A"}], ["DESYNPUF_ID"])
    write_parquet(os.path.join(scratch_dir, "deeper", "x", "de1_BENEFICIARY_SUMMARY_b.parquet"),
                  [{"desynpuf_id": "B"}], ["desynpuf_id"])
    files = find_extract(spark, scratch_dir, "beneficiary_summary")
    assert len(files) == 2
    ids = sorted(r.beneficiary_id for r in read_beneficiary_extract(spark, scratch_dir).collect())
    assert ids == ["A", "B"]


def test_no_matching_file_fails(spark, scratch_dir):
    write_parquet(os.path.join(scratch_dir, "other.parquet"), [{"a": "1"}], ["a"])
    with pytest.raises(FileNotFoundError):
        read_inpatient_extract(spark, scratch_dir)


def test_headers_tokens_and_families(spark, scratch_dir):
    # Made-up rows: reordered, upper-case headers, an extra column, a missing one.
    columns = ["CLM_ID", "DESYNPUF_ID", "EXTRA_COL", "ICD9_DGNS_CD_1", "HCPCS_CD_1", "PRVDR_NUM"]
    rows = [
        {"CLM_ID": "001", "DESYNPUF_ID": "NA", "EXTRA_COL": "x", "ICD9_DGNS_CD_1": "V870", "HCPCS_CD_1": "99213",
         "PRVDR_NUM": " 0042 "},
        {"CLM_ID": "nan", "DESYNPUF_ID": "B2", "EXTRA_COL": "y", "ICD9_DGNS_CD_1": "", "HCPCS_CD_1": None,
         "PRVDR_NUM": "n/a"},
    ]
    write_parquet(os.path.join(scratch_dir, "Inpatient_Claims.parquet"), rows, columns)
    df = read_inpatient_extract(spark, scratch_dir)
    assert df.columns == list(INPATIENT_HEADERS.values()) + ["icd9_dgns_cd_1"]
    got = sorted((tuple(r) for r in df.select("claim_id", "beneficiary_id", "provider_id", "icd9_dgns_cd_1",
                                               "drg_code").collect()), key=str)
    assert got == sorted([("001", None, " 0042 ", "V870", None), (None, "B2", None, None, None)], key=str)


def test_csv_extracts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sub", "DE1_Beneficiary_Summary_File.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write("DESYNPUF_ID,BENE_BIRTH_DT,SP_STATE_CODE\n00A1,19300101,05\n00A2,NULL,\n")
    rows = sorted(tuple(r) for r in read_beneficiary_extract(spark, scratch_dir, fmt="csv").select(
        "beneficiary_id", "birth_date", "state_code").collect())
    assert rows == [("00A1", "19300101", "05"), ("00A2", None, None)]


def test_ingest_is_idempotent(spark, scratch_dir, sf001):
    lake = Lake(os.path.join(scratch_dir, "lake"))
    first = ingest_raw_table(spark, sf001, "beneficiaries", lake)
    second = ingest_raw_table(spark, sf001, "beneficiaries", lake)
    expected = read_beneficiary_extract(spark, sf001).count()
    assert first.rows_written == second.rows_written == expected
    assert first.read(spark).count() == expected
    assert read_raw_table(spark, lake.raw("beneficiaries")).count() == expected
    assert first.read(spark).columns == list(BENEFICIARY_HEADERS.values())


def test_unchanged_files_are_not_rewritten(spark, scratch_dir, sf001):
    lake = Lake(os.path.join(scratch_dir, "lake"))
    ingest_raw_table(spark, sf001, "inpatient_claims", lake)

    def part_files():
        root = lake.raw("inpatient_claims")
        return sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs
                      if f.endswith(".parquet") and "/data/" in d)

    before = part_files()
    again = ingest_raw_table(spark, sf001, "inpatient_claims", lake)
    assert part_files() == before
    assert again.rows_written == read_inpatient_extract(spark, sf001).count()


def test_a_stopped_load_leaves_no_trace(spark, scratch_dir, sf001, monkeypatch):
    lake = Lake(os.path.join(scratch_dir, "lake"))
    expected = read_inpatient_extract(spark, sf001).count()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("file_system", "_manifests"):  # after the rows are written, and before
        with monkeypatch.context() as patch:
            real, calls = getattr(raw_tables, step), []
            limit = 2 if step == "file_system" else 0
            patch.setattr(raw_tables, step, lambda *a: (calls.append(1), real(*a) if len(calls) < limit else stop())[1])
            with pytest.raises(KeyboardInterrupt):
                ingest_raw_table(spark, sf001, "inpatient_claims", lake)
        assert ingest_raw_table(spark, sf001, "inpatient_claims", lake).rows_written == expected
    assert read_raw_table(spark, lake.raw("inpatient_claims")).count() == expected


def test_parallel_loads_and_new_code_columns(spark, scratch_dir):
    # Made-up rows: a second file brings one more diagnosis column.
    source, lake = os.path.join(scratch_dir, "in"), Lake(os.path.join(scratch_dir, "lake"))
    write_parquet(os.path.join(source, "inpatient_claims_1.parquet"), [{"clm_id": "1", "icd9_dgns_cd_1": "V1"}], ["clm_id", "icd9_dgns_cd_1"])
    with ThreadPoolExecutor(4) as pool:
        loads = list(pool.map(lambda _: ingest_raw_table(spark, source, "inpatient_claims", lake), range(4)))
    assert [load.read(spark).count() for load in loads] == [1] * 4
    write_parquet(os.path.join(source, "inpatient_claims_2.parquet"), [{"clm_id": "2", "icd9_dgns_cd_2": "V2"}], ["clm_id", "icd9_dgns_cd_2"])
    rows = ingest_raw_table(spark, source, "inpatient_claims", lake).read(spark).select("claim_id", "icd9_dgns_cd_1", "icd9_dgns_cd_2")
    assert sorted(map(tuple, rows.collect())) == [("1", "V1", None), ("2", None, "V2")]
    assert read_raw_table(spark, lake.raw("inpatient_claims")).count() == 2
