"""Extracts that were written as tables: a folder named after the extract, with part files in it."""

import os

from claimlens.jobs import streams
from claimlens.sources import read_inpatient_extract
from claimlens.sources.lake import Lake
from tests.files import write_parquet


def test_part_files_belong_to_the_folder_that_names_them(spark, scratch_dir):
    # Made-up rows: other tables have part files too, and names may hold blanks and brackets.
    for path, claim in (("Inpatient_Claims.parquet/part-000-0.parquet", "1"), ("Inpatient_Claims.parquet/part-000-1.parquet", "2"),
                        ("2009/inpatient_claims [b] 100%.parquet", "3"), ("outpatient_claims.parquet/part-000-0.parquet", "4"),
                        ("inpatient_claims_and_more/outpatient_claims.parquet", "5")):
        write_parquet(os.path.join(scratch_dir, path), [{"clm_id": claim, "desynpuf_id": "A"}], ["clm_id", "desynpuf_id"])
    assert sorted(r.claim_id for r in read_inpatient_extract(spark, scratch_dir).collect()) == ["1", "2", "3"]
    staged = streams.stream_claims_staging(spark, scratch_dir, Lake(os.path.join(scratch_dir, "lake")))
    assert sorted((r.claim_type, r.claim_id) for r in staged.collect()) == [
        ("inpatient", "1"), ("inpatient", "2"), ("inpatient", "3"), ("outpatient", "4"), ("outpatient", "5")]
