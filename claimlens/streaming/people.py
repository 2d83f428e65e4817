"""Streaming upserts of people and of their enriched claim history.

Both jobs keep a per-person *survivor* table: the one raw yearly row that
staging would keep for each person. Because the survivor of all rows equals
the survivor of (previous survivor + new rows), each batch only needs the
people it touches. A batch updates several tables in turn; one that stops in
between is run again and leaves the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import age_group, years_between
from claimlens.operators import keep_first_per_key
from claimlens.plans.intermediate import as_of_column, beneficiaries_enriched
from claimlens.plans.staging import beneficiary_survivor_order, stage_inpatient, stage_outpatient, type_beneficiaries
from claimlens.sources.keyed_tables import KeyedTable, replace_rows
from claimlens.sources.lake import Lake
from claimlens.streaming.runner import locate, run_until_caught_up
from claimlens.streaming.sources import extract_stream
from claimlens.tuning import MB

KEY = "beneficiary_id"


def _keep_survivors(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    rows = updates if existing is None else existing.unionByName(updates)
    return keep_first_per_key(rows, [KEY], beneficiary_survivor_order())


def _people_of(rows: DataFrame) -> DataFrame:
    return rows.select(KEY).where(F.col(KEY).isNotNull()).distinct()


def upsert_beneficiary_dimension(spark: SparkSession, source_dir: str, bucket_bytes: int = 256 * MB, lake: Lake | None = None,
                                 fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving yearly person rows into a keyed people table that always matches staging."""
    loc = locate(spark, source_dir, "people_survivors", lake)
    survivors = KeyedTable(loc.table, KEY, bucket_bytes)
    dimension = KeyedTable(locate(spark, source_dir, "people_dimension", lake).table, KEY, bucket_bytes)
    stream = extract_stream(spark, source_dir, "beneficiaries", fmt, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        survivors.merge(batch, _keep_survivors)
        people = survivors.rows_of(_people_of(batch))
        if people is not None:
            dimension.merge(type_beneficiaries(people), replace_rows(KEY))

    run_until_caught_up(stream, loc.checkpoint, on_batch)
    people = dimension.read(spark)
    return type_beneficiaries(spark.createDataFrame([], stream.schema)) if people is None else people


def incremental_beneficiary_history(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                                    bucket_bytes: int = 256 * MB, lake: Lake | None = None, fmt: str = "parquet",
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep enriched people current, recomputing only people touched by each batch.

    Person rows update the survivor table; staged claims are appended to
    per-type histories in buckets by person. After every batch the touched
    people are rebuilt from those tables and merged into the enriched table,
    whose other rows stay as they were. Ages follow from the birth dates when
    the table is read, so every call has those of its own ``as_of``.
    """
    places = {name: locate(spark, source_dir, f"history_{name}", lake) for name in ("people_survivors", "inpatient", "outpatient", "enriched")}
    survivors, inpatient, outpatient, enriched = (KeyedTable(place.table, KEY, bucket_bytes) for place in places.values())
    people_stream = extract_stream(spark, source_dir, "beneficiaries", fmt, max_files_per_trigger)
    ip_stream = stage_inpatient(extract_stream(spark, source_dir, "inpatient", fmt, max_files_per_trigger))
    op_stream = stage_outpatient(extract_stream(spark, source_dir, "outpatient", fmt, max_files_per_trigger))

    def rebuilt(ids: DataFrame | None) -> DataFrame:
        """The people of ``ids`` from all that arrived so far; without ids, a table without rows."""
        found = []
        for table, stream in ((survivors, people_stream), (inpatient, ip_stream), (outpatient, op_stream)):
            rows = None if ids is None else table.rows_of(ids)
            found.append(spark.createDataFrame([], stream.schema) if rows is None else rows)
        return beneficiaries_enriched(type_beneficiaries(found[0]), *found[1:], as_of)

    def on_people(batch: DataFrame, batch_id: int) -> None:
        survivors.merge(batch, _keep_survivors)
        enriched.merge(rebuilt(_people_of(batch)), replace_rows(KEY))

    def on_claims(history: KeyedTable):
        def handler(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            history.append(batch, batch_id)
            enriched.merge(rebuilt(_people_of(batch)), replace_rows(KEY))
            batch.unpersist()
        return handler

    run_until_caught_up(people_stream, places["people_survivors"].checkpoint, on_people)
    run_until_caught_up(ip_stream, places["inpatient"].checkpoint, on_claims(inpatient))
    run_until_caught_up(op_stream, places["outpatient"].checkpoint, on_claims(outpatient))
    people = enriched.read(spark)
    if people is None:
        return rebuilt(None)
    age = years_between(F.col("birth_date"), as_of_column(as_of)).cast("int")
    return people.withColumns({"current_age": age, "age_group": age_group(age)})
