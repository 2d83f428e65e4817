"""Loads of extract files into raw tables that survive stops, parallel jobs and new columns.

A raw table has two folders. ``data`` holds the rows of each load in a folder of
its own, ``commits`` one small manifest per finished load: the source's files
(a hash of the path, size, modification time) and the load with each file's
rows. Nothing is ever overwritten, and a manifest appears by a rename once all
its rows are written. So a stopped load leaves rows that no manifest names, and
jobs that load the same files at the same time each read a whole load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.sources.extracts import SOURCE_COLUMNS, SOURCE_FILE, SOURCE_MTIME, SOURCE_SIZE

FILE_ID = "_file_id"
LOAD = "_load"
_MANIFEST = f"{FILE_ID} string, {SOURCE_SIZE} bigint, {SOURCE_MTIME} timestamp, {LOAD} string, committed timestamp"


def file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = file_system(spark, path)
    return fs.exists(jvm_path)


def _manifests(spark: SparkSession, table_path: str) -> DataFrame:
    commits = f"{table_path}/commits"
    if not table_exists(spark, commits):
        return spark.createDataFrame([], _MANIFEST)
    return spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true").parquet(commits)


def _rows_of(files: DataFrame, table_path: str) -> DataFrame:
    """The rows of ``files`` (``FILE_ID, LOAD``), with the columns of all their loads."""
    spark = files.sparkSession
    loads = [r[0] for r in files.select(LOAD).distinct().collect()]  # one per load, not per file
    paths = [f"{table_path}/data/{load}" for load in sorted(loads)] or [f"{table_path}/data/*"]  # without rows only the columns count
    data = spark.read.option("mergeSchema", "true").parquet(*paths)
    return data.join(files.select(FILE_ID, LOAD), [FILE_ID, LOAD], "left_semi")


@dataclass(frozen=True)
class IngestResult:
    """One load: its raw table, its manifest, the columns of its extract and how many rows it has."""

    table_path: str
    manifest_path: str
    rows_written: int
    columns: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of this load."""
        rows = _rows_of(spark.read.schema(_MANIFEST).parquet(self.manifest_path), self.table_path)
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in self.columns])


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of a raw table: of every source file ever loaded, its latest version."""
    newest = Window.partitionBy(FILE_ID).orderBy(F.desc("committed"), F.desc(LOAD))
    files = _manifests(spark, table_path).withColumn("n", F.row_number().over(newest)).where("n = 1")
    return _rows_of(files, table_path).drop(FILE_ID, LOAD)


def append_load(df: DataFrame, table_path: str) -> IngestResult:
    """Load conformed rows (with source file columns) into a raw table.

    A file whose path, size and modification time match an earlier finished
    load keeps the rows of that load; all others are written anew. An extract
    without rows leaves an empty table with its columns.
    """
    spark = df.sparkSession
    load = f"load-{uuid.uuid4().hex}"
    columns = tuple(c for c in df.columns if c not in SOURCE_COLUMNS)
    file_id = F.sha1(F.col(SOURCE_FILE))
    files = df.select(*SOURCE_COLUMNS).distinct().select(file_id.alias(FILE_ID), SOURCE_SIZE, SOURCE_MTIME)
    known = _manifests(spark, table_path).groupBy(FILE_ID, SOURCE_SIZE, SOURCE_MTIME).agg(F.min(LOAD).alias("earlier"))
    manifest = files.join(known, [FILE_ID, SOURCE_SIZE, SOURCE_MTIME], "left").select(
        FILE_ID, SOURCE_SIZE, SOURCE_MTIME, F.coalesce("earlier", F.lit(load)).alias(LOAD), F.current_timestamp().alias("committed"))

    prepared = f"{table_path}/prepared/{load}"  # one row per file
    manifest.write.parquet(prepared)
    manifest = spark.read.schema(_MANIFEST).parquet(prepared)
    fresh = manifest.where(F.col(LOAD) == load).select(FILE_ID, LOAD)
    if not (fresh.isEmpty() and table_exists(spark, f"{table_path}/data")):
        rows = df.withColumn(FILE_ID, file_id).drop(*SOURCE_COLUMNS)
        rows.join(fresh, FILE_ID).write.parquet(f"{table_path}/data/{load}")

    committed = f"{table_path}/commits/{load}"
    fs, target = file_system(spark, committed)
    fs.mkdirs(target.getParent())
    if not fs.rename(file_system(spark, prepared)[1], target):
        raise OSError(f"could not commit {committed}")
    result = IngestResult(table_path, committed, 0, columns)
    return IngestResult(table_path, committed, result.read(spark).count(), columns)


def ingest_extract(conformed: DataFrame, table_path: str) -> IngestResult:
    """Ingest conformed extract rows (read with ``keep_source=True``) into ``table_path``."""
    if SOURCE_FILE not in conformed.columns:
        raise ValueError("ingest needs the source file column; read the extract with keep_source=True")
    return append_load(conformed, table_path)
