"""Streaming reads of the extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimlens.domain import (
    BENEFICIARY_EXTRACT_COLUMNS,
    BENEFICIARY_FILE,
    BENEFICIARY_HEADERS,
    INPATIENT,
    INPATIENT_CODE_FAMILIES,
    INPATIENT_EXTRACT_COLUMNS,
    INPATIENT_FILE,
    INPATIENT_HEADERS,
    OUTPATIENT_CODE_FAMILIES,
    OUTPATIENT_EXTRACT_COLUMNS,
    OUTPATIENT_FILE,
    OUTPATIENT_HEADERS,
)
from claimlens.sources.extracts import conform_extract, file_name_glob, file_path_pattern

_LAYOUTS = {
    "beneficiaries": (BENEFICIARY_FILE, BENEFICIARY_EXTRACT_COLUMNS, BENEFICIARY_HEADERS, ()),
    INPATIENT: (INPATIENT_FILE, INPATIENT_EXTRACT_COLUMNS, INPATIENT_HEADERS, INPATIENT_CODE_FAMILIES),
    "outpatient": (OUTPATIENT_FILE, OUTPATIENT_EXTRACT_COLUMNS, OUTPATIENT_HEADERS, OUTPATIENT_CODE_FAMILIES),
}


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def extract_stream(spark: SparkSession, source_dir: str, kind: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed text rows of one extract (``beneficiaries``, ``inpatient`` or ``outpatient``) as files arrive."""
    fragment, columns, headers, families = _LAYOUTS[kind]
    reader = (
        spark.readStream.format(fmt)
        .schema(text_schema(columns))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_name_glob(fragment))
    )
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arriving = reader.load(source_dir).where(F.col("_metadata.file_path").rlike(file_path_pattern(fragment)))
    return conform_extract(arriving, headers, families)
