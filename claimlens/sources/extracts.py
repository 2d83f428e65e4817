"""Reading the three raw extracts as text with readable column names.

Files are found by a case-insensitive name fragment at any folder depth, as are
the part files of a table that was written as a folder of that name; every
field is read as text (no type inference) and missing-value tokens become
NULL. Nothing is trimmed or validated here, so codes keep leading zeros.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from claimlens.domain import (
    BENEFICIARY_FILE,
    BENEFICIARY_HEADERS,
    INPATIENT_CODE_FAMILIES,
    INPATIENT_FILE,
    INPATIENT_HEADERS,
    OUTPATIENT_CODE_FAMILIES,
    OUTPATIENT_FILE,
    OUTPATIENT_HEADERS,
)
from claimlens.functions.parsing import null_tokens_sql, quote_name

SOURCE_FILE = "_source_file"
SOURCE_SIZE = "_source_size"
SOURCE_MTIME = "_source_mtime"
SOURCE_COLUMNS = (SOURCE_FILE, SOURCE_SIZE, SOURCE_MTIME)


def file_name_glob(fragment: str) -> str:
    """Glob for the names of files that may belong to an extract: with ``fragment`` in any letter case, or part files."""
    parts = [f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in fragment]
    return "{*" + "".join(parts) + "*,part-*}"


def file_path_pattern(fragment: str) -> str:
    """Regular expression for paths of files with ``fragment`` in their name, or of part files in a folder with such a name."""
    return rf"(?i){re.escape(fragment)}[^/]*(/part-[^/]*)?$"


def _extract_files(spark: SparkSession, root: str, fragment: str) -> list[str]:
    """The files under ``root`` that belong to an extract, as Spark names them (URL-encoded)."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", file_name_glob(fragment))
    belongs = re.compile(file_path_pattern(fragment)).search
    return sorted(filter(belongs, listing.load(root).inputFiles()))


def read_text_files(spark: SparkSession, root: str, fragment: str, fmt: str = "parquet",
                    with_source: bool = False) -> DataFrame:
    """All files under ``root`` whose name, or whose folder's name for part files, contains ``fragment`` (any case, any depth).

    Every column comes back as a string with a lower-case name; with
    ``with_source`` the source file's path, size and modification time are
    added (only ingest needs them, and file metadata costs scan work). Raises
    ``FileNotFoundError`` when no file matches.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
    elif fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    try:
        files = _extract_files(spark, root, fragment)
        if not files:
            raise FileNotFoundError(f"no {fmt} file matching '{fragment}' under {root}")
        df = reader.option("recursiveFileLookup", "true").load([re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)) for file in files])
    except AnalysisException as exc:
        raise FileNotFoundError(f"no {fmt} file matching '{fragment}' under {root}") from exc
    exprs = [
        f"{quote_name(f.name)} AS {quote_name(f.name.lower())}" if f.dataType.simpleString() == "string"
        else f"CAST({quote_name(f.name)} AS STRING) AS {quote_name(f.name.lower())}"
        for f in df.schema.fields
    ]
    if with_source:
        exprs += [f"_metadata.file_path AS {SOURCE_FILE}", f"_metadata.file_size AS {SOURCE_SIZE}",
                  f"_metadata.file_modification_time AS {SOURCE_MTIME}"]
    return df.selectExpr(*exprs)


def find_extract(spark: SparkSession, root: str, fragment: str, fmt: str = "parquet") -> list[str]:
    """Paths of the files an ingest of ``fragment`` would read (fails when none)."""
    files = read_text_files(spark, root, fragment, fmt).inputFiles()
    if not files:
        raise FileNotFoundError(f"no {fmt} file matching '{fragment}' under {root}")
    return sorted(files)


def conform_extract(df: DataFrame, headers: Mapping[str, str], families: Sequence[str] = (),
                    keep_source: bool = False) -> DataFrame:
    """Rename mapped headers, keep unmapped code families, NULL missing tokens.

    A mapped header absent from the input comes out as a NULL column. Unmapped
    columns whose name contains one of ``families`` keep their lower-case name;
    all other columns are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    out: list[str] = []
    for header, name in headers.items():
        if header in present:
            out.append(f"{null_tokens_sql(present[header])} AS {quote_name(name)}")
        else:
            out.append(f"CAST(NULL AS STRING) AS {quote_name(name)}")
    for col in df.columns:
        lower = col.lower()
        if lower in headers or lower in SOURCE_COLUMNS:
            continue
        if any(fragment in lower for fragment in families):
            out.append(f"{null_tokens_sql(col)} AS {quote_name(lower)}")
    if keep_source:
        out += [c for c in SOURCE_COLUMNS if c in df.columns]
    return df.selectExpr(*out)


def read_beneficiary_extract(spark: SparkSession, root: str, fmt: str = "parquet", keep_source: bool = False) -> DataFrame:
    """Beneficiary summary rows as text, 32 readable columns."""
    raw = read_text_files(spark, root, BENEFICIARY_FILE, fmt, keep_source)
    return conform_extract(raw, BENEFICIARY_HEADERS, (), keep_source)


def read_inpatient_extract(spark: SparkSession, root: str, fmt: str = "parquet", keep_source: bool = False) -> DataFrame:
    """Inpatient claim rows as text: 20 readable columns plus diagnosis and procedure codes."""
    raw = read_text_files(spark, root, INPATIENT_FILE, fmt, keep_source)
    return conform_extract(raw, INPATIENT_HEADERS, INPATIENT_CODE_FAMILIES, keep_source)


def read_outpatient_extract(spark: SparkSession, root: str, fmt: str = "parquet", keep_source: bool = False) -> DataFrame:
    """Outpatient claim rows as text: 14 readable columns plus diagnosis, procedure and HCPCS codes."""
    raw = read_text_files(spark, root, OUTPATIENT_FILE, fmt, keep_source)
    return conform_extract(raw, OUTPATIENT_HEADERS, OUTPATIENT_CODE_FAMILIES, keep_source)
