"""Extract discovery, text ingest and the table layout of a claims lake."""

from claimlens.sources.extracts import (
    conform_extract,
    find_extract,
    read_beneficiary_extract,
    read_inpatient_extract,
    read_outpatient_extract,
    read_text_files,
)
from claimlens.sources.lake import Lake, checkpoint_root
from claimlens.sources.raw_tables import IngestResult, append_load, ingest_extract

__all__ = [
    "IngestResult",
    "Lake",
    "append_load",
    "checkpoint_root",
    "conform_extract",
    "find_extract",
    "ingest_extract",
    "read_beneficiary_extract",
    "read_inpatient_extract",
    "read_outpatient_extract",
    "read_text_files",
]
