"""One consistent build of every dataset over one set of raw tables.

``ClaimsBuild`` holds the three raw DataFrames and derives each dataset once,
lazily, so marts, checks and analyses built from the same object share their
upstream plans (and, after ``materialize``, their computed rows).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import intermediate, marts, staging
from claimlens.sources import Lake, read_beneficiary_extract, read_inpatient_extract, read_outpatient_extract
from claimlens.sources.extracts import conform_extract, read_text_files
from claimlens.sources.raw_tables import IngestResult, ingest_extract
from claimlens.sources.scratch import stored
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

RAW_TABLES = {
    "beneficiaries": (BENEFICIARY_FILE, BENEFICIARY_HEADERS, ()),
    "inpatient_claims": (INPATIENT_FILE, INPATIENT_HEADERS, INPATIENT_CODE_FAMILIES),
    "outpatient_claims": (OUTPATIENT_FILE, OUTPATIENT_HEADERS, OUTPATIENT_CODE_FAMILIES),
}


def ingest_raw_table(spark: SparkSession, source_dir: str, table: str, lake: Lake,
                     fmt: str = "parquet") -> IngestResult:
    """Find, read, conform and load one extract into its raw table (idempotent per file)."""
    fragment, headers, families = RAW_TABLES[table]
    conformed = conform_extract(read_text_files(spark, source_dir, fragment, fmt, with_source=True), headers,
                                families, keep_source=True)
    return ingest_extract(conformed, lake.raw(table))


@dataclass
class ClaimsBuild:
    """Raw tables plus every dataset derived from them."""

    raw_beneficiaries: DataFrame
    raw_inpatient: DataFrame
    raw_outpatient: DataFrame
    as_of: dt.date | str | None = None
    loads: dict[str, IngestResult] = field(default_factory=dict)

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                      fmt: str = "parquet") -> ClaimsBuild:
        """Build straight from the extract files (no raw tables written)."""
        return cls(
            read_beneficiary_extract(spark, source_dir, fmt),
            read_inpatient_extract(spark, source_dir, fmt),
            read_outpatient_extract(spark, source_dir, fmt),
            as_of,
        )

    @classmethod
    def from_ingest(cls, spark: SparkSession, source_dir: str, lake: Lake, as_of: dt.date | str | None = None,
                    fmt: str = "parquet") -> ClaimsBuild:
        """Load the three extracts into raw tables, then build from what was written."""
        loads = {t: ingest_raw_table(spark, source_dir, t, lake, fmt) for t in RAW_TABLES}
        return cls(
            loads["beneficiaries"].read(spark),
            loads["inpatient_claims"].read(spark),
            loads["outpatient_claims"].read(spark),
            as_of,
            loads,
        )

    @cached_property
    def people(self) -> DataFrame:
        return staging.stage_beneficiaries(self.raw_beneficiaries)

    @cached_property
    def inpatient(self) -> DataFrame:
        return staging.stage_inpatient(self.raw_inpatient)

    @cached_property
    def outpatient(self) -> DataFrame:
        return staging.stage_outpatient(self.raw_outpatient)

    @cached_property
    def claims(self) -> DataFrame:
        return intermediate.claims_combined(self.inpatient, self.outpatient)

    @cached_property
    def claims_with_beneficiary(self) -> DataFrame:
        return intermediate.claims_with_beneficiary(self.claims, self.people)

    @cached_property
    def enriched(self) -> DataFrame:
        return intermediate.beneficiaries_enriched(self.people, self.inpatient, self.outpatient, self.as_of)

    @cached_property
    def providers(self) -> DataFrame:
        return intermediate.providers_summary(self.claims)

    @cached_property
    def claims_summary(self) -> DataFrame:
        return marts.claims_summary(self.claims_with_beneficiary)

    @cached_property
    def beneficiary_outcomes(self) -> DataFrame:
        return marts.beneficiary_outcomes(self.enriched)

    @cached_property
    def provider_performance(self) -> DataFrame:
        return marts.provider_performance(self.providers, self.claims_with_beneficiary)

    @cached_property
    def condition_analysis(self) -> DataFrame:
        return marts.condition_analysis(self.enriched)

    def mart(self, name: str) -> DataFrame:
        return {
            "claims_summary": lambda: self.claims_summary,
            "beneficiary_outcomes": lambda: self.beneficiary_outcomes,
            "provider_performance": lambda: self.provider_performance,
            "condition_analysis": lambda: self.condition_analysis,
        }[name]()

    def materialize(self) -> None:
        """Write the datasets several outputs read, once each, and read them back.

        Staged and intermediate datasets become scratch tables in the shared
        checkpoint folder, each computed from those before it. Every later mart
        and check reads only the columns it needs, and a lost executor costs a
        re-read. Call before deriving marts or checks from this build.
        """
        for name in ("people", "inpatient", "outpatient", "claims", "claims_with_beneficiary", "enriched", "providers"):
            self.__dict__[name] = stored(getattr(self, name), name)


MART_NAMES = ("claims_summary", "beneficiary_outcomes", "provider_performance", "condition_analysis")


def register_views(build: ClaimsBuild, prefix: str = "") -> list[str]:
    """Expose every dataset of a build to SQL as a temporary view; returns the view names.

    Views are lazy: a SQL query over them plans together with the datasets,
    so filters and column pruning still reach the extract scans.
    """
    datasets = {
        "raw_beneficiaries": build.raw_beneficiaries,
        "raw_inpatient_claims": build.raw_inpatient,
        "raw_outpatient_claims": build.raw_outpatient,
        "stage_beneficiaries": build.people,
        "stage_inpatient_claims": build.inpatient,
        "stage_outpatient_claims": build.outpatient,
        "claims_combined": build.claims,
        "claims_with_beneficiary": build.claims_with_beneficiary,
        "beneficiaries_enriched": build.enriched,
        "providers_summary": build.providers,
        **{name: build.mart(name) for name in MART_NAMES},
    }
    names = []
    for name, df in datasets.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
