"""Streaming jobs: each drains the extract files available now, then returns its output table."""

from claimlens.streaming.claims import (
    merge_claims_by_key,
    stream_claims_staging,
    stream_monthly_claims_summary,
    stream_provider_running_totals,
    stream_quality_counts,
    windowed_claim_counts_with_watermark,
)
from claimlens.streaming.people import incremental_beneficiary_history, upsert_beneficiary_dimension

__all__ = [
    "incremental_beneficiary_history",
    "merge_claims_by_key",
    "stream_claims_staging",
    "stream_monthly_claims_summary",
    "stream_provider_running_totals",
    "stream_quality_counts",
    "upsert_beneficiary_dimension",
    "windowed_claim_counts_with_watermark",
]
