"""Helpers that write small extract files for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_parquet(path: str, rows: list[dict], columns: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table({c: pa.array([r.get(c) for r in rows], pa.string()) for c in columns})
    pq.write_table(table, path)


def split_extracts(source_dir: str, target_dir: str, parts: int) -> None:
    """Copy each claims extract of ``source_dir`` into ``parts`` files, in row order."""
    for name in ("beneficiary_summary", "inpatient_claims", "outpatient_claims"):
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            chunk = table.slice(i * step, step)
            pq.write_table(chunk, os.path.join(target_dir, f"{name}_{i:03d}.parquet"))
