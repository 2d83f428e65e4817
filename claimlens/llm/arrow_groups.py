"""Reading sorted partitions group by group inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows at which a new combination of ``keys`` begins; equal ones stand together."""
    fresh = np.zeros(len(table), bool)
    fresh[:1] = True
    for key in keys:
        codes = table[key].combine_chunks()
        if not pa.types.is_integer(codes.type):
            codes = codes.dictionary_encode().indices
        codes = codes.to_numpy(zero_copy_only=False)
        fresh[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(fresh)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups only, each with the rows at which its groups begin and its length.

    The rows come sorted by ``keys``. Memory holds one batch and the group that runs on past it.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = group_starts(held, keys)
        if len(starts) > 1:
            yield held[:starts[-1]], starts
            held = held[starts[-1]:]
    if held is not None:
        yield held, np.append(group_starts(held, keys), len(held))
