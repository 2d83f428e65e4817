"""Hashes of words and byte windows over many texts at once, with numpy.

A polynomial hash turns any stretch of bytes into the difference of two prefix
sums, so all words or all windows of a block of texts are hashed in a few
vector operations. Sums wrap around modulo 2**64; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 17

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[128:] = True  # letters outside ASCII
for _first, _last in ("09", "AZ", "az"):
    _IN_WORD[ord(_first):ord(_last) + 1] = True


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes have equal hashes.

    ``ends`` may have more columns than ``starts``, for several spans from each start.
    """
    size = 1 << max(17, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_blocks(texts: pa.Array, size: int = _BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts in blocks of about ``size`` bytes: first row, UTF-8 bytes, and the texts' limits in them.

    A longer text forms a block of its own. Null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + size, "right")) - 1)
        yield row, data[limits[row]:limits[end]], limits[row:end + 1] - limits[row]
        row = end


def word_hashes(data: np.ndarray, limits: np.ndarray, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a block, A-Z folded, and the texts' limits among them.

    A word is a run of letters, digits and bytes above ASCII. With
    ``beginnings`` each word has a row of hashes: its own, and those of its
    first so many bytes (all of a shorter word).
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    opens, closes = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    opens[1:] &= ~inside[:-2]
    edges = limits[1:-1][(limits[1:-1] > 0) & (limits[1:-1] < len(data))]  # words do not run on into the next text
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    texts = np.searchsorted(starts, limits)
    if beginnings:
        starts = starts[:, None]
        ends = np.concatenate([ends[:, None], np.minimum(ends[:, None], starts + np.array(beginnings))], axis=1)
    return hashed_spans(_FOLDED[data], starts, ends), texts
