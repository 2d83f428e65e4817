"""Removal of byte passages that stand more than once in a corpus, by suffix sorting.

A passage counts from ``length`` bytes on. Sorting every suffix of a large
corpus in one place is neither possible nor needed: two equal passages also
agree on their least run of half that length (least by hash). So each text is
split into stretches whose passages share that run, and only stretches with a
run that occurs again are sorted, together with the others that have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from claimlens.llm.text_bytes import hashed_spans, text_blocks
from claimlens.operators.joins import join_per_key
from claimlens.sources.scratch import stored

_PLACE_BITS = np.uint64(28)
_SORTED_TOGETHER = 1 << 19  # bytes; sorting takes about 60 times as much memory
_SEPARATOR = 0xFF  # no byte of UTF-8 text
_STRETCH = StructType().add("run", LongType()).add("content", LongType()).add("first", IntegerType()).add("passages", IntegerType())


# Suffix sorting -----------------------------------------------------------------------------------------------------

def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts as they do."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(text)]
    return words


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` ordered by the text from each place on, to at least ``depth`` bytes."""
    at = at[np.argsort(words[at], kind="stable")]
    opens = np.ones(len(at) + 1, bool)  # where a group of so far equal suffixes begins
    opens[1:-1] = words[at[1:]] != words[at[:-1]]
    for reach in range(8, depth, 8):
        tied = np.flatnonzero(~(opens[:-1] & opens[1:]))
        if not len(tied):
            break
        group = np.cumsum(opens[:-1])[tied]
        key = words[np.minimum(at[tied] + reach, len(words) - 1)]
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        opens[tied[1:]] |= key[1:] != key[:-1]
    return at


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places where ``wanted`` holds, ordered by the text from there on, to at least ``depth`` bytes.

    Two stages: suffixes smaller than the suffix one byte later are sorted
    directly. Each other suffix starts with a byte no smaller than the next
    one, so one scan over the buckets of first bytes, in ascending order, meets
    its successor first and appends it to its own bucket in the right order.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    rises = np.append(text[run_ends[:-1]] < text[run_ends[:-1] + 1], False)  # the end of the text is smallest
    smaller = np.repeat(rises, np.diff(run_ends, prepend=-1))
    places = np.arange(len(text))
    next_smaller = np.minimum.accumulate(np.where(smaller, places, len(text) - 1)[::-1])[::-1]
    marks = np.zeros(len(text) + 1, np.int64)  # a suffix to be induced also needs those it is induced from
    np.add.at(marks, places[wanted], 1)
    np.add.at(marks, next_smaller[wanted] + 1, -1)
    needed = np.cumsum(marks)[:-1] > 0
    induced = np.append(needed & ~smaller, False)  # place -1 is none

    direct = _sort_directly(_words(text), np.flatnonzero(needed & smaller), depth)
    limits = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[len(text) - 1]:
        waiting[text[-1]].append(places[-1:])
    result = []
    for byte in range(256):
        bucket = waiting[byte]
        for found in bucket:  # grows while it is scanned: runs of one byte induce their own bucket
            before = found - 1
            before = before[induced[before] & (text[before] == byte)]
            if len(before):
                bucket.append(before)
        bucket = np.concatenate([*bucket, direct[limits[byte]:limits[byte + 1]]])
        result.append(bucket)
        before = bucket - 1
        before = before[induced[before] & (text[before] > byte)]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        parts = np.flatnonzero(np.bincount(first, minlength=256))
        for value, part in zip(parts, np.split(before, np.searchsorted(text[before], parts[1:]))):
            if len(part):
                waiting[value].append(part)
    order = np.concatenate(result).astype(np.int64)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, counted up to ``depth`` (0 for the first)."""
    words, shared = _words(text), np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for reach in range(0, depth, 8):
        a, b = order[open_ - 1] + reach, order[open_] + reach
        inside = np.maximum(a, b) < len(text)
        open_, differing = open_[inside], words[a[inside]] ^ words[b[inside]]
        equal = sum((differing >> np.uint64(64 - 8 * i) == 0).astype(np.int64) for i in range(1, 8)) + (differing == 0)
        shared[open_] += equal
        open_ = open_[equal == 8]
    return np.minimum(shared, depth)


def repeated_starts(stretches: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, at which of its places a passage starts that stands in any stretch again.

    ``copies`` tells how often each stretch occurs; its copies are not sorted again.
    """
    text = np.frombuffer(b"".join(part + bytes([_SEPARATOR]) for part in stretches), np.uint8)
    sizes = np.array([len(part) for part in stretches])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    wanted = np.zeros(len(text), bool)
    for start, size in zip(starts, sizes):
        wanted[start:start + size - length + 1] = True
    order = suffix_order(text, wanted, length)
    shared = common_prefixes(text, order, length) >= length
    again = np.zeros(len(text), bool)
    again[order[shared]] = True
    again[order[:-1][shared[1:]]] = True
    return [again[a:a + size - length + 1] | (n > 1) for a, size, n in zip(starts, sizes, copies)]


# Stretches of texts -------------------------------------------------------------------------------------------------

def _stretches(length: int):
    """A column function: a text's stretches, each with hashes of its least run and of its bytes, its first passage and their number."""
    half = length // 2
    span = length - half + 1  # runs in a passage

    @F.arrow_udf(ArrayType(_STRETCH))
    def split(texts: pa.Array) -> pa.Array:
        columns, counts = [], []
        for _, data, limits in text_blocks(texts):
            places = np.arange(max(0, len(data) - half + 1))
            runs = hashed_spans(data, places, places + half)
            least = runs >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64)
            width = 1
            while width * 2 <= span:  # minimum over 2, 4, 8 ... runs, then over a passage's
                least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
                width *= 2
            rest = span - width
            least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
            text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))[:len(least)]
            passages = np.flatnonzero(np.arange(len(least)) + length <= limits[text + 1])
            at, text = (least[passages] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64), text[passages]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
            opens = np.flatnonzero(fresh)
            number = np.diff(np.append(opens, len(at)))
            first, text = passages[opens], text[opens]
            content = hashed_spans(data, first, first + number + length - 1)
            columns.append((runs[at[opens]].view(np.int64), content.view(np.int64), (first - limits[text]).astype(np.int32), number.astype(np.int32)))
            counts.append(np.bincount(text, minlength=len(limits) - 1))
        joined = [np.concatenate(parts) for parts in zip(*columns)] if columns else [np.zeros(0, t) for t in ("i8", "i8", "i4", "i4")]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.zeros(0, int)]))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in joined], _STRETCH.names))

    return split


def _sorted_groups(length: int):
    """For partitions ordered by run: which passages of each stretch stand again, as ranges of starts."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def ranges() -> pa.RecordBatch:
            found = repeated_starts([row[2] for row in rows], np.array([row[3] for row in rows]), length)
            out = []
            for (run, content, *_), again in zip(rows, found):
                edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0)).tolist()
                out += [(run, content, a, b) for a, b in zip(edges[::2], edges[1::2])]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                              ["run", "content", "from_start", "to_start"])

        size, last = 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > _SORTED_TOGETHER and row[0] != last:
                    yield ranges()
                    size = 0
                rows.append(row)
                size, last = size + len(row[2]), row[0]
        if rows:
            yield ranges()

    return sort


@F.arrow_udf(ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
def _merged(spans: pa.Array) -> pa.Array:
    """Sorted spans with overlapping and touching ones joined."""
    rows = []
    for row in spans.to_pylist():
        joined: list[dict] = []
        for span in row:
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(span)
        rows.append(joined)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                      most_sorted: int = 50_000) -> DataFrame:
    """``id_col, body, spans`` for every document: its UTF-8 bytes and the spans (start, end) covered by repeated passages.

    A span covers every string of ``length`` bytes that also starts at another
    place in any document, the same one included; overlapping places count.
    Matches never cross documents. Null texts are empty; shorter texts have no
    spans. ``id_col`` is unique and not null.

    Equal stretches are counted before they move and sorted once. A run with
    more than ``most_sorted`` different stretches would burden one task: there
    each passage is counted by a hash of its own, which gives the same result.
    """
    # Both joins with the texts are on present ids, so that Spark moves the texts once for the two.
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stretches = texts.select("id", F.explode(_stretches(length)("text")).alias("s")).select("id", "s.*")
    again = stretches.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    members = stored(join_per_key(stretches, again, "run"), "stretches")

    one = members.groupBy("run", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "first", "passages")).alias("one"))
    crowded = one.groupBy("run").agg(F.count(F.lit(1)).alias("different")).where(F.col("different") > most_sorted).select("run", F.lit(True).alias("crowded"))
    one = one.join(crowded, "run", "left").select("run", "content", "copies", "crowded", "one.*")
    bodies = texts.select("id", F.col("text").cast("binary").alias("body"))
    cut = one.join(bodies, "id").select("run", "content", "copies", "crowded", "passages",
                                        F.substring("body", F.col("first") + 1, F.col("passages") + (length - 1)).alias("bytes"))
    ordered = cut.where(F.col("crowded").isNull()).select("run", "content", "bytes", "copies").repartition("run").sortWithinPartitions("run")
    ranges = ordered.mapInArrow(_sorted_groups(length), "run long, content long, from_start int, to_start int")

    single = cut.where("crowded").select("run", "content", "copies", F.explode(F.sequence(F.lit(0), F.col("passages") - 1)).alias("at"), "bytes")
    single = single.select("run", "content", "copies", "at", F.md5(F.substring("bytes", F.col("at") + 1, F.lit(length))).alias("passage"))
    counted = single.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1")
    ranges = ranges.union(single.join(counted, "passage").select("run", "content", "at", F.col("at") + 1))

    spans = members.join(ranges, ["run", "content"]).select(
        "id", F.struct((F.col("first") + F.col("from_start")).alias("start"), (F.col("first") + F.col("to_start") + (length - 1)).alias("end")).alias("span"))
    spans = spans.groupBy("id").agg(F.array_sort(F.collect_list("span")).alias("spans")).select("id", _merged("spans").alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return bodies.join(spans, "id", "left").select(F.col("id").alias(id_col), "body", F.coalesce("spans", none).alias("spans"))


def without_spans(body, spans):
    """``body`` (bytes) without its ``spans``, which are sorted and apart."""
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    step = lambda state, span: F.struct(
        F.concat(state["kept"], F.substring(body, state["at"] + 1, span["start"] - state["at"])).alias("kept"), span["end"].alias("at"))
    finish = lambda state: F.concat(state["kept"], F.substring(body, state["at"] + 1, F.octet_length(body)))
    return F.when(F.size(spans) == 0, body).otherwise(F.aggregate(spans, start, step, finish))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; no row goes, and other columns stay.

    Where a cut divides a character its rest is dropped, as are replacement
    characters (U+FFFD).
    """
    found = repeated_passages(docs, id_col=id_col, text_col=text_col, **options)
    kept = F.make_valid_utf8(without_spans(F.col("body"), F.col("spans")).cast("string"))
    texts = found.select(id_col, F.replace(kept, F.lit("\ufffd"), F.lit("")).alias("kept_text"))
    joined = docs.join(texts, id_col)
    return joined.select(*[F.col("kept_text").alias(text_col) if name == text_col else F.col(name) for name in docs.columns])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in passages of 200 bytes, and the digest of what remains."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", F.octet_length("body").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2(without_spans(F.col("body"), F.col("spans")), 256).alias("kept_sha256"))
