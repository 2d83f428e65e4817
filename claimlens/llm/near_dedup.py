"""Near-duplicate documents by order MinHash, verified by alignment.

A sketch of a document is a pair of runs of five words, the two least under a
random order, kept in the order of the text. Repeated runs count as different
ones by their occurrence number. Two documents share a sketch more often the
fewer edits lie between them, and rarely when the same runs stand in another
order. Documents that share any of several sketches are aligned word by word,
unless their lengths or their counts of words rule out a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructType

from claimlens.llm.text_bytes import mixed, text_blocks, word_hashes
from claimlens.operators.components import component_labels
from claimlens.operators.joins import join_per_key
from claimlens.sources.scratch import stored

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BINS = 2048
_SUMMED = 8  # bins compared as one at first
_COMPARED_TOGETHER = 4096  # members of a sketch


def _word_runs(words: np.ndarray, limits: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, occurrence-labelled, and the texts' limits among them.

    A shorter text is one run; a text without words has none.
    """
    counts = np.diff(limits)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    first = limits[text] + np.arange(ends[-1]) - ends[text]
    hashes = np.zeros(ends[-1], np.uint64)
    for i in range(length):
        at = first + i
        inside = at < limits[text + 1]
        hashes = np.where(inside, mixed(hashes + words[np.where(inside, at, 0)] + _STEP), hashes)
    order = np.lexsort((hashes, text))  # stable: equal runs stay in text order
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    place = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(occurrence > 0, mixed(hashes + occurrence * _STEP), hashes), ends


def order_sketches(runs: np.ndarray, limits: np.ndarray, sketches: int) -> np.ndarray:
    """A row of sketches for each text that has runs."""
    starts = limits[:-1][np.diff(limits) > 0]
    if not len(starts):
        return np.zeros((0, sketches), np.uint64)
    result = np.empty((len(starts), sketches), np.uint64)
    top, places = np.uint64(2 ** 64 - 1), np.arange(len(runs), dtype=np.uint64)
    place_bits = np.uint64(max(20, len(runs).bit_length()))
    seeds = mixed(np.arange(1, sketches + 1, dtype=np.uint64) * _STEP)
    for i, seed in enumerate(seeds):
        # Runs are mixed already, so a product orders them at random; the low bits tell where the least one stands.
        values = (runs ^ seed) * (mixed(seeds[i:i + 1]) | np.uint64(1)) >> place_bits << place_bits | places
        picked = []
        for _ in range(2):
            at = (np.minimum.reduceat(values, starts) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
            at = np.where(at < len(runs), at, starts)
            picked.append(at)
            values[at] = top
        early, late = np.minimum(*picked), np.maximum(*picked)
        result[:, i] = mixed(runs[early] + mixed(runs[late] + _STEP))
    return result


def fingerprints(text: Column, sketches: int = 80, run_length: int = 5) -> Column:
    """Two hashes of a text's whole word sequence, its number of words, then its sketches (none where there are no words)."""
    @F.arrow_udf(ArrayType(LongType()))
    def prints(texts: pa.Array) -> pa.Array:
        rows = []
        for _, data, limits in text_blocks(texts):
            words, ends = word_hashes(data, limits)
            sums = np.zeros((2, len(words) + 1), np.uint64)
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)
            for i in range(2):
                np.cumsum(mixed(words + (np.uint64(2) * place + np.uint64(i)) * _STEP), out=sums[i, 1:])
            whole = (sums[:, ends[1:]] - sums[:, ends[:-1]]).T
            sketched = iter(order_sketches(*_word_runs(words, ends, run_length), sketches))
            counts = np.diff(ends).astype(np.uint64)
            rows += [np.concatenate([a, [n], next(sketched)]) if n else np.append(a, n) for a, n in zip(whole, counts)]
        return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))

    return prints(text)


def banded_distance(a: list, b: list, most: int) -> int:
    """Edit distance of two sequences, or some number above ``most`` when it is larger.

    Computes only the band of ``most`` cells on either side of the diagonal.
    The steps between neighbouring cells of a column are bits of one integer,
    so a column takes a few integer operations.
    """
    rows = len(a)
    if abs(rows - len(b)) > most:
        return most + 1
    band = (1 << (2 * most + 1)) - 1
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    rises, falls = band >> most << most, 0
    distance = min(most, rows)
    for column, item in enumerate(b, 1):
        top = column - most - 1  # first row of the band
        equal = places.get(item, 0)
        equal = (equal >> top if top >= 0 else equal << -top) & band
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & band
        right_up = (falls | ~(diagonal | rises)) & band
        right_down = diagonal & rises
        if column <= rows - most:
            distance += not diagonal >> (2 * most)
        else:
            last = rows - column + most
            distance += (right_up >> last & 1) - (right_down >> last & 1)
        diagonal >>= 1
        rises, falls = (right_down | ~(diagonal | right_up)) & band, diagonal & right_up
    return distance


def word_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """1 less the edits per word of the longer text; 0 when that is below ``least``."""
    longer = max(len(a), len(b))
    most = int((1 - least) * longer + 1e-9)
    if not longer or abs(len(a) - len(b)) > most:
        return 0.0
    same = np.flatnonzero(a[:min(len(a), len(b))] != b[:min(len(a), len(b))])
    head = int(same[0]) if len(same) else min(len(a), len(b))
    a, b = a[head:], b[head:]
    in_a, in_b = (np.unique(x, return_counts=True) for x in (a, b))
    _, i, j = np.intersect1d(in_a[0], in_b[0], assume_unique=True, return_indices=True)
    if max(len(a), len(b)) - np.minimum(in_a[1][i], in_b[1][j]).sum() > most:  # too few words in common
        return 0.0
    edits = banded_distance(a.tolist(), b.tolist(), most)
    return 1 - edits / longer if edits <= most else 0.0


def aligned_similarity(a: Column, b: Column, least: float) -> Column:
    @F.arrow_udf(DoubleType())
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        def words(texts):
            for _, data, limits in text_blocks(texts):
                hashes, ends = word_hashes(data, limits)
                yield from np.split(hashes, ends[1:-1])

        return pa.array([word_similarity(x, y, least) for x, y in zip(words(left), words(right))], pa.float64())

    return similarity(a, b)


def word_bags(text: Column) -> Column:
    """A text's number of words, and how many of them fall into each of 2048 bins by their hash (255 at most)."""
    @F.arrow_udf(StructType().add("size", IntegerType()).add("bins", BinaryType()))
    def bags(texts: pa.Array) -> pa.Array:
        sizes, bins = [], []
        for _, data, limits in text_blocks(texts):
            words, ends = word_hashes(data, limits)
            counts = np.diff(ends)
            cells = np.repeat(np.arange(len(counts)), counts) * _BINS + (words % np.uint64(_BINS)).astype(np.int64)
            held = np.minimum(np.bincount(cells, minlength=len(counts) * _BINS), 255).astype(np.uint8)
            sizes += counts.tolist()
            bins += [row.tobytes() for row in held.reshape(-1, _BINS)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(bins, pa.binary())], ["size", "bins"])

    return bags(text)


def possible_pairs(cells: np.ndarray, sizes: np.ndarray, bins: np.ndarray, least: float, marks: np.ndarray | None = None,
                   turns: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within a cell that may reach the similarity ``least``; rows are ordered by cell and size.

    An edit changes one word of either text at most, so words that only one
    of them has are a lower bound of the edits. No similar pair is left out.
    Sums of bins rule out most pairs at less cost, so they come first. With the
    texts' sketches (``marks``) and the number of the one that each cell stands
    for (``turns``), a pair is only found in the cell of the first that it shares.
    """
    coarse = bins.reshape(len(bins), bins.shape[1] // _SUMMED, _SUMMED).sum(2, dtype=np.uint16)
    at = np.arange(len(cells))
    for gap in range(1, len(cells)):
        at = at[at + gap < len(cells)]
        most = ((1 - least) * sizes[at + gap] + 1e-9).astype(int)
        near = (cells[at] == cells[at + gap]) & (sizes[at + gap] - sizes[at] <= most)
        at, most = at[near], most[near]  # sizes ascend: what is too far apart now stays so
        if not len(at):
            return
        for first in range(0, len(at), 4096):
            a, room = at[first:first + 4096], most[first:first + 4096]
            b = a + gap
            for counts in (coarse, bins):
                if counts is bins and marks is not None:
                    own = (marks[a] == marks[b]).argmax(1) == turns[a]
                    a, b, room = a[own], b[own], room[own]
                apart = (np.maximum(counts[a], counts[b]) - np.minimum(counts[a], counts[b])).sum(1, dtype=np.int64)
                fits = apart + sizes[b] - sizes[a] <= 2 * room
                a, b, room = a[fits], b[fits], room[fits]
            yield a, b


def _pairs_in_cells(least: float):
    """For partitions ordered by cell and size: pairs of different classes that may be similar."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            cell, size, part, group, ids = (table[name].to_numpy() for name in ("cell", "size", "part", "component", "id"))
            own = table["own"].to_numpy()
            bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(-1, _BINS)
            marks = table["marks"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            for a, b in possible_pairs(cell, size, bins, least, marks, table["n"].to_numpy()):
                new = (group[a] != group[b]) & (own[a] | (part[a] != part[b]))
                a, b = ids[a[new]], ids[b[new]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cell = held["cell"].to_numpy()
            last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
            if last:
                yield from found(held[:last])
                held = held[last:]
        if held is not None:
            yield from found(held)

    return search


def _pairs_left(met: DataFrame, classes: DataFrame, bodies: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` that share a sketch, are of different classes so far and may still be similar.

    ``met`` has the members of each sketch without its first one, which is aligned
    with all of them already. Members of a crowded sketch are compared in parts by
    several tasks, and each pair once, whatever number of sketches it shares.
    """
    members = met.select("key", "n", F.col("b").alias("id")).join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    open_ = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    open_ = open_.where("low <> high").select("key", F.ceil(F.col("members") / _COMPARED_TOGETHER).alias("parts"))
    members = stored(members.join(open_, "key"), "crowded")
    bags = bodies.join(members.select("id").distinct(), "id", "left_semi").select("id", word_bags(F.col("body")).alias("bag")).join(marks, "id")
    split = members.join(bags, "id").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = split.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "id", "component", "part",
                         (F.col("part") == F.col("other")).alias("own"), "n", "marks", "bag.*")
    kind = bodies.schema["id"].dataType
    return cells.repartition("cell").sortWithinPartitions("cell", "size").mapInArrow(
        _pairs_in_cells(least), StructType().add("a", kind).add("b", kind)).distinct()


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, sketches: int = 80, run_length: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id, class_size, links`` for every document.

    A class is a connected component of documents linked by a similarity of at
    least ``least``: 1 less the word edits per word of the longer text, with A-Z
    folded and everything but words ignored. Its least id names it. ``links``
    counts the verified links to documents with other words. Copies are found
    by their sketches: with 80, about 95 in 100 pairs at a similarity of 0.8
    whose edits are scattered over the text, and nearly all others.

    Texts with the same words are one node, so copies of any number cost no
    comparison. Documents that share a sketch are first aligned with one of
    them. That joins most near copies; what is then still apart, as where many
    documents hold the same long passage, is aligned pair by pair unless the
    counts of words rule it out. ``id_col`` is unique and not null. Texts
    without words, null ones included, form one class.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), sketches, run_length).alias("prints")), "prints")
    whole = [F.col("prints")[0].alias("x"), F.col("prints")[1].alias("y")]
    texts = prints.groupBy(*whole).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = prints.join(texts.select(F.col("node").alias("id")), "id", "left_semi").select("id", F.col("prints")[2].alias("words"), F.slice("prints", 4, sketches).alias("marks"))

    shared = nodes.select("id", "words", F.posexplode("marks").alias("n", "mark")).select("id", "words", "n", F.xxhash64("n", "mark").alias("key"))
    firsts = shared.groupBy("key").agg(F.min(F.struct("id", "words")).alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stored(shared.join(firsts, "key").where("first.id <> id").select(
        "key", "n", F.col("first.id").alias("a"), F.col("id").alias("b"), (
            F.least("words", "first.words") >= least * F.greatest("words", "first.words") - 1e-6).alias("near")), "met")
    pairs = met.where("near").select("a", "b").distinct()  # texts of too different lengths need no alignment

    involved = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Near copies grow with the corpus: join them by merging at every size instead of broadcasting them while they are few.
    bodies = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(involved.hint("merge"), "id"), "bodies")

    def similar(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(bodies.select(F.col("id").alias("b"), F.col("body").alias("body_b")), "b").join(
            bodies.select(F.col("id").alias("a"), F.col("body").alias("body_a")), "a")
        aligned = compared.select("a", "b", aligned_similarity(F.col("body_a"), F.col("body_b"), least).alias("similarity"))
        return stored(aligned.where(F.col("similarity") >= least).select("a", "b"), "near-links")

    links = similar(pairs)
    early = stored(component_labels(links), "early-classes")
    more = similar(_pairs_left(met, early, bodies, prints.select("id", F.slice("prints", 4, sketches).alias("marks")), least))
    links = links.union(more).distinct()

    # The later links join classes, which are far fewer than documents.
    ends = more
    for end in "ab":
        ends = ends.join(early.select(F.col("node").alias(end), F.col("component").alias(f"class_{end}")), end, "left").withColumn(
            f"class_{end}", F.coalesce(f"class_{end}", end))
    joined = component_labels(ends.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    classes = early.union(joined.select("node", "node")).distinct().join(joined.toDF("component", "class_id"), "component", "left").select(
        "node", F.coalesce("class_id", "component").alias("class_id"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    known = texts.join(classes, "node", "left").join(degrees, "node", "left").select(
        "x", "y", "copies", F.coalesce("class_id", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    sizes = known.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    known = known.select("x", "y", "class_id", "links").join(sizes, "class_id")
    return join_per_key(prints.select("id", *whole), known, ["x", "y"]).select(F.col("id").alias(id_col), "class_id", "class_size", "links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with all their columns."""
    classes = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, **options)
    return docs.join(classes.where(F.col(id_col) == F.col("class_id")).select(id_col), id_col, "left_semi")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
