"""Near-duplicate embeddings by lattice hashing, verified by their cosine.

A table projects unit vectors onto eight random directions and assigns each to
the nearest point of the E8 lattice, whose cells are the roundest that tile eight
dimensions. A vector near a border also visits the cells beyond it. Vectors that
meet in a cell of any table are compared exactly. The lattice gets finer as the
number of vectors grows, so that those in a cell grow with its cube root only; how
many tables that takes is found by trying random pairs right at the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from claimlens.llm.arrow_groups import whole_groups
from claimlens.llm.nearest_neighbours import usable_vectors
from claimlens.llm.text_bytes import mixed
from claimlens.operators.components import component_labels
from claimlens.sources.scratch import stored

_COMPARED_TOGETHER = 1024  # members of a cell


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin, all at a distance of sqrt(2)."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


_NEXT = _shortest_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each point: all coordinates whole or all half-whole, with an even sum."""
    best, best_gap = None, None
    for shift in (0.0, 0.5):
        whole = np.rint(points - shift)
        rest = points - shift - whole
        odd = np.flatnonzero(whole.sum(1) % 2)
        worst = np.abs(rest[odd]).argmax(1)  # the cheapest coordinate to round the other way
        whole[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        found = whole + shift
        gap = ((points - found) ** 2).sum(1)
        best, best_gap = (found, gap) if best is None else (np.where((gap < best_gap)[:, None], found, best), np.minimum(gap, best_gap))
    return best


@dataclass(frozen=True)
class LatticeTables:
    """Projections and shifts of all tables, the scale of the lattice and how many further cells a vector may visit."""

    projections: np.ndarray
    shifts: np.ndarray
    scale: float
    reach: float
    visits: int = 6

    @classmethod
    def random(cls, dimensions: int, tables: int, scale: float, least: float, seed: int = 0) -> LatticeTables:
        pick = np.random.default_rng(seed)
        projections = np.stack([np.linalg.qr(pick.normal(size=(max(dimensions, 8), 8)))[0][:dimensions] for _ in range(tables)])
        typical = scale * np.sqrt(2 * (1 - least) / dimensions)  # how far apart a pair at the threshold lies along one direction
        return cls(projections, pick.uniform(0, 2, (tables, 8)), scale, 2 * typical)

    @classmethod
    def fitting(cls, dimensions: int, vectors: int, least: float, recall: float, fineness: float = 2.0) -> LatticeTables:
        """Tables for so many vectors in which at least the share ``recall`` of pairs at the threshold meet (two at least)."""
        scale = fineness * max(vectors, 2) ** (1 / 12)
        trial = cls.random(dimensions, 8, scale, least)
        pick = np.random.default_rng(1)
        one, other = pick.normal(size=(2, 2000, dimensions))
        one /= np.linalg.norm(one, axis=1)[:, None]
        other -= (one * other).sum(1)[:, None] * one
        other = least * one + np.sqrt(1 - least ** 2) * other / np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
        met = np.mean([(a[:, :, None] == b[:, None]).any((1, 2)).mean() for a, b in zip(trial.by_table(one), trial.by_table(other, -1))])
        tables = int(np.ceil(np.log(1 - recall) / np.log(1 - np.clip(met, 0.01, 0.9999))))
        return cls.random(dimensions, max(2, tables), scale, least)

    def by_table(self, vectors: np.ndarray, nothing: int = 0) -> Iterator[np.ndarray]:
        """For each table the cells of every vector; ``nothing`` fills the places of cells that it does not visit."""
        factors = mixed(np.arange(1, 9, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        for table, (projection, shift) in enumerate(zip(self.projections, self.shifts), 1):
            points = vectors @ projection * self.scale + shift
            home = nearest_lattice_points(points)
            beyond = (points - home) @ _NEXT.T
            near = np.argpartition(-beyond, self.visits, axis=1)[:, :self.visits]
            border = (1 - np.take_along_axis(beyond, near, 1)) / np.sqrt(2)
            cells = np.concatenate([home[:, None], home[:, None] + _NEXT[near]], axis=1)
            codes = mixed((np.rint(2 * cells).astype(np.int64).astype(np.uint64) * factors).sum(2, dtype=np.uint64) + np.uint64(table)).view(np.int64)
            codes[:, 1:][border > self.reach] = nothing
            yield codes


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1)[:, None]  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1)[:, None]


def lattice_cells(tables: LatticeTables, vector: Column) -> Column:
    """All cells of a vector, ascending."""
    @F.arrow_udf(ArrayType(LongType()))
    def cells(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int64()))
        return pa.array([np.setdiff1d(row, [0]) for row in np.concatenate(list(tables.by_table(_units(vectors))), axis=1)], pa.list_(pa.int64()))

    return cells(vector)


def _local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` members the least one that it is linked with; ``a`` ascends and links stand in both directions."""
    least, starts = np.arange(count), np.flatnonzero(np.diff(a, prepend=-1))
    while len(a):
        new = least.copy()
        new[a[starts]] = np.minimum(least[a[starts]], np.minimum.reduceat(least[b], starts))
        new = new[new]
        if (new == least).all():
            break
        least = new
    return least


def linked_members(units: np.ndarray, cells: np.ndarray, here: int, sides: np.ndarray, own: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the members of a cell whose least common cell this is, in both directions and by ascending member.

    Of a crowded cell only links between its two parts (``sides``) are taken,
    unless it is a part compared with itself.
    """
    found_a, found_b = [], []
    for first in range(0, len(units), 512):
        a, b = np.nonzero(units[first:first + 512] @ units.T >= least)
        a += first
        keep = (a != b) if own else (sides[a] != sides[b])
        a, b = a[keep], b[keep]
        for start in range(0, len(a), 100_000):
            i, j = a[start:start + 100_000], b[start:start + 100_000]
            earlier, others = np.where(cells[i] < here, cells[i], 0), cells[j]
            met = np.zeros(len(i), bool)
            for column in range(cells.shape[1]):
                met |= ((earlier == others[:, column:column + 1]) & (earlier != 0)).any(1)
            found_a.append(i[~met])
            found_b.append(j[~met])
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (np.zeros(0, int), np.zeros(0, int))


def _links_in_cells(least: float):
    """For partitions sorted by cell and part: how many vectors each member is newly linked with, and edges that join all linked ones.

    Links are counted, not listed: a crowd of near copies has as many edges as members.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cell", "low", "high"]):
            for start, end in zip(starts, starts[1:]):
                if end - start < 2:
                    continue
                group = table[start:end]
                listed = group["cells"].combine_chunks()
                sizes = np.diff(listed.offsets.to_numpy())
                cells = np.zeros((len(group), sizes.max()), np.int64)
                cells[np.arange(sizes.max()) < sizes[:, None]] = listed.flatten().to_numpy()
                low, high = (group[name][0].as_py() for name in ("low", "high"))
                a, b = linked_members(_units(group["vector"]), cells, group["cell"][0].as_py(), group["part"].to_numpy(), low == high, least)
                if not len(a):
                    continue
                ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
                members, counts = np.unique(a), np.bincount(a, copies[b], len(group)).astype(np.int64)
                joined = _local_components(len(group), a, b)[members]
                yield pa.RecordBatch.from_arrays([pa.array(ids[members]), pa.array(ids[joined]), pa.array(counts[members])], ["a", "b", "links"])

    return links


def embedding_classes(table: DataFrame, least: float = 0.95, recall: float = 0.995, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``table``.

    ``n_links`` counts the other vectors found with a cosine of ``least`` or
    more; ``component_id`` is the smallest id that can be reached by such links.
    The one vector of each component that has it is kept. Ids are whole numbers.

    Equal vectors are hashed and compared once, whatever their number. Vectors
    that are null, zero, not finite or of an unusual length link with nothing,
    and neither do rows without an id, which are kept. Where an id stands twice
    with different vectors, these count as linked. Other columns are ignored and
    an empty table gives no rows. Comparing a crowd of vectors that are close
    but not equal takes work in proportion to the links among them; it is spread
    over tasks by parts of the crowd.
    """
    usable = usable_vectors(table, id_col, vector_col)
    keyed = usable.select("id", F.xxhash64(F.lit(1), "vector").alias("x"), F.xxhash64(F.lit(2), "vector").alias("y"), "vector")
    distinct = keyed.groupBy("x", "y").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    nodes = stored(distinct, "vectors")
    sizes = nodes.agg(F.count(F.lit(1)), F.first(F.size("vector"))).first()
    tables = LatticeTables.fitting(sizes[1] or 8, sizes[0], least, recall)

    hashed = stored(nodes.select("id", "copies", "vector", lattice_cells(tables, F.col("vector")).alias("cells")), "cells")
    members = hashed.withColumn("cell", F.explode("cells"))
    shared = stored(hashed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / _COMPARED_TOGETHER).alias("parts"),
                                                                                    F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-cells")
    members = members.join(shared.select("cell", "parts"), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "copies", "vector", "cells")
    found = members.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high").mapInArrow(
        _links_in_cells(least), StructType().add("a", LongType()).add("b", LongType()).add("links", LongType()))
    found = stored(found, "vector-links")

    degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = nodes.select("x", "y", F.col("id").alias("node"), "copies").join(component_labels(found), "node", "left").join(degrees, "node", "left")
    known = stored(known.select("x", "y", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "classes")
    judged = keyed.select("id", "x", "y").join(known, ["x", "y"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    rows = table.select(F.col(id_col).alias("id")).join(judged, "id", "left")
    component = F.coalesce("component_id", "id")
    return rows.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                       F.col("id").eqNullSafe(component).alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near copies and the one of them that stays."""
    return embedding_classes(spark.read.parquet(f"{folder}/embeddings.parquet"))
