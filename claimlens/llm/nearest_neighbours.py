"""Approximate nearest neighbours over balanced posting lists.

Vectors lie in lists around centroids. A vector near a border is stored in each
list that is almost as close as its nearest one, so a search needs few lists.
Centroids are few enough to search in memory, along a graph of neighbouring
centroids; a query reads the lists whose distance is within a ratio of the
nearest. How many it needs grows with the table, so where there are many lists
the number is set by what a few queries need to find their true neighbours.
Distances to list members are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of equally large parts of ``sample``: each part is halved at the median along its widest direction."""
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            centred = part - part.mean(0)
            direction = centred[np.argmax((centred ** 2).sum(1))]
            for _ in range(8):  # power iteration towards the first principal component
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(centred @ direction, kind="stable")
            halves += [part[order[:len(order) // 2]], part[order[len(order) // 2:]]]
        parts = [half for half in halves if len(half)]
    return np.stack([part.mean(0) for part in parts])


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the nearest others of each, and entry points spread over them."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        degree = min(degree, len(centroids) - 1)
        near = np.zeros((len(centroids), degree), np.int64)
        for first in range(0, len(centroids), 1024):
            gaps = squared_distances(centroids[first:first + 1024], centroids)
            gaps[np.arange(len(gaps)), first + np.arange(len(gaps))] = np.inf
            near[first:first + 1024] = np.argsort(gaps, axis=1)[:, :degree]
        return cls(centroids, near, np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5))))

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` centroids found for each point, nearest first, and their distances (-1 and inf: none).

        A best-first walk for all points at once: each expands its nearest
        centroid not yet expanded until it has expanded all that it holds. A
        walk so wide that it would meet most centroids compares all instead.
        """
        if width * self.neighbours.shape[1] >= len(self.centroids):
            gaps = squared_distances(points, self.centroids)
            ids = np.argsort(gaps, axis=1, kind="stable")[:, :width]
            return ids, np.sqrt(np.take_along_axis(gaps, ids, 1))
        gaps = squared_distances(points, self.centroids[self.entries])
        order = np.argsort(gaps, axis=1)[:, :width]
        empty = ((0, 0), (0, width - order.shape[1]))
        ids = np.pad(self.entries[order], empty, constant_values=-1)
        best = np.pad(np.take_along_axis(gaps, order, 1), empty, constant_values=np.inf)
        expanded = ids < 0
        rows = np.arange(len(points))
        while len(rows := rows[~expanded[rows].all(1)]) and self.neighbours.shape[1]:
            at = np.where(expanded[rows], np.inf, best[rows]).argmin(1)
            expanded[rows, at] = True
            near = self.neighbours[ids[rows, at]]
            gaps = ((points[rows, None] - self.centroids[near]) ** 2).sum(2)
            gaps[(near[:, :, None] == ids[rows][:, None]).any(2)] = np.inf
            all_gaps = np.concatenate([best[rows], gaps], axis=1)
            order = np.argsort(all_gaps, axis=1, kind="stable")[:, :width]
            best[rows] = np.take_along_axis(all_gaps, order, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], axis=1), order, 1)
            done = np.concatenate([expanded[rows], ~np.isfinite(gaps)], axis=1)
            expanded[rows] = np.take_along_axis(done, order, 1)
        return np.where(np.isfinite(best), ids, -1), np.sqrt(best)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def lists_within(graph: CentroidGraph, points: np.ndarray, ratio: float, most: int) -> list[np.ndarray]:
    """For each point the lists whose centroid is at most ``ratio`` times as far as the nearest one, nearest first."""
    found = []
    for first in range(0, len(points), 1000):
        ids, gaps = graph.search(points[first:first + 1000], max(most, 16))
        close = (ids >= 0) & (gaps <= gaps[:, :1] * ratio + 1e-12)
        found += [row[keep][:most] for row, keep in zip(ids.astype(np.int32), close)]
    return found


def close_lists(graph: CentroidGraph, vector: Column, ratio: float, most: int) -> Column:
    """The same for a column of vectors."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def lists(vectors: pa.Array) -> pa.Array:
        points = _matrix(vectors) if len(vectors) else np.zeros((0, 1))
        return pa.array(lists_within(graph, points, ratio, most), pa.list_(pa.int32()))

    return lists(vector)


def true_neighbours(table: DataFrame, firsts: np.ndarray, points: np.ndarray, k: int) -> pa.Table:
    """``query, vector``: the ``k`` nearest other vectors of ``table`` (``first, vector``) for a few points, by comparing all."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = squared_distances(points, _matrix(batch["vector"]))
                gaps[firsts[:, None] == batch["first"].to_numpy()[None]] = np.inf
                best = np.argsort(gaps, axis=1)[:, :k]
                query = np.repeat(np.arange(len(points)), best.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(np.take_along_axis(gaps, best, 1).ravel()), batch["vector"].take(pa.array(best.ravel()))],
                    ["query", "gap", "vector"])

    kind = table.schema["vector"].dataType
    found = table.select("first", "vector").mapInArrow(nearest, StructType().add("query", LongType()).add("gap", DoubleType()).add("vector", kind))
    order = Window.partitionBy("query").orderBy("gap")
    return found.where(F.col("gap") < float("inf")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("query", "vector").toArrow()


def needed_probes(graph: CentroidGraph, points: np.ndarray, neighbours: pa.Table, recall: float, border_ratio: float, copies: int) -> tuple[int, float]:
    """How many lists, and up to which ratio of distances, the points must read to meet the share ``recall`` of their neighbours."""
    gaps = np.sqrt(squared_distances(points, graph.centroids))
    ranks = np.argsort(np.argsort(gaps, axis=1, kind="stable"), axis=1)
    stored_in = lists_within(graph, _matrix(neighbours["vector"]), border_ratio, copies)
    nearest = [(query, lists[ranks[query, lists].argmin()]) for query, lists in zip(neighbours["query"].to_pylist(), stored_in)]
    depth = np.array([ranks[at] + 1 for at in nearest])
    last = min(len(depth), int(np.ceil(recall * len(depth)))) - 1
    most = int(np.sort(depth)[last])
    ratios = [gaps[query, place] / max(gaps[query].min(), 1e-12) for (query, place), rank in zip(nearest, depth) if rank <= most]
    return most, float(max(ratios))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of rows whose vector is present, finite, not zero and of the usual (most frequent) length."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       list_size: int = 256, sample_size: int = 40_000, copies: int = 6, border_ratio: float = 1.12,
                       probes: int = 64, probe_ratio: float = 1.6, recall: float = 0.96, trials: int = 100) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest other vectors found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to smaller
    ids. ``is_query`` may use the column ``id``, which is unique. Vectors that
    are null, zero or not finite take no part.

    Equal vectors are indexed once. Of each such group only the ``k + 1``
    smallest ids can ever be among the ``k`` nearest of any row, so no more are
    carried, however large the group; every row is still represented and every
    query answered. Centroids are fitted on at most ``sample_size`` distinct
    vectors. With more than ``probes`` lists, ``trials`` queries are compared with
    all vectors, and every query reads as many lists as these need for the share
    ``recall`` of their neighbours (at least ``probes``). A list above twice ``list_size`` is searched in parts by several tasks.
    """
    rows = usable_vectors(table, id_col, vector_col)
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = distinct.withColumn("first", F.col("ids")[0])
    sampled = distinct.orderBy(F.xxhash64("first"), "first").limit(sample_size).select("vector").toArrow()
    sample = _matrix(sampled["vector"]) if len(sampled) else np.zeros((1, 1))
    lists = min(-(-distinct.count() // list_size), -(-len(sample) // 8))
    graph = CentroidGraph.over(balanced_centroids(sample, lists))

    stored = distinct.withColumn("list", F.explode(close_lists(graph, F.col("vector"), border_ratio, copies)))
    parts = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / (2 * list_size)).alias("parts"))  # one row per list
    stored = stored.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
    queries = rows.where(is_query).join(distinct.select("vector", "first"), "vector").select("id", "first", "vector")
    searched = queries.groupBy("first").agg(F.first("vector").alias("vector"))
    if lists > probes:
        tried = searched.orderBy(F.xxhash64("first"), "first").limit(trials).toArrow()
        points = _matrix(tried["vector"]) if len(tried) else np.zeros((0, 1))
        neighbours = true_neighbours(distinct, tried["first"].to_numpy(), points, k) if len(tried) else []
        if len(neighbours):
            needed, ratio = needed_probes(graph, points, neighbours, recall, border_ratio, copies)
            probes, probe_ratio = max(probes, needed), max(probe_ratio, ratio)
    searched = searched.withColumn("list", F.explode(close_lists(graph, F.col("vector"), probe_ratio, probes)))
    searched = searched.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

    def nearest(asked: pa.Table, members: pa.Table) -> pa.Table:
        found = {"first": [], "ids": [], "score": []}
        if len(asked) and len(members):
            vectors, firsts = _matrix(members["vector"]), members["first"].to_numpy()
            for query, point in zip(asked["query"].to_pylist(), _matrix(asked["point"])):
                gaps = np.sqrt(((vectors - point) ** 2).sum(1))
                for i in np.lexsort((firsts, gaps))[:k + 1]:
                    found["first"].append(query)
                    found["ids"].append(members["ids"][int(i)].as_py())
                    found["score"].append(gaps[i])
        return pa.table(found, pa.schema([("first", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    asked = searched.select("list", "part", F.col("first").alias("query"), F.col("vector").alias("point"))
    answers = asked.groupBy("list", "part").cogroup(
        stored.select("list", "part", "first", "vector", "ids").groupBy("list", "part")).applyInArrow(
        nearest, "first long, ids array<long>, score double")
    by_id = answers.select("first", "score", F.explode("ids").alias("found")).groupBy("first", "found").agg(F.min("score").alias("score"))
    order = ("score", "found")
    best = by_id.withColumn("n", F.row_number().over(Window.partitionBy("first").orderBy(*order))).where(F.col("n") <= k + 1)
    others = best.join(queries.select("id", "first"), "first").where("found <> id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 100 == 0)
