"""A Merkle manifest of a dataset: one hash for all of it, and a proof for every row.

Rows are the leaves of one tree for each source, and the tops of those trees are
the leaves of a last one. Nodes that stand next to each other form a run of
``fanout``, and the hash of a run is a node of the next level. A leaf's proof
lists what stands left and right of its path on every level, so a row can be
checked against the root without reading any other row.

Blocks of neighbouring leaves are hashed by one task each. Blocks then swap their
nodes in the manner of a butterfly: in each round a block receives the nodes of
the other blocks of its run and hashes the node above itself. Every block so ends
with the top and with the upper part of its leaves' proofs, and nothing has to be
passed down the tree again. Only hashes are sorted or moved, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from claimlens.llm.arrow_groups import whole_groups
from claimlens.sources.scratch import stored

STEP = "struct<left:string,right:string>"
_ROW_BITS = 33  # monotonically_increasing_id: the partition stands above these


def row_hash(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of a row: each value as its length in bytes, a colon and its text; a null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


def folded_root(proof: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the true one only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place in their tree (``at``, from 0) and the number of its leaves.

    The rows are sorted over many tasks, so a tree of any size has no task of its own.
    """
    rows = stored(nodes.orderBy("tree", "id", "node").withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    rows = rows.withColumn("part", F.shiftright("row", _ROW_BITS))
    ordered = Window.partitionBy("tree").orderBy("part")
    stretches = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.sum("n").over(ordered) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return rows.join(stored(stretches, "stretches"), ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _levels(nodes: list[str], fanout: int, count: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node ``count`` levels above ``nodes``, and for each level below it the siblings left and right of every node."""
    sides = []
    for _ in range(count):
        runs = [nodes[first:first + fanout] for first in range(0, len(nodes), fanout)]
        sides.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], sides


def _height(leaves: int, fanout: int, most: int) -> int:
    """Levels above the leaves of a tree, up to ``most``."""
    return next((level for level in range(most) if fanout ** level >= leaves), most)


def _block_tops(fanout: int, height: int):
    """For partitions sorted by tree, block and place: the top of each block."""
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["tree", "block"]):
            nodes, leaves, first = table["node"].to_pylist(), table["leaves"].to_numpy(), table.take(pa.array(starts[:-1]))
            found = [_levels(nodes[a:b], fanout, _height(leaves[a], fanout, height))[0] for a, b in zip(starts, starts[1:])]
            yield from first.select(["tree", "block", "leaves"]).append_column("node", pa.array(found, pa.string())).to_batches()

    return tops


def _round(blocks: DataFrame, fanout: int, span: int) -> DataFrame:
    """One swap: blocks that know the node above ``span`` blocks learn the one above ``fanout * span``.

    A block's partner in another subtree has the same place there. Where the
    last subtree is smaller, its blocks answer several partners.
    """
    size = f"(least((sub + 1) * {span}, blocks) - sub * {span})"
    rows = blocks.selectExpr("*", f"block div {span} AS sub", f"block % {span} AS own").selectExpr("*", f"sub div {fanout} * {fanout} AS run", f"{size} AS size")
    partners = rows.selectExpr("*", f"""
        flatten(transform(
            filter(sequence(run, run + {fanout - 1}), s -> s <> sub AND s * {span} + own < blocks),
            s -> transform(sequence(own, least({span}, blocks - s * {span}) - 1, size), place -> s * {span} + place))) AS partners""")
    sent = partners.select("tree", "blocks", F.explode(F.concat(F.array("block"), "partners")).alias("to"), "block", "node", "proof",
                           (F.col("sub") % fanout).alias("place"))
    met = sent.groupBy("tree", "blocks", "to").agg(
        F.array_sort(F.collect_list(F.struct("place", "node"))).alias("run"),
        F.first(F.when(F.col("to") == F.col("block"), F.struct("place", "node", "proof")), ignorenulls=True).alias("own"))

    def side(wanted) -> Column:
        return F.concat_ws("", F.transform(F.filter("run", wanted), lambda other: other["node"]))

    step = F.struct(side(lambda other: other["place"] < F.col("own.place")).alias("left"), side(lambda other: other["place"] > F.col("own.place")).alias("right"))
    grown = F.col("blocks") > span  # smaller trees are complete
    return met.select("tree", "blocks", F.col("to").alias("block"),
                      F.when(grown, F.sha2(F.concat_ws("", "run.node"), 256)).otherwise(F.col("own.node")).alias("node"),
                      F.when(grown, F.concat("own.proof", F.array(step))).otherwise(F.col("own.proof")).alias("proof"))


def _leaf_proofs(fanout: int, height: int):
    """For partitions sorted by tree, block and place, with each block's own row first: every leaf with its proof and tops."""
    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["tree", "block"]):
            nodes, upper = table["node"].to_pylist(), table["proof"].to_pylist()
            heads = table.select(["top", "root"]).take(pa.array(np.repeat(starts[:-1], np.diff(starts)))).to_pydict()
            left, right, steps, lengths = [], [], [], []
            for a, b, leaves in zip(starts, starts[1:], table["leaves"].take(pa.array(starts[:-1] + 1)).to_pylist()):
                _, sides = _levels(nodes[a + 1:b], fanout, _height(leaves, fanout, height))
                place, columns = np.arange(b - a - 1), []
                for level in sides:
                    columns.append(len(left) + place)
                    left += [one for one, _ in level]
                    right += [other for _, other in level]
                    place = place // fanout
                for step in upper[a]:
                    columns.append(np.full(b - a - 1, len(left)))
                    left.append(step["left"])
                    right.append(step["right"])
                steps.append(np.stack(columns, 1).ravel() if columns else np.zeros(0, int))
                lengths += [0] + [len(columns)] * (b - a - 1)
            taken = pa.array(np.concatenate(steps))
            pairs = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(taken) for side in (left, right)], ["left", "right"])
            listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pairs)
            for name, column in (("proof", listed), ("top", pa.array(heads["top"], pa.string())), ("root", pa.array(heads["root"], pa.string()))):
                table = table.set_column(table.column_names.index(name), name, column)
            is_leaf = np.ones(len(table), bool)
            is_leaf[starts[:-1]] = False
            yield from table.filter(pa.array(is_leaf)).to_batches(max_chunksize=5000)

    return proofs


def tree_proofs(nodes: DataFrame, fanout: int = 3, height: int = 6, joined: bool = False) -> DataFrame:
    """``nodes`` with the ``top`` of their tree, the ``root`` and their ``proof``.

    ``nodes`` has the columns ``tree`` (text), ``id``, ``node`` (the leaf's hash)
    and any others except those named here. Within a tree leaves stand in order
    of ``id``. With ``joined`` the tops are the leaves of one more tree, in order
    of ``tree``; its top is the root, and proofs reach up to it. Otherwise each
    tree's own top is its root. One task hashes ``fanout ** height`` leaves at a time.
    """
    kept = nodes.columns
    size = fanout ** height
    leaves = stored(_placed(nodes).withColumn("block", F.expr(f"at div {size}")), "leaves")
    sorted_leaves = leaves.select("tree", "block", "at", "node", "leaves").repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
    top_type = StructType().add("tree", StringType()).add("block", LongType()).add("leaves", LongType()).add("node", StringType())
    blocks = sorted_leaves.mapInArrow(_block_tops(fanout, height), top_type).select(
        "tree", "block", F.expr(f"(leaves + {size - 1}) div {size}").alias("blocks"), "node", F.expr(f"CAST(array() AS array<{STEP}>)").alias("proof"))
    blocks = stored(blocks, "blocks")
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        blocks = _round(blocks, fanout, span)
        span *= fanout
    blocks = stored(blocks.withColumnRenamed("node", "top"), "blocks")
    if joined:
        tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"))
        above = stored(tree_proofs(tops, fanout, height).select(F.col("id").alias("tree"), "root", F.col("proof").alias("upper")), "tops")
        blocks = blocks.join(above, "tree").withColumn("proof", F.concat("proof", "upper"))
    else:
        blocks = blocks.withColumn("root", F.col("top"))
    heads = blocks.select("tree", "block", F.lit(-1).cast("long").alias("at"), "top", "root", "proof")
    rows = leaves.unionByName(heads, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions("tree", "block", "at")
    return rows.mapInArrow(_leaf_proofs(fanout, height), rows.schema).select(*kept, "top", "root", "proof")


def dataset_proofs(rows: DataFrame, columns: list[str], source_col: str = "source", id_col: str = "doc_id",
                   altered: Column | None = None, fanout: int = 3, height: int = 6) -> DataFrame:
    """``id, leaf, subroot, root, proof`` for every row, hashed over ``columns``.

    Sources are ordered by their bytes, rows without one first; within a source
    rows are ordered by id, and rows that share an id by their hash. Repeated
    rows are leaves of their own, an id or any other value may be null, and an
    empty table has no rows. With ``altered``, a hash to test, that column is
    carried along under this name.
    """
    source = F.col(source_col).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("+"), source), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
                         row_hash(*[F.col(name) for name in columns]).alias("node"),
                         *([altered.alias("altered")] if altered is not None else []))
    found = tree_proofs(stored(leaves, "row-hashes"), fanout, height, joined=True)
    return found.select(F.col("id").alias(id_col), F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "proof",
                        *(["altered"] if altered is not None else []))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents, tried on damaged copies.

    Every document whose id has an even CRC-32 is checked as if its line breaks
    had been lost: ``verified`` tells whether what was read matches the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = dataset_proofs(docs, columns, altered=row_hash(*map(F.col, columns[:-1]), damaged))
    checked = found.withColumn("folded_root", folded_root(F.col("proof"), F.col("altered")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
