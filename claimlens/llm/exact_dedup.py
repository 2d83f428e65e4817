"""Exact deduplication of documents by content hash, with a byte check inside groups."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.joins import join_per_key
from claimlens.sources.scratch import stored


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = fold_ascii_case,
    content_hash: Callable[[Column], Column] = F.md5,
    keep_largest: bool = False,
    digests: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept``, then ``digests`` of its normalised text.

    Documents fall into groups by a 128-bit hash of their normalised text; the
    smallest id stays (the largest with ``keep_largest``). Only hashes, ids and
    counts are aggregated, so a group of any size is reduced before it moves.
    Texts that share a hash are then compared with the text of the row that
    stays; those that differ are grouped once more by their full text, so a
    hash collision never merges two texts.

    ``id_col`` is unique and not null; a row that stands twice is two members of
    its group and stays twice. Null texts equal empty ones; other
    columns, whatever their names, are ignored. An empty table gives no rows.
    """
    best = F.max if keep_largest else F.min
    rows = docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("body"))
    digests = digests or {}
    rows = rows.select("*", content_hash("body").alias("hash"), *[digest(F.col("body")).alias(name) for name, digest in digests.items()])

    groups = rows.groupBy("hash").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("members"))
    shared = stored(join_per_key(rows.select("id", "body", "hash"), groups.where("members > 1"), "hash"), "copies")  # compared in several steps: move the texts once
    keepers = shared.where("id = keep_id").select("hash", F.col("body").alias("keep_body"))
    collided = shared.join(keepers, "hash").where("body <> keep_body").select("id", "hash", "body")

    regrouped = collided.groupBy("hash", "body").agg(best("id").alias("own_keep"), F.count(F.lit(1)).alias("own_size"))
    moved = collided.join(regrouped, ["hash", "body"]).select("id", "own_keep", "own_size")
    gone = regrouped.groupBy("hash").agg(F.sum("own_size").alias("gone"))

    sized = groups.join(gone, "hash", "left").select(
        "hash", "keep_id", (F.col("members") - F.coalesce("gone", F.lit(0))).alias("group_size"))
    found = join_per_key(rows.select("id", "hash", *digests), sized, "hash").join(moved.distinct(), "id", "left").select(
        "id", *digests, F.coalesce("own_keep", "keep_id").alias("keep_id"),
        F.coalesce("own_size", "group_size").alias("group_size"))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), *digests)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_groups(docs, id_col, text_col, **options).where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays (the largest id) and the SHA-256 of its text, A-Z lower-cased."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_groups(docs, keep_largest=True, digests={"text_sha256": lambda text: F.sha2(text, 256)})
