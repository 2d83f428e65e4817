"""Token ids of documents in ORC files, in document order.

ORC stores integer lists with run-length encoding, in stripes that tasks read
in parallel. Each stripe carries row indexes and Bloom filters over the
document ids, so a reader that wants a few documents skips the other stripes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from claimlens.sources.scratch import scratch_path
from claimlens.llm.token_ids import packed, tokenizer_file, vocabulary_text, word_end_encoder

ORC_LAYOUT = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.compress": "ZSTD",
}


def _id_lists(definition: str, end_id: int):
    """A column function from texts to lists of ids, each closed by ``end_id``; null counts as empty."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        ids_of, end = word_end_encoder(definition), packed([end_id])
        rows = [ids_of(text or "") + end for text in texts.to_pylist()]
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum([len(row) // 4 for row in rows], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))

    return encode


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    values, offsets = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write ``doc_id, shard, n_tokens, ids`` to new ORC files below ``path``.

    ``definition`` is the JSON text of a vocabulary with word ends. Rows are
    ordered by ``id_col`` (unique, not null) within and across shards; texts
    move to their shard before they are encoded, so each is encoded once. Null
    and empty texts give a list that holds ``end_id`` alone. Other columns are
    ignored. An empty table leaves files without rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", F.spark_partition_id().alias("shard"),
                             _id_lists(definition, end_id)("text").alias("ids"))
    encoded.select("doc_id", "shard", F.size("ids").alias("n_tokens"), "ids").write.options(**ORC_LAYOUT).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, shard, n_tokens, ids`` as ``write_token_files`` wrote them."""
    return spark.read.schema("doc_id long, shard int, n_tokens int, ids array<int>").orc(path)


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``doc_id, shard, n_tokens``) and ``start``, the number of ids of all documents before each.

    Shards are numbered in document order, so their totals (one row each) give
    every shard's first position, and a running sum inside each shard the rest.
    Leave out the ids first where they are not needed: all columns move.
    """
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    firsts = totals.select("shard", F.coalesce(F.sum("total").over(earlier.orderBy("shard")), F.lit(0)).alias("first"))
    within = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("shard").orderBy("doc_id")), F.lit(0))
    placed = rows.withColumn("within", within).join(firsts, "shard")
    return placed.withColumn("start", F.col("first") + F.col("within")).drop("first", "within")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to ORC files and report position, number and checksum as read back from them."""
    definition = vocabulary_text(spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, definition, end_id=2)
    read = read_token_files(spark, path).select(
        "doc_id", "shard", F.size("ids").cast("long").alias("n_tokens"), ids_checksum("ids").alias("ids_crc32"))
    return with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")
