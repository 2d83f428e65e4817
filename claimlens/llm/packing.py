"""Packing of documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, as attention stays inside a document). Pieces are
placed longest first; each goes to the open sequence that it leaves fullest
under every constraint, or opens a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from claimlens.llm.token_ids import byte_level_encoder, packed, tokenizer_file, vocabulary_text

_PACKED_TOGETHER = 60_000  # pieces that one task packs at a time
_SEQUENCE_BITS = 40


@dataclass(frozen=True)
class SequenceLimits:
    """Capacities of one sequence, and how much each counts when the best one is chosen."""

    tokens: int = 2048
    documents: int = 2048
    attention_cost: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by_dot_product: bool = False

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention_cost], float)


def best_fit(lengths: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) of each piece and its offset there.

    Of the sequences with room in every dimension, a piece takes the one with
    the smallest weighted norm of what would stay free, or with
    ``by_dot_product`` the one whose free room points most in its direction.
    Ties go to the sequence opened first. A piece that no empty sequence can
    hold raises ``ValueError``.
    """
    capacity, weights = limits.vector(), np.array(limits.weights)
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / capacity[:, None]
    if (demands > 1).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    room = np.zeros((3, len(lengths)))  # free share of each open sequence
    numbers = np.zeros(len(lengths), int)
    sequence, offset = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    filled = np.zeros(len(lengths), int)
    smallest = demands.min(axis=1, initial=1)[:, None] - 1e-12
    opened = count = 0
    for turn, i in enumerate(np.argsort(-lengths, kind="stable")):
        if turn % 256 == 0:  # forget sequences that even the smallest piece no longer fits
            alive = np.flatnonzero((room[:, :count] >= smallest).all(axis=0))
            room[:, :len(alive)], numbers[:len(alive)], count = room[:, alive], numbers[alive], len(alive)
        need = demands[:, i, None]
        left = room[:, :count] - need
        if limits.by_dot_product:
            score = -(weights @ (room[:, :count] * need))
        else:
            score = weights @ (left * left)
        score[left.min(axis=0) < -1e-12] = np.inf
        at = int(score.argmin()) if count else -1
        if at < 0 or score[at] == np.inf:
            at, count, opened = count, count + 1, opened + 1
            room[:, at], numbers[at] = 1, opened - 1
        room[:, at] -= need[:, 0]
        sequence[i] = numbers[at]
        offset[i] = filled[numbers[at]]
        filled[numbers[at]] += lengths[i]
    return sequence, offset


def pack_pieces(pieces: DataFrame, order: list[str], length_col: str = "length",
                limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (both replaced if they exist).

    ``length_col`` holds positive token counts, none null or above the limits.
    ``order`` names columns that together identify a piece: rows are sorted by
    them before packing, so a task that runs again packs alike. Every partition
    packs its own rows, some ten thousand at a time; no task sees them all, and
    each leaves at most a few sequences partly empty. An empty table stays so.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << _SEQUENCE_BITS
        held: list[pa.RecordBatch] = []

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            sequence, offset = best_fit(table[length_col].to_numpy(), limits)
            table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
            first += len(sequence)
            held.clear()
            yield from table.to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= _PACKED_TOGETHER:
                yield from placed()
        if held:
            yield from placed()

    return pieces.repartition(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def _id_bytes(definition: str, end_id: int):
    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        ids_of, end = byte_level_encoder(definition), packed([end_id])
        return pa.array([ids_of(text or "") + end for text in texts.to_pylist()], pa.binary())

    return encode


def token_pieces(docs: DataFrame, definition: str, end_id: int = 0, max_tokens: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, token_ids``: whole texts encoded, closed by ``end_id`` and cut to size.

    ``definition`` is the JSON text of a byte-level vocabulary. Only documents
    above ``max_tokens`` are cut, into full pieces after a first one that takes
    the rest. Null and empty texts give one piece that holds ``end_id`` alone.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"), _id_bytes(definition, end_id)(F.col(text_col)).alias("ids"))
    total = (F.octet_length("ids") / 4).cast("long")
    full = F.floor((total - 1) / max_tokens)  # pieces after the first
    rows = ids.withColumn("first", total - full * max_tokens).withColumn("piece", F.explode(F.sequence(F.lit(0), full.cast("int"))))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("first") + (F.col("piece") - 1) * max_tokens)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(max_tokens))
    rows = rows.select("doc_id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "ids")
    part = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return rows.select("doc_id", "piece", "start", "length", part.alias("token_ids"))


def packed_documents(docs: DataFrame, definition: str, limits: SequenceLimits = SequenceLimits(), **options) -> DataFrame:
    """Token pieces of ``docs`` with their ids and their place in a sequence."""
    return pack_pieces(token_pieces(docs, definition, max_tokens=limits.tokens, **options), ["doc_id", "piece"], limits=limits)


def document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with the checksum of their ids, packed into sequences of 2048 tokens."""
    definition = vocabulary_text(spark, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), definition)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack_pieces(digests, ["doc_id", "piece"])
