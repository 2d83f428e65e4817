"""From raw documents to packed training sequences.

Repeated rows become one and rows without an id get one. Toxic documents go; of documents with the same text, and then of near
duplicates, one stays; passages that still repeat are cut out; the rest is
encoded and packed. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.document_ids import with_own_ids
from claimlens.llm.exact_dedup import drop_exact_duplicates
from claimlens.llm.near_dedup import drop_near_duplicates
from claimlens.llm.packing import packed_documents
from claimlens.llm.passage_dedup import drop_repeated_passages
from claimlens.llm.token_ids import tokenizer_file, vocabulary_text
from claimlens.llm.toxicity import toxicity_score, train_toxicity
from claimlens.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, each with an id of its own, which later stages rely on."""
    docs = with_own_ids(docs)
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, A-Z in either case."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages of 200 bytes or more that repeat."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in cut.columns else cut


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in a training sequence."""
    return packed_documents(docs, vocabulary_text(spark, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
