"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model learns a short vector per term; the dot
product of two vectors is the weight of that pair. So it learns that an insult
together with the mention of a group says more than either word alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from claimlens.llm.text_bytes import text_blocks, word_hashes

_BUCKETS = 1 << 20
_STEMS = (4, 5, 6, 7)  # beginnings of words, in bytes, so that inflected forms share terms


def _term_blocks(texts: pa.Array):
    """Hashed terms (words and their beginnings) of consecutive texts, with the texts' limits among them."""
    for _, data, limits in text_blocks(texts):
        hashes, ends = word_hashes(data, limits, _STEMS)
        yield (hashes & np.uint64(_BUCKETS - 1)).astype(np.int32).ravel(), ends * hashes.shape[1]


def _terms_of(texts: pa.Array):
    """Distinct hashed terms of each text."""
    for terms, limits in _term_blocks(texts):
        for a, b in zip(limits[:-1], limits[1:]):
            yield np.unique(terms[a:b])


@F.arrow_udf(ArrayType(IntegerType()))
def hashed_terms(texts: pa.Array) -> pa.Array:
    """The distinct hashed terms of each whole text; null counts as empty."""
    return pa.array(list(_terms_of(texts)), pa.list_(pa.int32()))


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the chosen terms: ``terms`` holds their hash buckets in ascending order."""

    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, found: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Log-odds of each text, whose chosen terms are ``found[limits[i]:limits[i + 1]]``."""
        def per_text(values):
            sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
            return sums[limits[1:]] - sums[limits[:-1]]

        vectors = self.factors[found]
        pairs = (per_text(vectors) ** 2 - per_text(vectors ** 2)).sum(axis=1) / 2
        return self.bias + per_text(self.linear[found][:, None])[:, 0] + pairs

    def scores(self, texts: pa.Array) -> np.ndarray:
        place = np.full(_BUCKETS, -1, np.int32)
        place[self.terms] = np.arange(len(self.terms))
        margins = []
        for terms, limits in _term_blocks(texts):
            found = place[terms]
            at = np.flatnonzero(found >= 0)
            width = max(1, len(self.terms))
            keys = np.unique((np.searchsorted(limits, at, "right") - 1) * width + found[at])
            margins.append(self.margins(keys % width, np.searchsorted(keys, np.arange(len(limits)) * width)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(margins or [np.zeros(0)]), -30, 30)))


def choose_terms(rows: list[np.ndarray], labels: np.ndarray, most: int, least_texts: int) -> np.ndarray:
    """The terms whose presence says most about the label, by the z-score of its share with and without them."""
    seen, positive = np.zeros(_BUCKETS, np.int64), np.zeros(_BUCKETS)
    for first in range(0, len(rows), 500):  # in parts, to need little memory
        part, marks = rows[first:first + 500], labels[first:first + 500]
        terms = np.concatenate(part)
        seen += np.bincount(terms, minlength=_BUCKETS)
        positive += np.bincount(terms, np.repeat(marks, [len(r) for r in part]), minlength=_BUCKETS)
    rate = labels.mean() if len(labels) else 0.0
    spread = np.sqrt(np.maximum(seen, 1) * max(rate * (1 - rate), 1e-9))
    strength = np.where(seen >= least_texts, np.abs(positive - seen * rate) / spread, 0)
    best = np.argsort(-strength, kind="stable")[:most]
    return np.sort(best[strength[best] > 3])


def fit(rows: list[np.ndarray], labels: np.ndarray, factors: int = 8, most_terms: int = 2048, least_texts: int = 4,
        epochs: int = 60, batch: int = 256, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the logistic loss. Without examples of both labels every score is the label's smoothed rate."""
    labels = np.asarray(labels, float)
    terms = choose_terms(rows, labels, most_terms, least_texts)
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    random = np.random.default_rng(seed)
    weights = np.zeros((1 + len(terms), 1 + factors))  # first row: bias; first column: linear weights
    weights[0, 0] = np.log(base / (1 - base)) if len(labels) else -4.0
    weights[1:, 1:] = random.normal(0, 0.05, (len(terms), factors))
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    places = [np.searchsorted(terms, np.intersect1d(row, terms, assume_unique=True)) for row in rows]
    for _ in range(epochs if len(terms) else 0):
        order = random.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            x = np.zeros((len(chosen), len(terms)))
            for i, k in enumerate(chosen):
                x[i, places[k]] = 1
            vectors = weights[1:, 1:]
            sums = x @ vectors
            margin = weights[0, 0] + x @ weights[1:, 0] + ((sums ** 2).sum(1) - (x @ (vectors ** 2)).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            gradient = np.empty_like(weights)
            gradient[0], gradient[0, 0] = 0, error.sum()
            gradient[1:, 0] = error @ x
            gradient[1:, 1:] = x.T @ (error[:, None] * sums) - (error @ x)[:, None] * vectors
            gradient[1:] += decay * weights[1:]
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(weights[0, 0]), weights[1:, 0].copy(), weights[1:, 1:].copy())


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options) -> FactorizationMachine:
    """Fit on labelled documents outside the held-out fifth.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0 or 1;
    rows with other values are left out, and of repeated ids the larger label
    counts). At most ``max_examples`` documents, chosen by a hash of their id,
    are brought to the driver, as hashed terms.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    table = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "doc_id", "toxic", hashed_terms("text").alias("terms")).toArrow().sort_by("doc_id")
    terms = table["terms"].combine_chunks()
    rows = np.split(terms.values.to_numpy(), terms.offsets.to_numpy()[1:-1]) if len(terms) else []
    return fit(rows, table["toxic"].to_numpy(), **options)


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """Probability that each whole text is toxic; null counts as empty."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
