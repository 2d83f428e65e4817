"""Byte-level BPE encoding in linear time, and decoding.

The merge order of a BPE vocabulary fixes one token sequence per piece of
text. A sequence is that one exactly when each pair of neighbours, encoded on
its own, comes out as the same two tokens. So the encoder takes the longest
token at each position. Where two of them are not compatible, it finds for each
beginning of the piece the longest last token that is compatible with the one
before it, and steps back through these from the end. Which tokens are compatible
is remembered, so the work is bounded by the piece's length. Short pieces, such
as words, are merged step by step, which takes less time there.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claimlens.llm.token_ids import SpacedEncoder, tokenizer_file, vocabulary_text

# The split pattern published with the vocabulary; merges never cross its matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_MERGED_DIRECTLY = 40  # bytes
_DECODED_TOGETHER = 1 << 16  # tokens
_CACHED_PAIRS = 1_000_000
_CACHED_MATCHES = 300_000
_LONGEST_CACHED = 32  # characters


class BytePairVocabulary:
    """Encoder and decoder over ranks, given as lines of base64 token bytes and rank."""

    def __init__(self, ranks: str, split_pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.never = max(self.tokens) + 1  # rank of parts that form no token
        self.bytes = [self.ranks[bytes([byte])] for byte in range(256)]
        self.pairs = {(self.ranks[token[:i]], self.ranks[token[i:]]): rank for token, rank in self.ranks.items()
                      for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        lengths = [len(self.tokens[rank]) if rank in self.tokens else -1 for rank in range(self.never)]  # -1 fails when decoded
        self.lengths = np.array(lengths)
        self.letters = np.frombuffer(b"".join(self.tokens[rank] for rank in sorted(self.tokens)), np.uint8)
        self.starts = np.cumsum(np.maximum(self.lengths, 0)) - self.lengths
        self.split = regex.compile(split_pattern).findall
        self.matcher = ahocorasick.Automaton()
        for token in self.ranks:
            self.matcher.add_word(token.decode("latin-1"), token)  # one character per byte
        self.matcher.make_automaton()
        self.compatible: dict[tuple[bytes, bytes], bool] = {}
        self.matches: dict[str, list[int]] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of ``piece`` by the definition of BPE."""
        return list(map(self.tokens.__getitem__, self.merged_ids(piece)))

    def merged_ids(self, piece: bytes) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank until none can be joined."""
        rank_of, never = self.pairs.get, self.never
        parts = list(map(self.bytes.__getitem__, piece))
        joined = list(map(rank_of, zip(parts, parts[1:]), repeat(never)))  # of each part with the next one
        while joined and (rank := min(joined)) != never:
            i = joined.index(rank)
            del joined[i], parts[i + 1]
            parts[i] = rank
            if i:
                joined[i - 1] = rank_of((parts[i - 1], rank), never)
            if i < len(joined):
                joined[i] = rank_of((rank, parts[i + 1]), never)
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``before`` and ``token`` stay as they are when encoded together (``before`` may be empty)."""
        key = (before, token)
        known = self.compatible.get(key)
        if known is None:
            if len(self.compatible) >= _CACHED_PAIRS:
                self.compatible.clear()
            known = self.compatible[key] = self.merge(before + token) == ([before, token] if before else [token])
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= _MERGED_DIRECTLY:
            return self.merged_ids(piece)
        latin = piece.decode("latin-1")
        longest = [token for _, token in self.matcher.iter_long(latin)]
        if all(map(self._fits, [b"", *longest], longest)):
            return list(map(self.ranks.__getitem__, longest))
        known, last = self.compatible, [None] * (len(piece) + 1)  # the last token of each beginning of the piece
        last[0] = b""
        for end, token in self.matcher.iter(latin):  # by end, longest first
            end += 1
            if last[end] is None:
                before = last[end - len(token)]
                fits = known.get((before, token))
                if fits or fits is None and self._fits(before, token):
                    last[end] = token
        path, at = [], len(piece)
        while at:
            path.append(self.ranks[last[at]])
            at -= len(last[at])
        return path[::-1]

    def encode_text(self, text: str) -> list[int]:
        if text.isascii() and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.encode_piece(text.encode())  # a plain word is one match
        ids = []
        for match in self.split(text):
            known = self.matches.get(match)
            if known is None:
                known = self.encode_piece(match.encode("utf-8"))
                if len(match) <= _LONGEST_CACHED:
                    if len(self.matches) >= _CACHED_MATCHES:
                        self.matches.clear()
                    self.matches[match] = known
            ids += known
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` (little-endian unsigned 32-bit) stand for."""
        ids, parts = np.frombuffer(ids, "<u4"), []
        for first in range(0, len(ids), _DECODED_TOGETHER):
            some = ids[first:first + _DECODED_TOGETHER]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            parts.append(self.letters[np.repeat(self.starts[some] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def _vocabulary(ranks: str) -> tuple[BytePairVocabulary, SpacedEncoder]:
    vocabulary = BytePairVocabulary(ranks)
    return vocabulary, SpacedEncoder(vocabulary.encode_text)


def encoder(ranks: str):
    """A column function from texts to ids, as bytes (little-endian unsigned 32-bit); null counts as empty."""
    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        ids_of = _vocabulary(ranks)[1]
        return pa.array([ids_of(text or "") for text in texts.to_pylist()], pa.binary())

    return encode


def decoder(ranks: str):
    """A column function from ids, as ``encoder`` gives them, to the bytes they stand for; null gives null."""
    @F.arrow_udf(BinaryType())
    def decode(encoded: pa.Array) -> pa.Array:
        bytes_of = _vocabulary(ranks)[0].decode
        return pa.array([None if ids is None else bytes_of(ids) for ids in encoded.to_pylist()],
                        pa.binary())

    return decode


def with_token_ids(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text as bytes in ``ids_col`` (replaced if it exists)."""
    text: Column = F.col(text_col)
    return docs.withColumn(ids_col, encoder(ranks)(text))


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    ranks = vocabulary_text(spark, tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = with_token_ids(docs, ranks).select("doc_id", "token_ids")
    decoded = encoded.withColumn("decoded", decoder(ranks)("token_ids"))
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
