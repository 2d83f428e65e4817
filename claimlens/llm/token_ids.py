"""Token ids of whole texts from public vocabulary files, word by word.

Natural text repeats its words, so every encoder here cuts a text where no
token can cross, encodes each distinct piece once and keeps its ids as bytes
(little-endian unsigned 32-bit). A text's ids are then the joined bytes of its
pieces. The memory for pieces is bounded: a full cache is emptied and refills
with the pieces still in use, and long pieces are not kept. Neither changes a result.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from pyspark.sql import SparkSession

_SPACE_INSIDE_BLANKS = re.compile(r" (?!\S)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_SINGLE_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
_CACHED_PIECES = 600_000
_LONGEST_CACHED = 64  # characters


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(dict):
    """Ids of every piece seen, as bytes; a missing piece is encoded on first use."""

    def __init__(self, encode, limit: int = _CACHED_PIECES):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece):
        ids = packed(self.encode(piece))
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids


def spaced_pieces(text: str) -> list[str]:
    """Cut ``text`` before its spaces; every piece after the first lacks the space it begins with.

    Splitting patterns of byte-level vocabularies attach one space to the word
    after it and keep other blanks together. So a cut is safe before each space
    that a word follows; other spaces stay at the end of the piece before.
    """
    return _SPACE_BEFORE_WORD.split(text) if _SPACE_INSIDE_BLANKS.search(text) else text.split(" ")


class SpacedEncoder:
    """Whole-text encoder for byte-level vocabularies, from an encoder of single pieces."""

    def __init__(self, encode):
        self.first = PieceIds(encode, limit=_CACHED_PIECES // 10)
        self.later = PieceIds(lambda piece: encode(" " + piece))

    def __call__(self, text: str) -> bytes:
        pieces = spaced_pieces(text)
        return self.first[pieces[0]] + b"".join(map(self.later.__getitem__, pieces[1:]))


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()
_MARKS = "!#$%&*+,-./:;=?@^_~)]}>|\""  # no apostrophe: some endings begin with one


def _latin_word(word: str) -> bool:
    """Whether ``word`` is all letters, and those are in Latin-1, where normalisation changes nothing."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


class _Marks(dict):
    """Ids of runs of punctuation, which end words in many texts."""

    def __init__(self, model):
        super().__init__({"": []})
        self.model = model

    def __missing__(self, run):
        ids = self[run] = [token.id for token in self.model(run)]
        return ids


def _word_encoder(tokenizer, lower: bool):
    """Ids of a piece: plain words and the punctuation after them go straight to the model, line by line."""
    model = tokenizer.model.tokenize
    marks = _Marks(model)
    line_break = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(piece: str) -> list[int]:
        if "\n" in piece and len(lines := _SINGLE_LINE_BREAK.split(piece)) > 1:
            ids = encode_line(lines[0])
            for line in lines[1:]:
                ids += line_break
                ids += encode_line(line)
            return ids
        return encode_line(piece)

    def encode_line(piece: str) -> list[int]:
        word = piece.rstrip(_MARKS)
        if _latin_word(word[1:] if word[:1] == " " else word) and len(piece) - len(word) < 8:
            mark = piece[len(word):]
            if lower:
                word = word.lower()
            if not word.isascii() or word[0] == " ":
                word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [token.id for token in model(word)] + marks[mark]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return encode


def _library_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str):
    """Text to id bytes for a byte-level vocabulary of the ``tokenizers`` library (its JSON text)."""
    return SpacedEncoder(_word_encoder(_library_tokenizer(definition), lower=False))


@lru_cache(maxsize=2)
def word_end_encoder(definition: str):
    """Text to id bytes for a lower-case vocabulary with word ends, which drops blanks."""
    pieces = PieceIds(_word_encoder(_library_tokenizer(definition), lower=True))

    def encode(text: str) -> bytes:
        try:
            text.encode("latin-1")
            text = text.lower()  # as the vocabulary does, and fewer different pieces; beyond Latin-1 rules differ
        except UnicodeEncodeError:
            pass
        return b"".join(map(pieces.__getitem__, text.split(" ")))

    return encode


def vocabulary_text(spark: SparkSession, path: str) -> str:
    """The content of a vocabulary file: local when it exists here, else wherever Spark can read it."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]
