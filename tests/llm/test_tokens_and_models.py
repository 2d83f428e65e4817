"""Encoders against their libraries, packing, token files, licences, toxicity and neighbour search, on small invented rows."""

import base64
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import licences, token_ids
from claimlens.llm.byte_bpe import SPLIT_PATTERN, BytePairVocabulary, decoder, with_token_ids
from claimlens.llm.nearest_neighbours import nearest_neighbours
from claimlens.llm.packing import SequenceLimits, best_fit, pack_pieces, packed_documents
from claimlens.llm.token_files import ids_checksum, read_token_files, with_starts, write_token_files
from claimlens.llm.toxicity import held_out, toxicity_score, train_toxicity


def vocabulary(name):
    with open(token_ids.tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def odd_texts(count=1500):
    pick = random.Random(1)
    alphabet = [*" \n\t,.'!ab1éßİΣς漢", "\x1c", " ", "😀", "THE", "word", "<|endoftext|>", "  "]
    return ["", " ", "don't they'll", *("".join(pick.choice(alphabet) for _ in range(pick.randrange(40))) for _ in range(count))]


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    text = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), "aetn" * 200, "a" * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, None])], "doc_id long, text string, token_ids string")
    found = with_token_ids(docs, text).withColumn("decoded", decoder(text)("token_ids")).orderBy("doc_id").collect()
    for row, expected in zip(found, [*texts, ""]):
        assert bytes(row.token_ids) == token_ids.packed(library.encode_ordinary(expected))
        assert bytes(row.decoded).decode() == expected


def test_backtracking_equals_merging_by_definition():
    small = BytePairVocabulary(vocabulary("byte_bpe_50k.tiktoken"))
    pick = random.Random(8)
    for _ in range(500):
        piece = bytes(pick.choice(b"thersaing") for _ in range(pick.randrange(1, 25)))
        assert small.encode_piece(piece) == [small.ranks[token] for token in small.merge(piece)]


def test_short_and_long_pieces_and_long_texts_come_back():
    small = BytePairVocabulary(vocabulary("byte_bpe_50k.tiktoken"))

    def joined_by_rank(piece):
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while ranked := [(small.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in small.ranks]:
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [small.ranks[part] for part in parts]

    letters = "anunglichkeitwhedéñ" * 4  # made-up words
    for size in range(1, 70):
        piece = letters[size % 7:size % 7 + size].encode()
        assert small.encode_piece(piece) == joined_by_rank(piece)
    text = letters.encode() * 3000
    ids = np.array(small.encode_piece(letters.encode()) * 3000, "<u4")
    assert len(ids) > 1 << 16 and small.decode(ids.tobytes()) == text and small.decode(b"") == b""


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", token_ids.byte_level_encoder), ("word_bpe_49k.json", token_ids.word_end_encoder)])
def test_piecewise_encoding_equals_the_library(name, encoder):
    definition = vocabulary(name)
    library, encode = token_ids._library_tokenizer(definition), encoder(definition)
    for text, expected in zip(odd_texts(), library.encode_batch(odd_texts(), add_special_tokens=False)):
        assert encode(text) == token_ids.packed(expected.ids), text


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", token_ids.byte_level_encoder), ("word_bpe_49k.json", token_ids.word_end_encoder)])
def test_texts_of_many_lines_and_double_blanks_are_encoded(name, encoder):
    definition = vocabulary(name)
    library, encode = token_ids._library_tokenizer(definition), encoder(definition)
    words = random.Random(2).choices(["word", "list", "don't", "Ünit", "a1", "x,", "--"], k=100_000)
    for text in ("\n".join(words), "  ".join(words), " \n".join(words), "\n ".join(words)):
        assert encode(text) == token_ids.packed(library.encode(text, add_special_tokens=False).ids)
    caches = [encode.first, encode.later] if name.startswith("byte") else []
    assert all(len(piece) <= 64 for cache in caches for piece in cache)


def test_a_full_cache_changes_nothing():
    ids = token_ids.PieceIds(lambda piece: [len(piece)], limit=2)
    assert [ids[p] for p in ("a", "bb", "ccc", "a")] == [token_ids.packed([n]) for n in (1, 2, 3, 1)]


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    definition = vocabulary("word_bpe_49k.json")
    texts = [None, "", "Two words", *odd_texts(200)]
    docs = spark.createDataFrame([(7 * i % 1009, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    path = os.path.join(scratch_dir, "ids")
    write_token_files(docs, path, definition, end_id=2)
    rows = with_starts(read_token_files(spark, path)).withColumn("sum", ids_checksum("ids")).orderBy("doc_id").collect()
    encode, start = token_ids.word_end_encoder(definition), 0
    for row, source in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        expected = encode(source.text or "") + token_ids.packed([2])
        assert (row.doc_id, row.start, row.n_tokens, row.sum) == (source.doc_id, start, len(expected) // 4, zlib.crc32(expected))
        start += row.n_tokens


def test_packing_fills_sequences_within_every_limit(spark):
    pick = np.random.default_rng(3)
    drawn = pick.integers(1, 65, 3000)
    for limits in (SequenceLimits(64, 64, 4096), SequenceLimits(64, 3, 2000, (1, 1, 1)), SequenceLimits(64, 64, 4096, by_dot_product=True)):
        lengths = np.minimum(drawn, int(limits.attention_cost ** 0.5))
        sequence, offset = best_fit(lengths, limits)
        used = np.bincount(sequence, lengths)
        assert used.max() <= limits.tokens and np.bincount(sequence).max() <= limits.documents
        assert np.bincount(sequence, lengths ** 2).max() <= limits.attention_cost
        order = np.lexsort((offset, sequence))
        gapless = np.where(np.diff(sequence[order], prepend=-1) > 0, 0, np.roll((offset + lengths)[order], 1))
        assert (offset[order] == gapless).all()
    sequence, _ = best_fit(drawn, SequenceLimits(64, 64, 4096))
    assert sequence.max() + 1 <= 1.02 * drawn.sum() / 64 + 1
    with pytest.raises(ValueError):
        best_fit(np.array([65]), SequenceLimits(64, 64, 4096))
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long, offset string"), ["doc_id"]).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    definition = vocabulary("byte_bpe_50k.json")
    texts = ["word " * 500, None, "", "short one", *odd_texts(50)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = packed_documents(docs, definition, SequenceLimits(tokens=64)).orderBy("doc_id", "piece").collect()
    whole = {}
    for row in rows:
        before = whole.get(row.doc_id, b"")
        assert row.start * 4 == len(before) and row.length * 4 == len(row.token_ids)
        assert row.length == 64 or row.piece == 0
        whole[row.doc_id] = before + bytes(row.token_ids)
    encode = token_ids.byte_level_encoder(definition)
    assert whole == {i: encode(t or "") + token_ids.packed([0]) for i, t in enumerate(texts)}


def test_licence_phrases_and_notices(spark):
    texts = ["Under the  MIT-License; under\nthe mit license", "underthe mit license", None, "", "x CC BY-NC y", "é Apache License, Version 2.0",
             "This work is\nlicensed", "first\nThis work is licensed under the GNU General Public License, version 3.", "released under the gpl license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for row in licences.licence_phrases(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        places = {(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()}
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == sorted({label for _, label in places})
    assert {(r.doc_id, r.block, r.label) for r in licences.licence_notices(docs).collect()} == {(7, 1, "gpl-3")}
    assert licences.licence_notices(docs.limit(0)).count() == 0


def test_wrapped_notices_are_found(spark):
    notice = licences.NOTICES[1][1]
    filler = " ".join(f"w{i}" for i in range(47))
    texts = [f"{filler}\n\n{textwrap.fill(notice, width)}\n{filler}" for width in (30, 72)]
    texts += ["# " + "\n# ".join(textwrap.wrap(licences.NOTICES[6][1], 70)), "\n".join(f"{word} {filler}" for word in notice.split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.block, r.label) for r in licences.licence_notices(docs).collect()}
    assert found == {(0, 2, "mit"), (1, 2, "mit"), (2, 0, "bsd")}


def test_toxicity_generalises_to_held_out_texts(spark):
    pick = random.Random(5)  # invented words stand in for insults and for mentions of groups
    common = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words = pick.choices(common, k=30) + ["grumblish"] * insult + ["zorkans"] * group
        rows.append((i, " ".join(pick.sample(words, len(words))), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.drop("text"))
    tested = table.where(held_out(F.col("doc_id"))).select("toxic", toxicity_score(model, F.col("text")).alias("score")).collect()
    assert len(tested) > 200 and np.mean([(r.score >= 0.5) == bool(r.toxic) for r in tested]) > 0.97
    empty = train_toxicity(table.drop("toxic"), table.drop("text").limit(0))
    scores = spark.createDataFrame([("a",), (None,), ("",)], "text string").select(toxicity_score(empty, F.col("text"))).collect()
    assert all(0 <= r[0] < 0.5 for r in scores)


def test_neighbours_are_found_among_many_lists(spark):
    vectors = np.random.default_rng(9).normal(size=(6000, 24)).astype("float32")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("id") % 50 == 0, list_size=8, copies=2).collect()
    right = 0
    for query in range(0, 6000, 50):
        gaps = ((vectors.astype(float) - vectors[query]) ** 2).sum(1)
        gaps[query] = np.inf
        right += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(gaps)[:10].tolist()))
    assert right / 1200 >= 0.9


def test_neighbours_equal_brute_force(spark):
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(20, 8))
    vectors = (centres[pick.integers(0, 20, 3000)] + 0.3 * pick.normal(size=(3000, 8))).astype("float32")
    vectors[1000:1400] = vectors[0]  # a vector with many copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5100, [0.0] * 8, "x"), (5200, [float("nan")] * 8, "x"), (5300, [None] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, first string")
    found = nearest_neighbours(table, F.col("id") % 100 == 0, list_size=32).orderBy("query_id", "rank").collect()
    right = total = 0
    for query in range(0, 3000, 100):
        gaps = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        gaps[query] = np.inf
        expected = np.lexsort((np.arange(3000), gaps))[:10].tolist()
        got = [r for r in found if r.query_id == query]
        assert [r.rank for r in got] == list(range(1, 11))
        assert all(abs(r.score - gaps[r.vec_id]) < 1e-12 for r in got)
        right, total = right + len({r.vec_id for r in got} & set(expected)), total + 10
    assert len(found) == total and right / total >= 0.9
    assert nearest_neighbours(table.limit(0), F.col("id") % 100 == 0).count() == 0
