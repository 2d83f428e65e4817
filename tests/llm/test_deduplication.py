"""Exact, near-duplicate, passage and line removal against brute-force versions, on small invented texts."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlens.llm.exact_dedup import drop_exact_duplicates, exact_groups
from claimlens.llm.line_dedup import drop_site_boilerplate, site_of, visible_lines
from claimlens.llm.near_dedup import banded_distance, drop_near_duplicates, near_duplicate_classes, possible_pairs, word_similarity
from claimlens.llm.passage_dedup import _stretches, common_prefixes, drop_repeated_passages, repeated_passages, suffix_order, without_spans

SCHEMA = "doc_id long, text string, hash string, id string"  # the last two clash with names used inside


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeiostrnlé") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("hashing", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)], ids=["md5", "colliding"])
def test_exact_groups_equal_a_plain_grouping(spark, hashing):
    texts = ["Ab", "ab", "aB c", None, "", "É", "é", "ab", *[str(i % 7) for i in range(60)]]
    folded = ["".join(c.lower() if c < "\x80" else c for c in text or "") for text in texts]
    expected = {i: (folded.index(text), folded.count(text), folded.index(text) == i) for i, text in enumerate(folded)}
    found = {r[0]: tuple(r[1:]) for r in exact_groups(documents(spark, texts), content_hash=hashing).collect()}
    assert found == expected


def test_exact_dedup_keeps_rows_whole(spark):
    kept = drop_exact_duplicates(documents(spark, ["a", "A", "b"]))
    assert kept.columns == ["doc_id", "text", "hash", "id"]
    assert {r.doc_id for r in kept.collect()} == {0, 2}
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = row
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance_equals_the_full_table():
    pick = random.Random(2)
    for _ in range(600):
        a = [pick.randrange(3) for _ in range(pick.randrange(12))]
        b = [x for x in a if pick.random() < 0.8] + [pick.randrange(3) for _ in range(pick.randrange(3))]
        true = edit_distance(a, b)
        for most in (0, 1, 3, 12):
            found = banded_distance(a, b, most)
            assert found == true if true <= most else found > most


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    original = prose(1, 200).split()
    edited = original.copy()
    edited[20], edited[90], edited[150:152] = "changed", "Other", []
    passage = prose(2, 60)
    texts = [" ".join(original), " ".join(edited), " ".join(original).upper() + "!", prose(3, 100) + " " + passage, passage + " " + prose(4, 100),
             None, "", "one two", "one two", " ".join(original[100:] + original[:100]), "word " * 3000]
    found = {r.doc_id: r for r in near_duplicate_classes(documents(spark, texts)).collect()}
    classes = [found[i].class_id for i in range(len(texts))]
    assert classes[0] == classes[1] == 0
    assert classes[3:5] == [3, 4]
    assert classes[5:9] == [5, 5, 7, 7]
    assert classes[9:] == [9, 10]
    assert found[1].links >= 1 and found[3].links == 0
    assert all(found[i].class_size == classes.count(classes[i]) for i in found)
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, texts)).collect()} == set(classes)
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_near_copies_meet_among_many_documents_with_their_passage(spark):
    passage = prose(50, 160)
    others = [f"{prose(100 + i, i % 40)} {passage} {prose(1000 + i, 60 - i % 40)}" for i in range(300)]
    copies = [f"{prose(60, 10)} {passage} {prose(61, 10)}", f"{prose(62, 10)} {passage} {prose(63, 10)}"]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, others + copies)).collect()}
    assert found[300] == found[301] == 300
    assert all(found[i] == i for i in range(300))


def test_near_copies_with_scattered_edits_are_found(spark):
    pick, texts = random.Random(8), []
    for i in range(60):
        words = prose(2000 + i, 300).split()
        copy = words.copy()
        for at in pick.sample(range(300), 57):
            copy[at] = f"other{at}"
        texts += [" ".join(words), " ".join(copy)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert sum(found[i + 1] == i for i in range(0, 120, 2)) >= 54


def test_word_counts_rule_out_no_similar_pair():
    pick = np.random.default_rng(7)
    base = pick.integers(0, 40, 30)
    texts = [np.concatenate([base[pick.random(30) < 0.9], pick.integers(0, 40, pick.integers(0, 5))]) for _ in range(60)]
    cells = np.repeat([0, 1], 30)
    order = np.lexsort(([len(t) for t in texts], cells))
    texts = [texts[i] for i in order]
    bins = np.stack([np.bincount(t % 16, minlength=16) for t in texts]).astype(np.uint8)
    found = {(int(i), int(j)) for a, b in possible_pairs(cells, np.array([len(t) for t in texts]), bins, 0.8) for i, j in zip(a, b)}
    similar = {(i, j) for i in range(60) for j in range(i + 1, 60) if cells[i] == cells[j] and word_similarity(texts[i], texts[j], 0.8)}
    assert similar and similar <= found and len(found) < 2 * 30 * 29 / 2


def test_suffix_order_and_common_prefixes_equal_plain_sorting():
    pick = random.Random(4)
    for _ in range(300):
        text = bytes(pick.choice(b"aab\xff") for _ in range(pick.randrange(1, 50)))
        wanted = np.array([pick.random() < 0.7 for _ in text])
        order = suffix_order(np.frombuffer(text, np.uint8), wanted, 64)
        assert list(order) == sorted(np.flatnonzero(wanted), key=lambda i: text[i:])
        for shared, a, b in zip(common_prefixes(np.frombuffer(text, np.uint8), order, 64)[1:], order, order[1:]):
            true = next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(len(text) - a, len(text) - b))
            assert shared == true


def repeated_by_counting(texts, length):
    bodies = [(text or "").encode() for text in texts]
    counts = Counter(body[s:s + length] for body in bodies for s in range(len(body) - length + 1))
    result = []
    for body in bodies:
        covered = [any(counts[body[s:s + length]] > 1 for s in range(max(0, i - length + 1), min(i, len(body) - length) + 1)) for i in range(len(body))]
        result.append(bytes(byte for byte, gone in zip(body, covered) if not gone))
    return result


@pytest.mark.parametrize("most_sorted", [50_000, 1], ids=["sorted", "crowded"])
def test_repeated_passages_equal_counting_every_string(spark, most_sorted):
    shared, line = prose(5, 12), prose(6, 5)
    texts = [prose(7, 30) + shared + prose(8, 9), shared + prose(9, 20), prose(10, 5) + shared, None, "", "short", "ab" * 60,
             "\n".join([line] * 9), line + prose(11, 20), prose(12, 50), prose(12, 50), *[prose(i, 4) + shared[3:55] + prose(-i, 4) for i in range(20, 30)]]
    found = repeated_passages(documents(spark, texts), length=40, most_sorted=most_sorted)
    kept = found.select("doc_id", F.sha2(without_spans(F.col("body"), F.col("spans")), 256)).collect()
    assert dict(map(tuple, kept)) == {i: hashlib.sha256(rest).hexdigest() for i, rest in enumerate(repeated_by_counting(texts, 40))}


def test_cut_documents_keep_rows_and_columns(spark):
    cut = drop_repeated_passages(documents(spark, ["é" * 150 + "tail", "x" + "é" * 150, None]), length=101)
    assert cut.columns == ["doc_id", "text", "hash", "id"]
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "tail", 1: "x", 2: ""}
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, "a.org", ["menu", "menu", f"text {i}", "rare" if i < 3 else "own"], 7) for i in range(10)]
    rows += [(i, "b.org", ["menu", f"text {i}"], 7) for i in range(10, 13)] + [(20, None, ["menu"], 7), (21, "a.org", None, 7), (22, "c.org", ["menu"], 7)]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>, dropped_lines int")
    found = {r.page_id: (r.lines, r.dropped_lines) for r in drop_site_boilerplate(pages, "page_id", "host", "lines").collect()}
    assert found[0] == (["text 0", "rare"], 2)
    assert found[5] == (["text 5"], 3)
    assert found[10] == (["text 10"], 1)  # a small site
    assert found[22] == (["menu"], 0)  # a single page
    assert found[20] == (["menu"], 0) and found[21] == (None, 0)
    assert drop_site_boilerplate(pages.limit(0), "page_id", "host", "lines").count() == 0


def test_page_text_and_site(spark):
    html = "<html><head><title>t</title></head><body><p>One <b>two</b><br>three</p><script>x</script><!-- no --><div> </div></body></html>"
    row = spark.createDataFrame([(html, "https://me@WWW.Example.org:80/a?b"), (None, None)], "html string, url string").select(
        visible_lines(F.col("html")), site_of(F.col("url"))).collect()
    assert tuple(row[0]) == (["One two", "three"], "www.example.org")
    assert tuple(row[1]) == ([], None)


def test_cutting_texts_into_stretches_takes_little_memory():
    texts = pa.array([" ".join(f"made up {i * k % 9973}" for k in range(400)) for i in range(1, 600)])
    split = _stretches(200).func
    split(texts[:1])
    tracemalloc.start()
    found = split(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and peak < 40 << 20
