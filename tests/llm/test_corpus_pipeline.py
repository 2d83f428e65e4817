"""All stages of the corpus pipeline on small invented documents."""

import random

import corpus_pipeline
from claimlens.llm.document_ids import with_own_ids

SCHEMA = "doc_id long, text string, lang string"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeiostrnl") for _ in range(pick.randrange(2, 9))) for _ in range(words))


def test_own_ids_lose_no_text(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "b", "x"), (3, "c", "x"), (3, "d", "x"), (None, "e", "x"), (None, "e", "x"), (None, None, "x"), (None, "", "x")]
    found = with_own_ids(spark.createDataFrame(rows, SCHEMA)).collect()
    ids = [r.doc_id for r in found]
    assert sorted(r.text or "" for r in found) == ["", "a", "b", "c", "d", "e"]
    assert None not in ids and len(set(ids)) == 6 and {1, 2, 3} < set(ids)
    assert {r.text: r.doc_id for r in found}["b"] == 2


def test_repeated_rows_and_rows_without_id_keep_their_text(spark, scratch_dir):
    rows = [(i, prose(i), "x") for i in range(20)] + [(3, prose(3), "x"), (None, prose(100), "x"), (None, prose(101), "x")]
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
    assert sorted(r.text for r in docs.collect()) == sorted({text for _, text, _ in rows})
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert packed.select("doc_id").distinct().count() == 22
