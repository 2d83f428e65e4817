"""Licence detection: exact phrases, and notices found by a set-similarity join.

Everything here is built from Spark's own column functions and joins.

A notice matches a block of text when the block holds at least a given share of
the notice's distinct words. Blocks are single lines and, as long notices are
usually wrapped, stretches of words that run on over line breaks. Words are ordered from rare to frequent
over all documents. A block that reaches the share must hold one of the first
few words of the notice in that order, so blocks and notices are joined on
those words alone; the block's size and the word's positions rule out most of
the remaining pairs before word sets are compared.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of letters, digits and characters above ASCII; these are the others.
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Phrase and the licence it stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence and the opening words of its usual notices.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def count_words(text: Column) -> Column:
    pieces = F.split(text, f"[{_GAP}]+", -1)  # blank at an end of the text that is no word
    blank_ends = (pieces[0] == "").cast("long") + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long")
    return F.size(pieces) - blank_ends


def _phrase_places(text: Column, phrase: str) -> Column:
    """Number of places of ``phrase`` in ``text``, and the words before the first and after the last one."""
    words = phrase.split()
    pattern = f"(?i)(?<![^{_GAP}])" + f"[{_GAP}]+".join(words) + f"(?![^{_GAP}])"
    pieces = F.split(text, pattern, -1)
    places = F.struct((F.size(pieces) - 1).cast("long").alias("places"),
                      count_words(pieces[0]).alias("before"), count_words(F.element_at(pieces, -1)).alias("after"))
    has_words = [F.lower(text).contains(word) for word in sorted(words, key=len, reverse=True)]  # cheap, and rules out most texts
    return F.when(reduce(and_, has_words) & text.rlike(pattern), places)


def licence_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_base, first_word, last_word, base_labels`` (an array) for every document.

    Phrases match whole words, with anything between them and A-Z in either
    case. Word positions count from 0 and are null where no phrase stands.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col), count_words(text).alias("n_words"),
                        *[_phrase_places(text, phrase).alias(f"p{i}") for i, phrase in enumerate(phrases)])
    total, firsts, lasts, labels = F.lit(0).cast("long"), [], [], []
    for i, (phrase, label) in enumerate(phrases.items()):
        place = F.col(f"p{i}")
        total = total + F.coalesce(place["places"], F.lit(0))
        firsts.append(place["before"])
        lasts.append(F.col("n_words") - place["after"] - len(phrase.split()))
        labels.append(F.when(place.isNotNull(), F.lit(label)))
    return found.select(
        id_col, "n_words", total.alias("n_base"), F.array_min(F.array(*firsts)).cast("long").alias("first_word"),
        F.array_max(F.array(*lasts)).alias("last_word"), F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"))


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least_share: float = 0.9,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, block, label, share`` for each place that holds ``least_share`` of a notice's words.

    A place is a line, or a stretch of words over any number of lines that is
    at most a quarter longer than the notice; ``block`` is the line (from 0)
    where it begins. Exact: no place that reaches the share is missed. Null
    texts have no lines.
    """
    sets = [(label, sorted(set(_words(notice)))) for label, notice in notices]
    reaches = [ceil(1.25 * len(_words(notice))) for _, notice in notices]
    step = max(reaches)
    vocabulary = F.array(*map(F.lit, sorted({word for _, words in sets for word in words})))
    needed = [ceil(least_share * len(words)) for _, words in sets]

    known = lambda text: F.array_intersect(F.split(F.lower(text), f"[{_GAP}]+"), vocabulary)  # no other words are compared
    counts = docs.select(F.explode(known(F.col(text_col))).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counts.collect()}  # one row per word of the notices
    order = {word: place for place, word in enumerate(sorted({w for _, ws in sets for w in ws}, key=lambda w: (frequency.get(w, 0), w)))}
    places = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])

    index = []
    for (label, words), need, reach in zip(sets, needed, reaches):
        ranked = sorted(order[word] for word in words)
        index += [(label, ranked, need, rank, at, words, reach) for at, rank in enumerate(ranked[:len(ranked) - need + 1])]
    schema = "label string, notice array<int>, need int, rank int, notice_at int, notice_words array<string>, reach int"
    prefixes = docs.sparkSession.createDataFrame(index, schema)  # a few rows per notice

    first_words = sorted({word for word, place in order.items() if place in {row[3] for row in index}})
    has_first = f"(?i)(?:{'|'.join(first_words)})"
    texts = docs.where(F.col(text_col).rlike(has_first)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def matches(blocks: DataFrame, *others: str) -> DataFrame:
        """Blocks (with their known ``words``) and the notices of which they hold enough words."""
        sized = blocks.where(F.size("words") >= min(needed)).withColumn("ranks", F.array_sort(F.transform("words", lambda w: places[w])))
        probes = sized.select("id", "block", *others, "ranks", F.posexplode("ranks").alias("block_at", "rank"))
        later = F.least(F.size("notice") - F.col("notice_at"), F.size("ranks") - F.col("block_at"))
        pairs = probes.join(F.broadcast(prefixes), "rank").where((F.size("ranks") >= F.col("need")) & (F.col("notice_at") + later >= F.col("need")))
        return pairs.withColumn("shared", F.size(F.array_intersect("ranks", "notice"))).where("shared >= need")

    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("block", "line")).where(F.col("line").rlike(has_first))
    in_lines = matches(lines.select("id", "block", known(F.col("line")).alias("words")))

    # Stretches: each begins in the first half of one of these overlapping windows and ends inside it.
    wrapped = texts.where(F.contains("text", F.lit("\n"))).select(
        "id", F.transform(F.split("text", "\n"), count_words).alias("line_sizes"),
        F.array_remove(F.split(F.lower("text"), f"[{_GAP}]+"), "").alias("all_words"))
    windows = wrapped.select("*", F.explode(F.sequence(F.lit(0), F.floor(F.size("all_words") / step).cast("int"))).alias("block")).select(
        "id", "block", "line_sizes", F.slice("all_words", F.col("block") * step + 1, 2 * step).alias("held"))
    windows = matches(windows.withColumn("words", F.array_intersect("held", vocabulary)), "line_sizes", "held")
    starts = F.filter(F.sequence(F.lit(0), F.least(F.size("held"), F.lit(step)) - 1), lambda at: F.array_contains("notice_words", F.get("held", at)))
    stretch = lambda at: F.struct(F.size(F.array_intersect(F.slice("held", at + 1, F.col("reach")), "notice_words")).alias("shared"), (-at).alias("back"))
    best = windows.withColumn("best", F.array_max(F.transform(starts, stretch))).where("best.shared >= need")
    first_word = F.col("block") * step - F.col("best.back")
    passed = F.lit(1 << 40)  # once the line is found no later one counts
    begins = F.aggregate("line_sizes", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("line")), lambda seen, size: F.when(
        seen["words"] + size <= first_word, F.struct((seen["words"] + size).alias("words"), (seen["line"] + 1).alias("line"))).otherwise(
        F.struct(passed.alias("words"), seen["line"].alias("line"))), lambda seen: seen["line"])
    in_stretches = best.select("id", begins.alias("block"), "label", F.col("best.shared").alias("shared"), "notice")

    found = in_lines.select("id", "block", "label", "shared", "notice").union(in_stretches)
    return found.groupBy("id", "block", "label").agg(F.max(F.col("shared") / F.size("notice")).alias("share")).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, from exact phrases and from notices, with the places of the phrases.

    The score is the largest share of a notice found in one place, 1 where a
    phrase stands, and 0 where nothing matches.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    noticed = licence_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    rows = licence_phrases(docs).join(noticed, "doc_id", "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("noticed", F.array().cast("array<string>"))))
    return rows.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
