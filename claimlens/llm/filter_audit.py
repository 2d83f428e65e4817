"""How quality filters interact: what each one removes, depending on those that ran before it.

The filters that have run so far form a set, and all sets form a lattice: an edge
adds one filter, and an order of the filters is a path from the empty set to the
full one. What a filter removes depends on the set before it only, never on the
order within that set. So documents are counted once by the filters they fail,
each edge gets what it removes, and every order reads its steps from the same
edges. How many orders cross an edge is the number of paths that reach it times
the number that leave it; these are counted forwards and backwards over the
lattice. They weight removals into each filter's total over all orders, which
divided by their number is its Shapley value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.scratch import stored

_BLANKS = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class FilterOrders:
    """All orders of some filters, as paths over their subsets.

    A subset is a number whose bit i stands for filter i. ``before`` lists pairs
    (earlier, later) that every order must keep, such as cleaning before
    deduplication; without it every order counts.
    """

    filters: str
    before: frozenset[tuple[str, str]] = frozenset()

    def edges(self) -> list[tuple[int, int]]:
        """``(subset, filter)`` wherever the filter may run after exactly this subset."""
        needed = [sum(1 << self.filters.index(a) for a, b in self.before if b == name) for name in self.filters]
        return [(done, i) for done in range(1 << len(self.filters)) for i in range(len(self.filters)) if not done >> i & 1 and needed[i] & ~done == 0]

    def crossings(self) -> dict[tuple[int, int], int]:
        """How many orders cross each edge."""
        edges, full = self.edges(), (1 << len(self.filters)) - 1
        reaching, leaving = {0: 1}, {full: 1}
        for done, i in edges:  # ascending: every subset comes before those that hold it
            reaching[done | 1 << i] = reaching.get(done | 1 << i, 0) + reaching.get(done, 0)
        for done, i in reversed(edges):
            leaving[done] = leaving.get(done, 0) + leaving.get(done | 1 << i, 0)
        return {(done, i): reaching.get(done, 0) * leaving.get(done | 1 << i, 0) for done, i in edges}

    def steps(self) -> list[tuple[str, int, int, int]]:
        """``(order, step, subset before it, filter)`` of every order."""
        crossed = {edge for edge, orders in self.crossings().items() if orders}
        found, paths = [], [("", 0, [])]
        while paths:
            order, done, taken = paths.pop()
            if len(order) == len(self.filters):
                found += [(order, n, *edge) for n, edge in enumerate(taken, 1)]
            paths += [(order + name, done | 1 << i, [*taken, (done, i)]) for i, name in enumerate(self.filters) if (done, i) in crossed]
        return sorted(found)


def filter_interactions(counts: DataFrame, orders: FilterOrders, measures: Mapping[str, str]) -> DataFrame:
    """What every step of every order removes, for each part of the data.

    ``counts`` has one or more rows for each ``part`` and ``fails`` (the subset
    of filters that its documents fail) with their number ``docs`` and further
    sums. ``measures`` names sums to report for the removed documents, as
    ``{new name: sum}``. Returns ``part, filter_order, step, kept, removed,
    redundant, unique_fails``, the measures, and ``shapley``: the filter's
    removals summed over all orders. Zeros are included.
    """
    sums = {"removed": "docs", **measures}
    crossings = orders.crossings()
    known = counts.groupBy("part", "fails").agg(*[F.sum(name).alias(name) for name in dict.fromkeys(sums.values())])

    # A document crosses the edges from subsets that let it through to a filter that it fails.
    size = len(orders.filters)
    crossed = known.withColumn("done", F.explode(F.expr(f"filter(sequence(0, {(1 << size) - 1}), s -> s & fails = 0)")))
    remaining = crossed.groupBy("part", "done").agg(F.sum("docs").alias("left"))
    by_edge = crossed.withColumn("filter", F.explode(F.expr(f"filter(sequence(0, {size - 1}), i -> shiftright(fails, i) & 1 = 1)")))
    by_edge = by_edge.groupBy("part", "done", "filter").agg(*[F.sum(name).alias(new) for new, name in sums.items()])
    failing = known.withColumn("filter", F.explode(F.expr(f"filter(sequence(0, {size - 1}), i -> shiftright(fails, i) & 1 = 1)"))).groupBy("part", "filter").agg(
        F.sum("docs").alias("failing"), F.sum(F.when(F.col("fails") == F.expr("shiftleft(1, filter)"), F.col("docs")).otherwise(0)).alias("unique_fails"))

    spark = counts.sparkSession
    weights = spark.createDataFrame([(*edge, n) for edge, n in crossings.items()], "done int, filter int, orders long")
    shapley = by_edge.join(weights, ["done", "filter"]).groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = spark.createDataFrame(orders.steps(), "filter_order string, step int, done int, filter int").groupBy("done", "filter").agg(
        F.collect_list(F.struct("filter_order", "step")).alias("steps"))

    # Every part has all edges, also those that remove nothing.
    edges = F.array(*[F.struct(F.lit(done).alias("done"), F.lit(i).alias("filter")) for done, i in crossings])
    report = known.select("part").distinct().select("part", F.explode(edges).alias("edge")).select("part", "edge.*")
    report = report.join(by_edge, ["part", "done", "filter"], "left").join(failing, ["part", "filter"], "left").join(shapley, ["part", "filter"], "left")
    report = report.join(remaining, ["part", "done"], "left").fillna(0).join(steps, ["done", "filter"])
    return report.select("part", F.explode("steps").alias("at"), "*").select(
        "part", "at.filter_order", "at.step", (F.col("left") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *measures, "shapley")


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters over a single text: A too short, B repetitive, C mostly capitals, D with symbols of code or tables."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``part, fails, docs, good, toxic``: documents by the filters A to E that they fail.

    E fails where a smaller id has the same text. Equal texts are counted by
    part first, and of each text only the smallest id is then taken out of its
    count, so a text of any number of copies never meets in one task. A null
    text is empty, a null part too. A document without an id is no copy and has
    no labels; labels that stand twice count once.
    """
    masks = [F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(text_failures(F.col("body"), F.col("words")).values())]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("body")).withColumn("words", F.array_remove(F.split("body", _BLANKS), ""))
    judged = texts.select("id", "part", F.when(F.col("id").isNotNull(), F.sha2("body", 256)).alias("digest"), sum(masks, F.lit(0)).alias("fails"))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = judged.join(known, "id", "left").fillna(0, ["good", "toxic"])
    sums = ("docs", "good", "toxic")

    by_id = judged.groupBy("id", "digest", "part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    texts = by_id.groupBy("digest", "part", "fails").agg(
        *[F.sum(name).alias(name) for name in sums], F.min("id").alias("id"), F.min_by(F.struct(*sums), "id").alias("first"))
    firsts = texts.groupBy("digest", "fails").agg(F.min("id").alias("least"), F.collect_list(F.struct("part", "id", "first", *sums)).alias("parts"))
    parts = firsts.select("digest", "fails", "least", F.explode("parts").alias("of")).select("digest", "fails", "least", "of.*")
    originals = F.when(F.col("digest").isNull(), F.struct(*sums)).when(F.col("id") == F.col("least"), F.col("first"))
    split = parts.withColumn("original", originals).select("part", "fails", F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), *[F.coalesce(F.col(f"original.{name}"), F.lit(0)).alias(name) for name in sums]),
        F.struct(F.lit(1 << len(masks)).alias("copy"), *[(F.col(name) - F.coalesce(F.col(f"original.{name}"), F.lit(0))).alias(name) for name in sums]))).alias("of"))
    counted = split.select("part", (F.col("fails") + F.col("of.copy")).alias("fails"), *[F.col(f"of.{name}") for name in sums])
    return counted.groupBy("part", "fails").agg(*[F.sum(name).alias(name) for name in sums])


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order, and how much of it is of value."""
    counts = failure_counts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return filter_interactions(stored(counts, "failures"), FilterOrders("ABCDE"), {"good_lost": "good", "toxic_lost": "toxic"})
