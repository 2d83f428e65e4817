"""The dataset manifest, the filter audit and embedding dedup against brute-force versions, on small invented rows."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimlens.llm.dataset_manifest import dataset_proofs, folded_root, proof_hash, row_hash, tree_proofs
from claimlens.llm.embedding_dedup import LatticeTables, embedding_classes, nearest_lattice_points
from claimlens.llm.filter_audit import FilterOrders, failure_counts, filter_interactions


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top, and for every leaf the siblings left and right of its path on each level."""
    proofs, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(first, min(first + 3, len(nodes))) for first in range(0, len(nodes), 3)]
        for run in runs:
            for child in run:
                for leaf in members[child]:
                    proofs[leaf].append(("".join(nodes[i] for i in run if i < child), "".join(nodes[i] for i in run if i > child)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def test_tree_proofs_equal_a_plain_tree_at_every_size(spark):
    sizes = [1, 2, 3, 4, 7, 9, 10, 19, 26, 27, 28, 55, 82]
    rows = [(str(size), i, sha(str(i)), "kept") for size in sizes for i in range(size)]
    found = tree_proofs(spark.createDataFrame(rows, "tree string, id long, node string, note string"), height=1).collect()
    by_leaf = {(int(r.tree), r.id): r for r in found}
    assert len(found) == len(rows) and {r.note for r in found} == {"kept"}
    for size in sizes:
        top, proofs = plain_tree([sha(str(i)) for i in range(size)])
        for i, proof in enumerate(proofs):
            assert by_leaf[size, i].root == by_leaf[size, i].top == top
            assert [tuple(step) for step in by_leaf[size, i].proof] == proof


def test_manifest_joins_sources_and_detects_changes(spark):
    rows = [(i, ["b", None, "é", "a", ""][i % 5], None if i == 7 else f"té\nxt {i}", "clash") for i in range(60)]
    rows += [(3, "a", "again", "clash"), (8, "a", "8", "clash"), (8, "a", "8", "clash"), (None, "a", "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, node string")
    changed = F.when(F.col("doc_id") < 5, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    proofs = dataset_proofs(docs, ["doc_id", "text"], altered=row_hash(F.col("doc_id"), changed), height=1)
    found = proofs.select("*", folded_root(F.col("proof"), F.col("altered")).alias("folded"), proof_hash(F.col("proof")).alias("sum")).collect()

    def leaf(row):
        return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[2])])

    tops, expected = [], Counter()
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source))
        tops.append((*plain_tree([m[2] for m in members]), members))
    root, upper = plain_tree([top for top, _, _ in tops])
    for (top, lower, members), above in zip(tops, upper):
        for (_, _, node), proof in zip(members, lower):
            expected[node, top, root, sha(*[a + b for a, b in proof + above])] += 1
    assert Counter((r.leaf, r.subroot, r.root, r.sum) for r in found) == expected
    assert all((r.folded == r.root) == (r.doc_id is None or r.doc_id >= 5) for r in found if r.doc_id != 3) and len(found) == len(rows)
    assert dataset_proofs(docs.limit(0), ["doc_id", "text"]).count() == 0


def test_audit_equals_running_every_order(spark):
    pick = random.Random(3)
    words = ["one", "TWO", "three", "fo#r", *[f"w{i}" for i in range(400)]]
    texts = [" ".join(pick.choices(words[:pick.choice([3, 404])], k=pick.choice([5, 250, 400]))) for _ in range(40)]
    docs = [(i if i % 19 else None, pick.choice(["en", "de", None, ""]), pick.choice([*texts, None, ""])) for i in range(150)] + [(1, "en", "copy"), (1, "en", "copy"), (2, "de", "copy")]
    labels = [(i, pick.randrange(2), pick.choice([0, 1, None])) for i in range(0, 150, 2)] + [(2, 1, 1), (None, 1, 1)]
    marks = {i: (any(q == 1 for j, q, _ in labels if j == i), any(t == 1 for j, _, t in labels if j == i)) for i in range(150)}

    def failed(doc_id, text):
        text = text or ""
        found = text.split()
        rules = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                 "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and any(other is not None and other < doc_id and (same or "") == text for other, _, same in docs)}
        return {name for name, fails in rules.items() if fails}

    table = spark.createDataFrame(docs, "doc_id long, lang string, text string").withColumn("words", F.lit(1))
    counts = failure_counts(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(counts, FilterOrders("ABCDE"), {"good_lost": "good", "toxic_lost": "toxic"}).collect()}
    assert len(found) == 3 * 120 * 5
    for part in ("", "de", "en"):
        members = [(failed(i, text), *marks.get(i, (False, False))) for i, lang, text in docs if (lang or "") == part]
        totals, steps = Counter(), {}
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                totals[name] += len(gone)
                steps["".join(order), step] = (len(left), len(gone), sum(name in m[0] for m in members) - len(gone), sum(m[0] == {name} for m in members),
                                               sum(m[1] for m in gone), sum(m[2] for m in gone))
        for (order, step), expected in steps.items():
            assert found[part, order, step] == (*expected, totals[order[step - 1]])
    assert filter_interactions(counts.limit(0), FilterOrders("AB"), {}).count() == 0


def test_only_allowed_orders_count():
    orders = FilterOrders("ABCD", frozenset({("A", "B"), ("C", "B")}))
    allowed = {"".join(order) for order in itertools.permutations("ABCD") if order.index("B") > max(order.index("A"), order.index("C"))}
    assert {order for order, *_ in orders.steps()} == allowed
    crossed = Counter((done, i) for _, _, done, i in orders.steps())
    assert {edge: n for edge, n in orders.crossings().items() if n} == crossed


def test_lattice_points_are_the_nearest():
    pick = np.random.default_rng(4)
    points = pick.normal(size=(300, 8)) * 2
    found = nearest_lattice_points(points)
    near = np.concatenate([found[:, None], found[:, None] + nearest_lattice_points(pick.normal(size=(4000, 8)))], axis=1)
    assert ((2 * found) % 2 == (2 * found[:, :1]) % 2).all() and (found.sum(1) % 2 == 0).all()
    assert (((near - points[:, None]) ** 2).sum(2).argmin(1) == 0).all() or (
        np.isclose(((near - points[:, None]) ** 2).sum(2).min(1), ((found - points) ** 2).sum(1))).all()


def test_tables_grow_in_number_with_the_vectors():
    few, many = (LatticeTables.fitting(64, n, 0.95, 0.99) for n in (1000, 10 ** 9))
    assert few.scale < many.scale and 2 <= len(few.shifts) < len(many.shifts) < 40


def test_embedding_classes_equal_comparing_all_pairs(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(60, 16))
    vectors = np.concatenate([centres[pick.integers(0, 60, 900)] + pick.uniform(0, 0.5, (900, 1)) * pick.normal(size=(900, 16)),
                              centres[:1] + 0.05 * pick.normal(size=(1300, 16))]).astype("float32")  # the last ones: a crowd above one part
    vectors[100:140] = vectors[5]
    vectors[7] = vectors[8] * 1000
    rows = [(i + 10, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(1, None, "x", 1), (2, [0.0] * 16, "x", 1), (3, [float("nan")] * 16, "x", 1), (4, [None] * 16, "x", 1), (5, [1.0], "x", 1), (None, vectors[5].tolist(), "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string, links int")
    found = {r.vec_id: r for r in embedding_classes(table).collect()}
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = units @ units.T >= 0.95
    component = np.arange(len(vectors))
    while (new := np.where(linked, component, len(vectors)).min(1)).tolist() != component.tolist():
        component = new
    degrees = linked.sum(1) - 1
    assert len(found) == len(rows) and all(tuple(found[i])[1:] == (0, i, True) for i in (None, 1, 2, 3, 4, 5))
    assert all(found[i + 10].n_links <= n for i, n in enumerate(degrees))
    assert sum(found[i + 10].n_links for i in range(len(vectors))) >= 0.99 * degrees.sum()
    assert np.mean([found[i + 10].component_id == c + 10 for i, c in enumerate(component)]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert embedding_classes(table.limit(0)).count() == 0
