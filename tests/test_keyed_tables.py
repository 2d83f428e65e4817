"""Keyed tables: updates, growth, and stops between writing rows and naming them."""

import pytest

from claimlens.sources.keyed_tables import KeyedTable, replace_rows


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id string, n long")


def content(table, spark):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_new_rows_replace_those_with_their_key(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", "id")
    assert table.read(spark) is None and table.rows_of(rows(spark, ("a", 1))) is None
    table.merge(rows(spark, ("a", 1), ("b", 1), (None, 1)), replace_rows("id"))
    opened = table.read(spark)
    table.merge(rows(spark, ("b", 2), ("c", 2)), replace_rows("id"))
    table.merge(rows(spark), replace_rows("id"))
    assert content(table, spark) == [("a", 1), ("b", 2), ("c", 2)]
    assert sorted(tuple(r) for r in opened.collect()) == [("a", 1), ("b", 1)]  # readers keep their version
    assert [tuple(r) for r in table.rows_of(rows(spark, ("b", 0), ("x", 0))).collect()] == [("b", 2)]


def test_stop_before_the_manifest_loses_nothing(spark, scratch_dir, monkeypatch):
    table = KeyedTable(f"{scratch_dir}/t", "id")
    table.merge(rows(spark, ("a", 1), ("b", 1)), replace_rows("id"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_publish", stop)
        for write in (lambda: table.merge(rows(spark, ("a", 2)), replace_rows("id")), lambda: table.append(rows(spark, ("a", 3)), 0)):
            with pytest.raises(KeyboardInterrupt):
                write()
    assert content(table, spark) == [("a", 1), ("b", 1)]
    table.merge(rows(spark, ("a", 2)), replace_rows("id"))
    assert content(table, spark) == [("a", 2), ("b", 1)]


def test_batches_are_added_once_and_buckets_grow(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", "id", bucket_bytes=4_000)
    counts, expected = [], []
    for batch in range(20):
        new = [(str(i % 300), batch * 1_000 + i) for i in range(10 if batch < 18 else 3_000)]
        expected += new
        table.append(rows(spark, *new), batch)
        table.append(rows(spark, *new), batch)  # run again after a stop
        counts.append(table._version(spark).buckets)
    assert content(table, spark) == sorted(expected)
    assert counts == sorted(counts) and counts[-1] > counts[0]
    assert max(len(folders) for folders in table._version(spark).parts.values()) <= 16
