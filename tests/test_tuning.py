"""Sizing of shuffle partitions and splits from the input volume."""

from claimlens.tuning import MB, input_bytes, recommended_settings, tuned_for_input


def test_partitions_grow_with_input():
    small = recommended_settings(10 * MB, 8)
    big = recommended_settings(100 * 1024 * 1024 * MB, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 600 * 1024
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.files.maxPartitionBytes"] == small["spark.sql.files.maxPartitionBytes"]


def test_input_bytes(spark, sf001):
    assert input_bytes(spark, sf001) > 0


def test_session_settings_come_back(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with tuned_for_input(spark, sf001) as applied:
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == applied["spark.sql.files.maxPartitionBytes"]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
