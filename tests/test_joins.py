"""A key that holds much of the data is dealt to several tasks."""

from pyspark.sql import functions as F

from claimlens.operators.joins import join_per_key

THRESHOLDS = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}


def test_a_hot_key_is_split(spark, scratch_dir, capsys):
    rows = spark.range(200_000).select("id", F.when(F.col("id") % 10 < 2, 0).otherwise(F.col("id")).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(16).write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    before = {name: spark.conf.get(name) for name in THRESHOLDS}
    try:
        for name, value in THRESHOLDS.items():
            spark.conf.set(name, value)
        joined = join_per_key(rows, sizes, "key")
        assert sum(r.n for r in joined.where("key = 0").select("n").distinct().collect()) == 40_000
        assert len(joined.collect()) == 200_000
        joined.explain()
        assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
