"""How the raw tables are read."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchday.sources import tables

SETTING = "spark.sql.files.maxPartitionBytes"


def test_tasks_read_small_parts_of_a_table(spark, scratch):
    root, before = scratch / "parts", spark.conf.get(SETTING)
    # Random numbers don't compress: four files of 6 MB each.
    spark.range(3_000_000, numPartitions=4).select(F.rand(1).alias("x")).write.parquet(str(root / "feed_teams.parquet"))
    try:
        with_one_core = {"spark.sql.files.minPartitionNum": "1", SETTING: "128m"}
        for name, value in with_one_core.items():
            spark.conf.set(name, value)
        assert tables.read_table(spark, str(root), "feed_teams").rdd.getNumPartitions() == 1
        assert tables.RawInputs(spark, str(root)).feed_teams.rdd.getNumPartitions() >= 4
        spark.conf.set(SETTING, "1m")
        tables.RawInputs(spark, str(root))
        assert spark.conf.get(SETTING) == "1m"  # a smaller setting stays
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set(SETTING, before)


def test_tasks_behind_a_shuffle_read_small_parts(spark, scratch):
    settings = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.coalescePartitions.enabled": "true",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    before = {name: spark.conf.get(name) for name in settings}

    def tasks() -> int:
        numbers = spark.range(4_000_000).select("id", F.rand(1).alias("x")).repartition("id")
        return numbers.select("x", F.spark_partition_id().alias("task")).groupBy("task").agg(F.max("x")).count()

    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert tasks() == 1
        tables.RawInputs(spark, str(scratch))
        assert tasks() >= 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
