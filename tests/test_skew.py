"""Joins on keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook.functions.skew import salted_join


def test_hot_and_missing_keys_are_spread_and_join_as_usual(spark):
    large = spark.range(3000).select("id", F.when(F.col("id") % 3 == 1, F.lit(7)).when(F.col("id") % 3 == 2, F.col("id")).alias("key"))
    small = spark.createDataFrame([(7, "hot"), (5, "rare"), (None, "missing")], "key bigint, name string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = salted_join(large, small, "key", "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.id: r.name for r in rows} == {i: "hot" if i % 3 == 1 else "rare" if i == 5 else None for i in range(3000)}
    assert len(rows) == 3000
    assert len({r.task for r in rows if r.key is None}) > 4
    assert len({r.task for r in rows if r.key == 7}) > 4
