"""Fits run many short passes, so their rows must not lie in nearly empty partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtline.plans import moneyline

SHUFFLE_PARTITIONS = 60


@pytest.fixture
def many_partitions(spark):
    """A session as on a cluster: many shuffle partitions, none merged for cached rows."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                          "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def tree_tasks(spark, fit) -> list[int]:
    """Tasks of each stage that ``fit`` ran to grow its trees."""
    spark.sparkContext.setJobGroup("tree-fit", "")
    fit()
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("tree-fit") for s in tracker.getJobInfo(j).stageIds}
    return [i.numTasks for i in map(tracker.getStageInfo, stages) if i and "RandomForest.scala" in i.name]


def numbered(spark, features):
    return spark.range(400).select(
        F.col("id").cast("string").alias("game_id"), (F.col("id") % 2).cast("int").alias("home_win"),
        *[(F.hash("id", F.lit(c)) % 100).alias(c) for c in features])


def test_moneyline_trees_grow_on_few_partitions(many_partitions):
    rows = numbered(many_partitions, moneyline.FEATURES)
    parts = rows.select("game_id", F.when(F.col("game_id") < "3", "train").otherwise("validation").alias("part"))
    tasks = tree_tasks(many_partitions, lambda: moneyline.fit_moneyline_model(rows, parts, max_rounds=2))
    assert tasks and max(tasks) < SHUFFLE_PARTITIONS / 2
