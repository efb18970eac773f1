"""Spark session and shared work-folder helpers.

Jobs that must cut lineage, keep a written table (for example ``team_games``
partitioned by season) or store a model write below the cluster's shared
checkpoint folder, read from ``spark.checkpoint.dir``.  A folder of our own is
only created when that setting is absent and Spark runs in local mode (tests,
laptops); on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "courtline",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` where the caller owns
    the session (tests, a laptop); a cluster names it in its own settings.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="courtline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<work root>/<name>/<unique id>`` for one run's output."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
