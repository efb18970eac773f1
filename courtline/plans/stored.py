"""Fitted models and scored rows that later jobs read instead of fitting again.

Each artefact is written once to a folder of its own below the shared work
folder, and then listed in an index that its name and a version lead to.  A
write that stops half way is never listed.  The version of a fit follows the
files that it learned from, so changed tables lead to a new fit; the version of
scored rows can be the path of the model that scored them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.ordering import scalar_row
from courtline.session import new_run_dir, work_root
from courtline.sources.tables import is_absent, table_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back.

    For rows that many passes read.  Written files are read in partitions that
    follow their size, about one per core while they are small, where rows
    straight from a shuffle keep one per shuffle partition.  A fit runs
    thousands of passes, so nearly empty tasks would take most of its time.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def input_version(spark: SparkSession, root: str, tables: Sequence[str]) -> str:
    """A text that changes whenever a file of one of these tables does."""
    files = None
    for name in tables:
        found = spark.read.parquet(table_path(root, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = found if files is None else files.union(found)
    digest = scalar_row(files.distinct().agg(F.sum(F.xxhash64(
        "file_path", "file_size", "file_modification_time").cast("decimal(38,0)")).alias("v")))["v"]
    return f"{root.rstrip('/')} {digest}"


def _index(spark: SparkSession, name: str, version: str) -> str:
    return f"{work_root(spark)}/stored/{name}/{hashlib.sha1(version.encode()).hexdigest()[:16]}"


def last_stored(spark: SparkSession, name: str, version: str) -> str | None:
    """Where the artefact was last written, if it was."""
    try:
        last = spark.read.schema("path string, saved timestamp") \
            .parquet(_index(spark, name, version)).orderBy(F.desc("saved")).first()
    except AnalysisException as error:
        if not is_absent(error):
            raise
        return None
    return last["path"] if last else None


def _list(spark: SparkSession, name: str, version: str, path: str) -> str:
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved")) \
        .write.mode("append").parquet(_index(spark, name, version))
    return path


def store_model(spark: SparkSession, name: str, version: str, model: PipelineModel) -> str:
    """Write and list a fitted model; returns its path."""
    path = new_run_dir(spark, f"models/{name}")
    model.write().save(path)
    return _list(spark, name, version, path)


def model_path(spark: SparkSession, name: str, version: str,
               fit: Callable[[], PipelineModel]) -> str:
    """Path of the last model of this version, fitted first if there is none."""
    return last_stored(spark, name, version) or store_model(spark, name, version, fit())


def stored_rows(spark: SparkSession, name: str, version: str,
                build: Callable[[], DataFrame]) -> DataFrame:
    """The last rows of this version, built and written first if there are none."""
    path = last_stored(spark, name, version)
    if path is None:
        path = new_run_dir(spark, name)
        build().write.mode("errorifexists").parquet(path)
        _list(spark, name, version, path)
    return spark.read.parquet(path)
