"""Readers for the league's source tables.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of parts).  Each
read binds the declared schema, so column pruning and filter push-down reach
the Parquet scan and a schema drift raises instead of yielding nulls.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courtline.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for ``<root>/<name>.parquet``.

    A stream source needs a folder or a glob; the one-character class makes
    the path a glob that matches the table whether it is one file or a
    folder of parts.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def is_absent(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_target(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table that loads fill: empty while it is absent, but an error when it
    is there and cannot be read with its declared columns."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if not is_absent(error):
            raise
        return spark.createDataFrame([], TABLE_SCHEMAS[name])


class LeagueTables:
    """Lazy accessors for the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
