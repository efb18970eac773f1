"""Read a table of a SQLite database file as a partitioned DataFrame.

Spark has no SQLite driver of its own, so this is a Python data source:
the driver only asks the file for the table's columns and its rowid range,
and each task opens the file itself and reads one slice of rowids.  The
file must sit on storage every executor can read (a shared mount or a copy
shipped with the job); rows never pass through the driver.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

FORMAT = "courtline_sqlite"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _spark_type(declared: str):
    """SQLite type affinity of a declared column type, as a Spark type."""
    d = (declared or "").upper()
    if "INT" in d:
        return LongType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return DoubleType()
    return StringType()


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("partitions", "8"))
        self.schema = schema

    def partitions(self) -> list[RowidRange]:
        con = _connect(self.path)
        try:
            lo, hi = con.execute(
                f"SELECT min(rowid), max(rowid) FROM {_quoted(self.table)}").fetchone()
        finally:
            con.close()
        if lo is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(hi - lo + 1) // self.parts))
        return [RowidRange(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        cols = ", ".join(_quoted(f.name) for f in self.schema.fields)
        casts = [float if isinstance(f.dataType, DoubleType)
                 else int if isinstance(f.dataType, LongType) else str
                 for f in self.schema.fields]
        con = _connect(self.path)
        try:
            cur = con.execute(
                f"SELECT {cols} FROM {_quoted(self.table)} WHERE rowid BETWEEN ? AND ?",
                (partition.lo, partition.hi))
            while batch := cur.fetchmany(10_000):
                for row in batch:
                    yield tuple(None if v is None else _typed(cast, v)
                                for cast, v in zip(casts, row))
        finally:
            con.close()


def _typed(cast, v):
    """A stored value in its column's type; values of another storage class
    that do not convert (SQLite allows them) become null."""
    try:
        return cast(v)
    except (TypeError, ValueError):
        return None


class SqliteSource(DataSource):
    """Options: ``path`` (the database file), ``table``, ``partitions``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        con = _connect(self.options["path"])
        try:
            info = con.execute(
                f"PRAGMA table_info({_quoted(self.options['table'])})").fetchall()
        finally:
            con.close()
        if not info:
            raise ValueError(f"no table {self.options['table']} in {self.options['path']}")
        return StructType([StructField(c[1], _spark_type(c[2])) for c in info])

    def reader(self, schema: StructType) -> SqliteReader:
        return SqliteReader(dict(self.options), schema)


def database_scan(spark: SparkSession, path: str, table: str,
                  partitions: int = 8) -> DataFrame:
    """The whole of ``table`` in the SQLite file ``path``, read by
    ``partitions`` tasks over equal rowid ranges."""
    spark.dataSource.register(SqliteSource)
    return (spark.read.format(FORMAT).option("path", path).option("table", table)
            .option("partitions", str(partitions)).load())
