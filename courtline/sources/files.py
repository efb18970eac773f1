"""File sources and sinks besides the declared Parquet tables.

Analysts keep intermediate results as CSV (with or without a header), one
file per season, or as stored tables that later runs reuse.  These readers
bind columns by name (header files) or declare them up front (headerless
files) and cast with ``try_cast``, so a bad value becomes a null or a
rejected row on the executors instead of failing a whole file read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str | Sequence[str],
             columns: Sequence[str] | None = None,
             types: Mapping[str, T.DataType | str] | None = None,
             index_column: bool = False) -> DataFrame:
    """A CSV file (or folder, or list of them) with a header row.

    Columns are bound by their header names; ``columns`` keeps a subset in
    the given order, ``types`` casts named columns (a value that does not
    parse becomes null) and ``index_column`` drops a leading unnamed index
    column written by a data-frame library.
    """
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if index_column:
        df = df.drop(df.columns[0])
    types = dict(types or {})
    keep = list(columns) if columns is not None else df.columns
    missing = [c for c in keep + list(types) if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select([F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                      for c in keep])


def typed_csv_scan(spark: SparkSession, path: str | Sequence[str],
                   schema: T.StructType, on_error: str = "drop") -> DataFrame:
    """A headerless CSV whose columns are named and typed by ``schema``.

    Fields are read as text by position and cast one by one.  A row with a
    field that is empty or does not parse is dropped (``on_error="drop"``)
    or fails the job naming the row (``on_error="fail"``); text columns are
    kept as read.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).option("header", False).csv(path)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    numeric = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    bad = F.lit(False)
    for c in numeric:
        bad = bad | F.col(f"_t.{c}").isNull()
    out = raw.select(F.struct(*typed).alias("_t"), F.to_json(F.struct(*raw.columns)).alias("_raw"))
    if on_error == "drop":
        out = out.filter(~bad)
    else:
        out = out.withColumn("_t", F.when(bad, F.raise_error(
            F.concat(F.lit("unparsable row: "), F.col("_raw")))).otherwise(F.col("_t")))
    return out.select("_t.*")


def season_scan(spark: SparkSession, root: str, seasons: Sequence[str],
                file_name: str = "{season}.csv") -> DataFrame:
    """Stack one header CSV per listed season into one table with a
    ``season`` column taken from each row's source file.

    One read covers all listed files, so Spark splits them into tasks
    together rather than reading and unioning them one by one.
    """
    paths = [f"{root.rstrip('/')}/{file_name.format(season=s)}" for s in seasons]
    df = spark.read.option("header", True).csv(paths).select("*", "_metadata.file_path")
    names = F.array(*[F.lit(file_name.format(season=s)) for s in seasons])
    seasons_col = F.array(*[F.lit(s) for s in seasons])
    base = F.element_at(F.split(F.col("file_path"), "/"), -1)
    season = F.get(seasons_col, F.array_position(names, base).cast("int") - 1)
    return df.withColumn("season", season).drop("file_path")


def table_sink(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True,
               partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what is there: Parquet, CSV (with
    or without a header) or text (one string column, one line per row)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", header).csv(path)
    elif fmt == "text":
        writer.text(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def materialize(spark: SparkSession, path: str,
                build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table stored at ``path``; when there is none, build it,
    store it and read it back.

    The stored copy cuts the lineage of ``build``, so later steps (and a
    retried task after a lost executor) start from the written files.  A
    write never replaces existing files: a folder left half written by a
    failed run must be cleared by its owner.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        build().write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
