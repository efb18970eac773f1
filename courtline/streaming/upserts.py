"""An upsert log on plain Parquet for ``foreachBatch`` sinks.

Each micro-batch writes the rows it changes to ``<folder>/batch_id=<n>``
with mode overwrite, so a batch that Spark replays after a failure replaces
its own earlier attempt instead of adding to it.  Readers keep, per key,
only the rows that come last in an order, by default those of the newest batch
that touched the key.

A log that many batches write is kept in epochs of ``EPOCH_BATCHES`` batches.
Each epoch starts with the rows that were current before it, so that readers
need the newest epoch only, and its number of files stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.sources.tables import is_absent


EPOCH_BATCHES = 20


def epoch_folder(spark: SparkSession, folder: str, batch_id: int, keys: Sequence[str],
                 order: Sequence[Column] = ()) -> str:
    """Where this batch belongs; the first batch of an epoch brings the current
    rows of the one before along."""
    epoch, nth = divmod(batch_id, EPOCH_BATCHES)
    path = f"{folder}/epoch={epoch}"
    if epoch and nth == 0:
        current = current_rows(spark, f"{folder}/epoch={epoch - 1}", keys, order)
        if current is not None:
            write_batch(current, path, batch_id - 1)
    return path


def newest_epoch(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest epoch; None before the first batch."""
    try:
        epoch = spark.read.parquet(folder).agg(F.max("epoch")).first()[0]
    except AnalysisException as error:
        if not is_absent(error):
            raise
        return None
    return None if epoch is None else f"{folder}/epoch={epoch}"


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def current_rows(spark: SparkSession, folder: str, keys: Sequence[str],
                 order: Sequence[Column] = ()) -> DataFrame | None:
    """Rows per key with the greatest ``order``, then of the newest batch;
    None before the first batch."""
    try:
        log = spark.read.parquet(folder)
    except AnalysisException as error:
        if not is_absent(error):
            raise
        return None
    place = F.struct(*order, F.col("batch_id"))
    return log.withColumn("_place", place) \
        .withColumn("_last", F.max("_place").over(Window.partitionBy(*keys))) \
        .filter(F.col("_place") == F.col("_last")).drop("_place", "_last", "batch_id")
