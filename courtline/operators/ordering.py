"""Global ordinals and ordered splits without a single-task window.

``row_number()`` over an unpartitioned window runs in one task.  Both
operators here instead count rows per value of the leading ordering column
(a date: its number of distinct values is bounded by the calendar, not by
the data volume) and take running totals of that small histogram.  Inside a
date, rows are counted again per value of the second ordering column (a
game), with running totals partitioned by date, so rows are numbered only
inside one game: a date holding a large share of all rows never lands whole
in one task.  The ordered split goes further and numbers only the rows of
the one game that straddles the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(before: Sequence[str], order: str) -> Column:
    """Sum of ``_n`` over earlier rows of the histogram (0 for the first)."""
    w = (Window.partitionBy(*before) if before else Window).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(w), F.lit(0))


def with_ordinal(df: DataFrame, order: Sequence[str],
                 name: str = "ordinal", start: int = 1,
                 total: str | None = None) -> DataFrame:
    """Add a dense global ordinal (``start``, ``start`` + 1, ...) in ``order``.

    With ``total`` set, the row count of the whole input is added under that
    name as well (taken from the same small histogram).
    """
    first, rest = order[0], list(order[1:])
    hist = df.groupBy(first).agg(F.count(F.lit(1)).alias("_n"))
    extra = [F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []
    offsets = hist.select(first, _running([], first).alias("_offset"), *extra)
    # One row per date: small at any data size, so the rows need not move for it.
    out = df.join(F.broadcast(offsets), first)
    if rest:
        second, tail = rest[0], rest[1:]
        inner = df.groupBy(first, second).agg(F.count(F.lit(1)).alias("_n"))
        inner = inner.select(first, second, _running([first], second).alias("_inner"))
        out = out.join(inner, [first, second]) \
            .withColumn("_offset", F.col("_offset") + F.col("_inner")).drop("_inner")
        within = Window.partitionBy(first, second).orderBy(*(tail or [second]))
    else:
        within = Window.partitionBy(first).orderBy(first)
    out = out.withColumn(name, F.col("_offset") + F.row_number().over(within) + (start - 1))
    return out.drop("_offset")


def with_head_flag(df: DataFrame, order: Sequence[str], fraction: float,
                   name: str = "in_head", groups: Sequence[str] = (),
                   rounding: str = "floor") -> DataFrame:
    """Flag the first ``floor(fraction * n)`` rows in ``order`` (per group).

    With ``rounding="round"`` the head holds ``round(fraction * n)`` rows.
    """
    groups = list(groups)
    first, rest = order[0], list(order[1:])
    hist = df.groupBy(*groups, first).agg(F.count(F.lit(1)).alias("_n"))
    limit = F.sum("_n").over(Window.partitionBy(*groups)) * F.lit(fraction)
    limit = F.floor(limit) if rounding == "floor" else F.round(limit)
    # _left: how many head rows are still to be taken when this date starts.
    hist = hist.select(*groups, first, "_n",
                       (limit.cast("long") - _running(groups, first)).alias("_left"))
    joined = df.join(hist, [*groups, first])
    whole = joined.filter((F.col("_n") <= F.col("_left")) | (F.col("_left") <= 0)) \
        .withColumn(name, F.col("_left") > 0)
    cut = joined.filter((F.col("_left") > 0) & (F.col("_n") > F.col("_left"))) \
        .drop("_n")
    if not rest:
        within = Window.partitionBy(*groups, first).orderBy(first)
        cut = cut.withColumn(name, F.row_number().over(within) <= F.col("_left"))
        return whole.drop("_n", "_left").unionByName(cut.drop("_left"))
    second, tail = rest[0], rest[1:]
    keys = [*groups, first, second]
    inner = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    inner = inner.select(*keys, "_n", _running([*groups, first], second).alias("_taken"))
    cut = cut.join(inner, keys).withColumn("_left", F.col("_left") - F.col("_taken"))
    cut_whole = cut.filter((F.col("_n") <= F.col("_left")) | (F.col("_left") <= 0)) \
        .withColumn(name, F.col("_left") > 0)
    cut_game = cut.filter((F.col("_left") > 0) & (F.col("_n") > F.col("_left")))
    within = Window.partitionBy(*keys).orderBy(*(tail or [second]))
    cut_game = cut_game.withColumn(name, F.row_number().over(within) <= F.col("_left"))
    return whole.drop("_n", "_left").unionByName(
        cut_whole.drop("_n", "_left", "_taken")).unionByName(
        cut_game.drop("_n", "_left", "_taken"))


def scalar_row(df: DataFrame):
    """The single row of a global aggregate, brought to the driver.

    Only for bounded summaries (bounds, means, counts) that later steps use
    as literals; never for data-sized results.
    """
    return df.first()
