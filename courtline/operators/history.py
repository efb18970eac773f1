"""Point-in-time history operators: trailing windows and as-of lookups.

All frames count rows, not days, and exclude the current row, so a feature
never sees the game it describes.  A null value keeps its slot in the frame
but does not count towards the minimum number of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def history_window(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*order)


def previous_rows(partition: Sequence[str], order: Sequence[str],
                  n: int) -> WindowSpec:
    """The up to ``n`` rows strictly before the current one."""
    return history_window(partition, order).rowsBetween(-n, -1)


def trailing_mean(col: str | Column, window: WindowSpec,
                  min_count: int = 1) -> Column:
    """Mean over the window, skipping nulls, when at least ``min_count`` values
    are present; otherwise null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c).over(window) >= min_count, F.avg(c).over(window))


def as_of_latest(history: DataFrame, probes: DataFrame, key: str, time: str,
                 state: Sequence[str], probe_cols: Sequence[str],
                 tiebreak: Sequence[str] = ()) -> DataFrame:
    """For each probe row, the ``state`` columns of the latest history row of
    the same ``key`` whose ``time`` is strictly earlier than the probe's.

    This is an as-of join without a range join: both sides are unioned,
    ordered by time with probes before history rows of the same time, and the
    latest history state is carried forward with ``last(..., ignorenulls)``.
    The state travels as one struct so a null statistic is never filled from
    an older row.  Probes with no earlier history get a null state.
    History rows of equal time are ordered by ``tiebreak`` (the last wins).
    Returns ``probe_cols`` plus ``state`` plus ``_has_history``.
    """
    st = F.struct(*[F.col(c) for c in state])
    tb = F.struct(*[F.col(c) for c in tiebreak]) if tiebreak else F.lit(0)
    h = history.select(F.col(key), F.col(time), F.lit(1).alias("_side"),
                       tb.alias("_tb"), st.alias("_state"),
                       *[F.lit(None).cast(probes.schema[c].dataType).alias(c)
                         for c in probe_cols if c not in (key, time)])
    tb_null = F.lit(None).cast(history.select(tb.alias("t")).schema["t"].dataType)
    p = probes.select(F.col(key), F.col(time), F.lit(0).alias("_side"),
                      tb_null.alias("_tb"),
                      F.lit(None).cast(st_type(history, state)).alias("_state"),
                      *[F.col(c) for c in probe_cols if c not in (key, time)])
    both = h.unionByName(p)
    w = Window.partitionBy(key).orderBy(time, "_side", "_tb") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_carried", F.last("_state", ignorenulls=True).over(w))
    out = carried.filter(F.col("_side") == 0)
    return out.select(*[F.col(c) for c in probe_cols],
                      *[F.col(f"_carried.{c}").alias(c) for c in state],
                      F.col("_carried").isNotNull().alias("_has_history"))


def st_type(df: DataFrame, cols: Sequence[str]):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, df.schema[c].dataType, True)
                         for c in cols])


def spread_sides(rows: DataFrame, game: str, side: str, cols: Sequence[str],
                 sides: Sequence[str] = ("home", "away"),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Turn per-side rows (one per game and side) into one row per game with
    ``<side>_<col>`` columns, by conditional aggregation (one shuffle)."""
    aggs = [F.first(F.col(c)).alias(c) for c in keep]
    for s in sides:
        packed = F.struct(*[F.col(c) for c in cols])
        aggs.append(F.max(F.when(F.col(side) == s, packed)).alias(f"_{s}"))
    out = rows.groupBy(game).agg(*aggs)
    return out.select(game, *keep, *[F.col(f"_{s}.{c}").alias(f"{s}_{c}")
                                     for s in sides for c in cols])
