"""Fold a game's two team rows into one home/away row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_sides(rows: DataFrame, game: str, home_flag: str, team: str,
               cols: Sequence[str], home_prefix: str = "home_",
               away_prefix: str = "away_",
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per game that has exactly two rows.

    The home side is the row with ``home_flag`` = 1; when both or neither
    rows carry the flag, the lower ``team`` id is home.  Output: ``game``,
    ``keep`` columns (taken from the home row), then prefixed ``cols`` of the
    home and the away row.  One shuffle by game, with partial aggregation.
    """
    payload = F.struct(*[F.col(c) for c in dict.fromkeys([team, *keep, *cols])])
    rank = F.struct(F.col(home_flag), -F.col(team))
    paired = rows.groupBy(game).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(payload, rank).alias("_home"),
        F.min_by(payload, rank).alias("_away"),
    ).filter(F.col("_rows") == 2)
    out = [F.col(game)] + [F.col(f"_home.{c}").alias(c) for c in keep]
    out += [F.col(f"_home.{c}").alias(home_prefix + c) for c in cols]
    out += [F.col(f"_away.{c}").alias(away_prefix + c) for c in cols]
    return paired.select(*out)
