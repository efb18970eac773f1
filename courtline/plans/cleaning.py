"""Clean tables built from the raw feeds.

* ``current_team_box`` / ``current_player_box``: the latest delivery of each
  line, without repeated or superseded copies.
* ``final_games``: one schedule row per game that was played to the end.
* ``team_games``: one row per team and Final game with opponent, venue,
  result and the counting statistics that features use; written partitioned
  by season so that later jobs read one copy instead of re-cleaning.
* ``player_lines``: resolved player lines with advanced statistics and
  seconds played, the input of every player-level feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import clock_seconds, is_home_from_matchup
from courtline.operators.dedup import latest_per_key
from courtline.session import new_run_dir
from courtline.sources.schemas import (PLAYER_ADVANCED_STATS,
                                       PLAYER_TRADITIONAL_STATS)
from courtline.sources.tables import LeagueTables

TEAM_GAME_STATS = ["fg", "fga", "fg3", "fta", "ft", "orb_pct", "tov", "pts"]
# Key of a player line.  Lines are sorted by it before they are shuffled: with the
# player first, his lines stand together and his repeated names compress well.
PLAYER_LINE = ["personId", "gameId", "teamId"]


def current_team_box(team_box: DataFrame) -> DataFrame:
    """Latest delivery per (game_id, team_id): latest loaded_at, then the
    highest feed_seq."""
    return latest_per_key(team_box, ["game_id", "team_id"],
                          ["loaded_at", "feed_seq"])


def current_player_box(player_box: DataFrame) -> DataFrame:
    """Latest delivery per resolved (gameId, teamId, personId); unresolved
    players (personId 0) are distinct lines, exact repeats counted once."""
    resolved = latest_per_key(player_box.filter(F.col("personId") != 0), PLAYER_LINE, ["loadedAt"])
    unresolved = player_box.filter(F.col("personId") == 0).dropDuplicates()
    return resolved.unionByName(unresolved)


def final_games(schedule: DataFrame) -> DataFrame:
    """One row per game with a Final schedule row (its date, season, sides
    and score)."""
    finals = schedule.filter(F.col("status") == "Final")
    return latest_per_key(finals, ["game_id"], ["tipoff_utc"])


def team_games(team_box: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per team and Final game that has exactly two current lines.

    Lines are hash-partitioned by game once; the de-duplication, the
    two-line check and the opponent lookup all reuse that partitioning, so
    the whole table costs a single shuffle of the team feed.
    """
    lines = team_box.select("game_id", "team_id", "matchup", "loaded_at",
                            "feed_seq", *TEAM_GAME_STATS).repartition("game_id")
    lines = current_team_box(lines)
    games = final_games(schedule).select("game_id", "season", "game_date")
    lines = lines.join(games, "game_id")
    game = Window.partitionBy("game_id")
    n_lines = F.count(F.lit(1)).over(game)
    opp_pts = F.when(F.count("pts").over(game) == 2,
                     F.sum("pts").over(game) - F.col("pts"))
    out = lines.select(
        "*", n_lines.alias("_n"),
        (F.sum("team_id").over(game) - F.col("team_id")).alias("opp_id"),
        opp_pts.alias("_opp_pts")).filter(F.col("_n") == 2)
    return out.select(
        "game_id", "team_id", "opp_id", "season", "game_date",
        is_home_from_matchup(F.col("matchup")).alias("is_home"),
        F.when(F.col("pts") >= F.col("_opp_pts"), 1).otherwise(0).alias("win"),
        *TEAM_GAME_STATS)


def written_team_games(spark: SparkSession, root: str) -> DataFrame:
    """``team_games`` written partitioned by season and read back.

    Writing cuts the lineage of the de-duplication and pairing shuffles, and
    season partitions let later jobs prune to the seasons they need.
    """
    t = LeagueTables(spark, root)
    path = new_run_dir(spark, "team_games")
    team_games(t.team_box, t.game_schedule).write.mode("overwrite") \
        .partitionBy("season").parquet(path)
    df = spark.read.parquet(path)
    return df.select("game_id", "team_id", "opp_id", "season", "game_date",
                     "is_home", "win", "fg", "fga", "fg3", "fta", "ft",
                     "orb_pct", "tov", "pts")


def current_team_lines(team_box: DataFrame, schedule: DataFrame) -> DataFrame:
    """Current team lines of Final games (no pairing requirement)."""
    games = final_games(schedule).select("game_id")
    return current_team_box(team_box).join(games, "game_id", "left_semi")


def nan_to_null(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def player_lines(player_box: DataFrame, player_advanced: DataFrame) -> DataFrame:
    """Resolved, current player lines with advanced statistics and seconds.

    personId 0 lines are left out; NaN statistics become null; the advanced
    line is the latest delivery for the same (gameId, teamId, personId).
    """
    trad = current_player_box(player_box.filter(F.col("personId") != 0))
    adv = latest_per_key(
        player_advanced.filter(F.col("personId") != 0).select(
            "gameId", "teamId", "personId", "loadedAt", *PLAYER_ADVANCED_STATS),
        PLAYER_LINE, ["loadedAt"]).drop("loadedAt")
    lines = trad.join(adv, PLAYER_LINE, "left")
    return lines.select(
        "gameId", "teamId", "personId", "gameDate", "minutes", "comment",
        clock_seconds(F.col("minutes")).alias("seconds"),
        *[nan_to_null(c) for c in PLAYER_TRADITIONAL_STATS],
        *[nan_to_null(c) for c in PLAYER_ADVANCED_STATS])


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state the same results independently of the Spark plans.

CURRENT_TEAM_BOX_CTE = """
current_team_box AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id
                                 ORDER BY loaded_at DESC, feed_seq DESC) AS _rn
    FROM team_box) WHERE _rn = 1)"""

FINAL_GAMES_CTE = """
final_games AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY tipoff_utc DESC) AS _rn
    FROM game_schedule WHERE status = 'Final') WHERE _rn = 1)"""

TEAM_GAMES_CTE = CURRENT_TEAM_BOX_CTE + "," + FINAL_GAMES_CTE + """,
_tg_lines AS (
  SELECT l.*, f.season AS _season, f.game_date AS _date,
         count(*) OVER (PARTITION BY l.game_id) AS _n
  FROM current_team_box l JOIN final_games f USING (game_id)),
team_games AS (
  SELECT a.game_id, a.team_id, b.team_id AS opp_id, a._season AS season,
         a._date AS game_date,
         CASE WHEN a.matchup LIKE '%@%' THEN 0 ELSE 1 END AS is_home,
         CASE WHEN a.pts >= b.pts THEN 1 ELSE 0 END AS win,
         a.fg, a.fga, a.fg3, a.fta, a.ft, a.orb_pct, a.tov, a.pts
  FROM _tg_lines a JOIN _tg_lines b
    ON a.game_id = b.game_id AND a.team_id <> b.team_id
  WHERE a._n = 2)"""

TEAM_GAMES_SQL = "WITH " + TEAM_GAMES_CTE + "\nSELECT * FROM team_games"

CURRENT_TEAM_BOX_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + "\nSELECT * FROM current_team_box"

_PLAYER_TIE_ORDER = ", ".join(
    f"{c} DESC" for c in ["gameDate", "teamTricode", "firstName", "familyName", "nameI",
                          "playerSlug", "position", "jerseyNum", "comment", "minutes",
                          *PLAYER_TRADITIONAL_STATS])

CURRENT_PLAYER_BOX_SQL = """
WITH resolved AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gameId, teamId, personId
                                 ORDER BY loadedAt DESC, """ + _PLAYER_TIE_ORDER + """) AS _rn
    FROM player_box WHERE personId <> 0) WHERE _rn = 1),
unresolved AS (SELECT DISTINCT * FROM player_box WHERE personId = 0)
SELECT gameId, teamId, personId, gameDate, minutes, points, loadedAt FROM resolved
UNION ALL
SELECT gameId, teamId, personId, gameDate, minutes, points, loadedAt FROM unresolved
"""


# ---------------------------------------------------------------- jobs

def current_team_box_job(spark: SparkSession, root: str) -> DataFrame:
    return current_team_box(LeagueTables(spark, root).team_box)


def current_player_box_job(spark: SparkSession, root: str) -> DataFrame:
    return current_player_box(LeagueTables(spark, root).player_box).select(
        "gameId", "teamId", "personId", "gameDate", "minutes", "points", "loadedAt")
