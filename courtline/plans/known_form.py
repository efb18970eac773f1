"""Team form as it was known at tip-off.

Lines arrive late and are corrected afterwards, so form computed from today's
lines can hold values that nobody had when a game began.  Models trained on
such form look better than they are.  Here each game sees only deliveries that
were loaded before its tip-off.

What is known changes with every delivery, which window frames cannot express:
a frame holds rows, not their state at some moment.  So each team's deliveries
and tip-offs are read once in order of time, while the known lines are kept
sorted by game.  A team's history is bounded by the calendar.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.dedup import latest_per_key
from courtline.operators.history import previous_rows
from courtline.plans.cleaning import CURRENT_TEAM_BOX_CTE, current_team_box
from courtline.plans.moneyline import FORM_STATS, ORDER
from courtline.sources.tables import LeagueTables

WINDOW = 10
_STATS = [*FORM_STATS, "won"]
_FORM = [f"{s}_roll" for s in FORM_STATS] + ["win_rate_roll"]
_KNOWN = pa.schema([("game_id", pa.string()), ("team_id", pa.int64()), ("known_lines", pa.int32()),
                    ("later_lines", pa.int32()), *[(c, pa.float64()) for c in _FORM]])


def _mean(values: list[float | None]) -> float | None:
    present = [v for v in values if v is not None]
    return sum(present) / len(present) if present else None


def _read_in_order(deliveries: pa.Table, games: pa.Table) -> pa.Table:
    """Form of one team's games from the lines loaded before each tip-off."""
    arriving = deliveries.sort_by([("loaded_at", "ascending")]).to_pylist()
    current, played, at, out = {}, [], 0, []
    for game in games.sort_by([("tipoff", "ascending")]).to_pylist():
        while at < len(arriving) and arriving[at]["loaded_at"] < game["tipoff"]:
            line = arriving[at]
            place = line["game_date"], line["game_id"]
            before = current.get(line["game_id"])
            if before:
                del played[bisect_left(played, (before["game_date"], before["game_id"]))]
            insort(played, place)
            current[line["game_id"]] = line
            at += 1
        end = bisect_left(played, (game["game_date"], game["game_id"]))
        # One more than needed, as a first report of this very game can be dated earlier.
        earlier = [g for _, g in played[max(0, end - WINDOW - 1):end] if g != game["game_id"]][-WINDOW:]
        means = {f: _mean([current[g][s] for g in earlier]) for f, s in zip(_FORM, _STATS)}
        out.append({**{c: game[c] for c in ("game_id", "team_id", "later_lines")},
                    "known_lines": len(earlier), **means})
    return pa.Table.from_pylist(out, _KNOWN)


def team_form_as_known(team_box: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per team and Final game, the means over the team's ten latest earlier
    games as they were known at tip-off.

    ``known_lines`` counts these games.  ``later_lines`` counts those of the ten
    lines that form uses today which were loaded at or after tip-off; where it
    is 0, both forms agree unless a correction moved a game to another date.
    """
    finals = latest_per_key(schedule.filter(F.col("status") == "Final"), ["game_id"], ["game_date", "tipoff_utc"]) \
        .select("game_id", F.unix_micros("tipoff_utc").alias("tipoff"))
    lines = team_box.select("game_id", "team_id", "game_date", "wl", "loaded_at", "feed_seq", *FORM_STATS) \
        .join(finals, "game_id")
    loaded = F.unix_micros("loaded_at")
    deliveries = latest_per_key(lines, ["game_id", "team_id", "loaded_at"], ["feed_seq"]).select(
        "game_id", "team_id", "game_date", loaded.alias("loaded_at"),
        *[F.col(s).cast("double").alias(s) for s in FORM_STATS],
        F.when(F.col("wl") == "W", 1.0).otherwise(0.0).alias("won"))
    used = F.collect_list(loaded).over(previous_rows(["team_id"], ORDER, WINDOW))
    games = current_team_box(lines).select("game_id", "team_id", "game_date", "tipoff", used.alias("used")) \
        .withColumn("later_lines", F.size(F.filter("used", lambda at: at >= F.col("tipoff")))).drop("used")
    # Both sides come from the same lines, so one of them gets columns of its own.
    deliveries = deliveries.toDF(*deliveries.columns)
    return deliveries.groupBy("team_id").cogroup(games.groupBy("team_id")).applyInArrow(
        _read_in_order, "game_id string, team_id long, known_lines int, later_lines int, "
        + ", ".join(f"{c} double" for c in _FORM))


def team_form_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    """Every team's form at every tip-off, from the lines loaded by then."""
    t = LeagueTables(spark, root)
    return team_form_as_known(t.team_box, t.game_schedule)


# ------------------------------------------------------------ reference SQL
# Pairs each game with every delivery before its tip-off.

TEAM_FORM_AS_KNOWN_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + """,
tipoffs AS (
  SELECT game_id, arg_max(tipoff_utc, (game_date, tipoff_utc)) AS tipoff
  FROM game_schedule WHERE status = 'Final' GROUP BY game_id),
games AS (SELECT l.*, tipoff FROM current_team_box l JOIN tipoffs USING (game_id)),
known AS (
  SELECT g.game_id AS target, g.game_date AS target_date, b.*,
         row_number() OVER (PARTITION BY g.game_id, g.team_id, b.game_id
                            ORDER BY b.loaded_at DESC, b.feed_seq DESC) AS delivery
  FROM games g JOIN team_box b ON b.team_id = g.team_id AND b.loaded_at < g.tipoff AND b.game_id <> g.game_id
  WHERE b.game_id IN (SELECT game_id FROM tipoffs)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target, team_id ORDER BY game_date DESC, game_id DESC) AS place
  FROM known WHERE delivery = 1 AND (game_date, game_id) < (target_date, target)),
form AS (
  SELECT target AS game_id, team_id, count(*) AS known_lines,
         """ + ", ".join(f"avg({s}) AS {s}_roll" for s in FORM_STATS) + """,
         avg(CASE WHEN wl = 'W' THEN 1.0 ELSE 0.0 END) AS win_rate_roll
  FROM ranked WHERE place <= 10 GROUP BY ALL),
used AS (
  SELECT g.game_id, g.team_id, u.loaded_at >= g.tipoff AS later,
         row_number() OVER (PARTITION BY g.game_id, g.team_id ORDER BY u.game_date DESC, u.game_id DESC) AS place
  FROM games g JOIN games u ON u.team_id = g.team_id AND (u.game_date, u.game_id) < (g.game_date, g.game_id)),
later AS (
  SELECT game_id, team_id, count(*) FILTER (later) AS later_lines FROM used WHERE place <= 10 GROUP BY ALL)
SELECT g.game_id, g.team_id, coalesce(known_lines, 0) AS known_lines, coalesce(later_lines, 0) AS later_lines,
       """ + ", ".join(_FORM) + """
FROM games g LEFT JOIN form USING (game_id, team_id) LEFT JOIN later USING (game_id, team_id)
"""
