"""Box-score ingest: landed payloads to typed lines, gap finding and an
idempotent incremental load of the box targets.

Choosing the payload of a game is a grouped ``max_by`` (partially
aggregated before the shuffle, so a game fetched many times never lands
whole in one task).  Gaps are anti joins of the Final schedule against the
distinct game ids of each target; the target side is reduced to distinct
ids before it is shuffled.

A box target is a read-only base table plus an append area owned by the
loader.  Each load writes its rows to a fresh folder under ``parts/`` and
only then records the folder under ``commits/``; readers see the base and
committed parts only.  A load that stops half way leaves an uncommitted
folder that no reader sees, and the rerun recomputes the same missing games
and writes them again, so the final targets equal those of one clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from courtline.session import new_run_dir
from courtline.sources.payloads import (PAYLOAD_COUNT_STATS, parse_payloads,
                                        payload_date, whole_number)
from courtline.sources.schemas import (PLAYER_ADVANCED, PLAYER_BOX, TEAM_BOX,
                                       TABLE_SCHEMAS)
from courtline.sources.tables import LeagueTables, is_absent, read_target, table_path

# Target tables, the column holding their game id and the payload endpoint
# whose lines fill them.
TARGET_KEYS = {"player_box": "gameId", "team_box": "game_id",
               "player_advanced": "gameId"}
TARGET_ENDPOINT = {"player_box": "traditional", "team_box": "traditional",
                   "player_advanced": "advanced"}

LINE_COLUMNS = ["game_id", "endpoint", "team_id", "is_home", "position_in_team",
                "person_id", "first_name", "family_name", "comment", "minutes",
                "points", "field_goals_attempted", "game_date"]


# ------------------------------------------------------------ payloads

def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Unusable payloads with the reason they were set aside."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "payload_id", "game_id", "endpoint", "fetched_at", "http_status", "reason")


def choose_payloads(parsed: DataFrame) -> DataFrame:
    """Per (game_id, endpoint) the usable payload fetched last; on equal
    fetch times the lowest payload_id wins."""
    usable = parsed.filter(F.col("reason").isNull())
    pick = F.max_by(F.struct("payload_id", "fetched_at", "doc"),
                    F.struct(F.col("fetched_at"), -F.col("payload_id")))
    chosen = usable.groupBy("game_id", "endpoint").agg(pick.alias("_p"))
    return chosen.select("game_id", "endpoint", "_p.payload_id", "_p.fetched_at", "_p.doc")


def _sides(chosen: DataFrame) -> DataFrame:
    """One row per chosen payload and team, home first."""
    teams = F.array(F.struct(F.lit(1).alias("is_home"), F.col("doc.homeTeam").alias("t"),
                             F.col("doc.awayTeam.teamTricode").alias("opp")),
                    F.struct(F.lit(0).alias("is_home"), F.col("doc.awayTeam").alias("t"),
                             F.col("doc.homeTeam.teamTricode").alias("opp")))
    return chosen.select("game_id", "endpoint", "payload_id", "fetched_at",
                         payload_date(F.col("doc")).alias("game_date"),
                         F.explode(teams).alias("side"))


def payload_player_lines(chosen: DataFrame) -> DataFrame:
    """One row per player entry of each chosen payload, both teams, with the
    entry's 1-based position in its team's list and its full statistics
    struct (``stats``) for loaders."""
    sides = _sides(chosen)
    players = sides.select(
        "*", F.posexplode(F.col("side.t.players")).alias("_pos", "p"))
    return players.select(
        "game_id", "endpoint",
        whole_number(F.col("side.t.teamId")).alias("team_id"),
        F.col("side.is_home").alias("is_home"),
        (F.col("_pos") + 1).cast("int").alias("position_in_team"),
        whole_number(F.col("p.personId")).alias("person_id"),
        F.col("p.firstName").alias("first_name"),
        F.col("p.familyName").alias("family_name"),
        F.col("p.comment").alias("comment"),
        F.col("p.statistics.minutes").alias("minutes"),
        F.col("p.statistics.points").alias("points"),
        F.col("p.statistics.fieldGoalsAttempted").alias("field_goals_attempted"),
        "game_date",
        F.col("side.t.teamTricode").alias("team_tricode"),
        F.col("p.position").alias("position"),
        F.col("p.statistics").alias("stats"),
        "payload_id", "fetched_at")


def box_payload_ingest(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(player lines of the chosen payloads, rejected payloads)."""
    parsed = parse_payloads(payloads)
    lines = payload_player_lines(choose_payloads(parsed)).select(*LINE_COLUMNS)
    return lines, payload_rejects(parsed)


def payload_team_lines(chosen: DataFrame) -> DataFrame:
    """Two team rows per chosen traditional payload."""
    trad = chosen.filter(F.col("endpoint") == "traditional")
    s = _sides(trad)
    return s.select(
        "game_id", whole_number(F.col("side.t.teamId")).alias("team_id"),
        F.col("side.t.teamTricode").alias("team_tricode"),
        F.col("side.is_home").alias("is_home"),
        F.col("side.t.statistics.points").cast("int").alias("points"),
        F.col("side.t.statistics.fieldGoalsAttempted").cast("int").alias("field_goals_attempted"),
        F.col("side.t.statistics.minutes").alias("minutes"),
        "game_date", F.col("side.opp").alias("opp_tricode"), "payload_id")


def write_rejects(spark: SparkSession, rejects: DataFrame) -> str:
    """Write rejected payloads to a fresh folder; returns its path."""
    path = new_run_dir(spark, "payload_rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------ gaps

def final_game_keys(schedule: DataFrame) -> DataFrame:
    """game_id, game_date, season of every Final game, one row per game."""
    finals = schedule.filter(F.col("status") == "Final")
    return finals.groupBy("game_id").agg(F.min("game_date").alias("game_date"),
                                         F.min("season").alias("season"))


def loaded_game_ids(target: DataFrame, key: str) -> DataFrame:
    """Distinct game ids a target holds (any row marks a game loaded)."""
    return target.select(F.col(key).alias("game_id")).distinct()


def missing_games(schedule: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Per target, the Final games it holds no row for."""
    finals = final_game_keys(schedule)
    out = None
    for name, df in targets.items():
        gap = finals.join(loaded_game_ids(df, TARGET_KEYS[name]), "game_id", "left_anti") \
            .select(F.lit(name).alias("target"), "game_id", "game_date", "season")
        out = gap if out is None else out.unionByName(gap)
    return out


def backfill_plan(schedule: DataFrame, player_box: DataFrame,
                  team_box: DataFrame) -> DataFrame:
    """Final games missing from the player or the team target, once each."""
    finals = final_game_keys(schedule)
    has_p = loaded_game_ids(player_box, "gameId").withColumn("_p", F.lit(True))
    has_t = loaded_game_ids(team_box, "game_id").withColumn("_t", F.lit(True))
    joined = finals.join(has_p, "game_id", "left").join(has_t, "game_id", "left")
    return joined.select(
        "game_id", "game_date", "season",
        F.col("_p").isNull().alias("missing_player"),
        F.col("_t").isNull().alias("missing_team"),
    ).filter(F.col("missing_player") | F.col("missing_team"))


def pending_payloads(chosen: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Per target, the chosen payloads of games the target lacks."""
    out = None
    for name, df in targets.items():
        mine = chosen.filter(F.col("endpoint") == TARGET_ENDPOINT[name])
        gap = mine.join(loaded_game_ids(df, TARGET_KEYS[name]), "game_id", "left_anti") \
            .select(F.lit(name).alias("target"), "game_id", "payload_id", "fetched_at")
        out = gap if out is None else out.unionByName(gap)
    return out


# ------------------------------------------------------------ targets

def _null(name: str, table: str):
    return F.lit(None).cast(TABLE_SCHEMAS[table][name].dataType).alias(name)


def player_box_rows(lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Traditional payload lines in player_box columns; what the payload
    lacks (percentages, total rebounds, slug, jersey) stays null."""
    have = {
        "gameId": F.col("game_id"), "teamId": F.col("team_id"),
        "personId": F.col("person_id"), "gameDate": F.col("game_date"),
        "teamTricode": F.col("team_tricode"), "firstName": F.col("first_name"),
        "familyName": F.col("family_name"), "position": F.col("position"),
        "comment": F.col("comment"), "minutes": F.col("minutes"),
        "plusMinusPoints": F.col("stats.plusMinusPoints"),
        "loadedAt": F.lit(loaded_at).cast("timestamp"),
    }
    have.update({c: F.col(f"stats.{c}") for c in PAYLOAD_COUNT_STATS})
    return lines.select([have[f.name].cast(f.dataType).alias(f.name) if f.name in have
                         else _null(f.name, "player_box") for f in PLAYER_BOX.fields])


def player_advanced_rows(lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Advanced payload lines in player_advanced columns."""
    have = {
        "gameId": F.col("game_id"), "teamId": F.col("team_id"),
        "personId": F.col("person_id"), "gameDate": F.col("game_date"),
        "minutes": F.col("minutes"),
        "possessions": F.col("stats.possessions"),
        "trueShootingPercentage": F.col("stats.trueShootingPercentage"),
        "loadedAt": F.lit(loaded_at).cast("timestamp"),
    }
    return lines.select([have[f.name].cast(f.dataType).alias(f.name) if f.name in have
                         else _null(f.name, "player_advanced")
                         for f in PLAYER_ADVANCED.fields])


def team_box_rows(team_lines: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Payload team rows in team_box columns: the matchup and the result
    follow from both sides of the payload, home delivered first."""
    matchup = F.when(F.col("is_home") == 1,
                     F.concat_ws(" vs. ", "team_tricode", "opp_tricode")) \
        .otherwise(F.concat_ws(" @ ", "team_tricode", "opp_tricode"))
    both = team_lines.withColumn(
        "_opp_pts", F.sum("points").over(Window.partitionBy("game_id")) - F.col("points"))
    wl = F.when(F.col("points") > F.col("_opp_pts"), "W") \
        .when(F.col("points") < F.col("_opp_pts"), "L")
    have = {
        "game_id": F.col("game_id"), "team_id": F.col("team_id"),
        "team_tricode": F.col("team_tricode"), "game_date": F.col("game_date"),
        "matchup": matchup, "wl": wl, "minutes": F.col("minutes"),
        "fga": F.col("field_goals_attempted"), "pts": F.col("points"),
        "feed_seq": F.when(F.col("is_home") == 1, 1).otherwise(2),
        "loaded_at": F.lit(loaded_at).cast("timestamp"),
    }
    return both.select([have[f.name].cast(f.dataType).alias(f.name) if f.name in have
                        else _null(f.name, "team_box") for f in TEAM_BOX.fields])


@dataclass(frozen=True)
class BoxTarget:
    """A box table: an optional read-only ``base`` table path plus the
    loader's own ``area`` folder of committed appended parts."""

    name: str
    base: str | None
    area: str

    def committed(self, spark: SparkSession) -> list[str]:
        try:
            runs = spark.read.option("recursiveFileLookup", "true") \
                .json(f"{self.area}/commits").select("run").collect()
        except AnalysisException as error:
            if not is_absent(error):
                raise
            return []
        return sorted(r.run for r in runs)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = TABLE_SCHEMAS[self.name]
        frames = []
        if self.base:
            try:
                frames.append(spark.read.parquet(self.base).select(
                    [F.col(f.name).cast(f.dataType) for f in schema.fields]))
            except AnalysisException as error:
                if not is_absent(error):
                    raise
        runs = self.committed(spark)
        if runs:
            frames.append(spark.read.schema(schema).parquet(
                *[f"{self.area}/parts/{r}" for r in runs]))
        if not frames:
            return spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, spark: SparkSession, rows: DataFrame) -> int:
        """Add ``rows`` and return the number of their games.  Readers see
        only committed runs, and a run without rows is not committed."""
        run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        part = f"{self.area}/parts/{run}"
        rows.write.mode("errorifexists").parquet(part)
        games = loaded_game_ids(spark.read.schema(rows.schema).parquet(part), TARGET_KEYS[self.name]).count()
        if games:
            spark.createDataFrame([(run, games)], "run string, games long") \
                .coalesce(1).write.mode("errorifexists").json(f"{self.area}/commits/{run}")
        return games


def league_targets(root: str | None, area: str) -> dict[str, BoxTarget]:
    """The three box targets over base tables in ``root`` (or none) with
    their append areas below ``area``."""
    return {name: BoxTarget(name, table_path(root, name) if root else None,
                            f"{area}/{name}")
            for name in TARGET_KEYS}


def incremental_box_load(spark: SparkSession, payloads: DataFrame,
                         targets: dict[str, BoxTarget],
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append the lines of pending games to each target.

    Only games a target lacks are added, so a rerun adds nothing; rejected
    payloads are written aside.  Returns per target the distinct games
    before, added and after.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parsed = parse_payloads(payloads)
    write_rejects(spark, payload_rejects(parsed))
    # The choice is read three times; writing it once cuts the parse and
    # the shuffle out of every later plan.
    snapshot = new_run_dir(spark, "chosen_payloads")
    choose_payloads(parsed).write.mode("errorifexists").parquet(snapshot)
    chosen = spark.read.parquet(snapshot)
    counts = []
    for name, target in targets.items():
        # The ids are counted and joined; one written copy saves a second scan.
        path = new_run_dir(spark, "loaded_games")
        loaded_game_ids(target.read(spark), TARGET_KEYS[name]).write.mode("errorifexists").parquet(path)
        held = spark.read.parquet(path)
        mine = chosen.filter(F.col("endpoint") == TARGET_ENDPOINT[name]) \
            .join(held, "game_id", "left_anti")
        if name == "team_box":
            rows = team_box_rows(payload_team_lines(mine), loaded_at)
        elif name == "player_box":
            rows = player_box_rows(payload_player_lines(mine), loaded_at)
        else:
            rows = player_advanced_rows(payload_player_lines(mine), loaded_at)
        before, added = held.count(), target.append(spark, rows)
        counts.append((name, before, added, before + added))
    return spark.createDataFrame(
        counts, "target string, games_before long, games_added long, games_after long")


# ------------------------------------------------------------ validation

# Rules a player line must satisfy, in the order they are checked.
PLAYER_RULES = ["nan", "negative", "made_gt_attempted", "threes_gt_made",
                "rebounds", "points", "unexplained_absence"]


def _any(conds: list[Column]) -> Column:
    """True when any condition holds; a null comparison counts as false."""
    return F.greatest(*[F.coalesce(x, F.lit(False)) for x in conds], F.lit(False))


def player_line_rule(stats: list[str]) -> Column:
    """Name of the first rule a player_box line breaks, null when none."""
    c = F.col
    any_of = _any
    nan = any_of([F.isnan(c(s)) for s in stats])
    negative = any_of([c(s) < 0 for s in stats if s != "plusMinusPoints"])
    made = any_of([c("fieldGoalsMade") > c("fieldGoalsAttempted"),
                   c("threePointersMade") > c("threePointersAttempted"),
                   c("freeThrowsMade") > c("freeThrowsAttempted")])
    threes = any_of([c("threePointersMade") > c("fieldGoalsMade")])
    rebounds = any_of([c("reboundsTotal") != c("reboundsOffensive") + c("reboundsDefensive")])
    points = any_of([c("points") != F.lit(2) * c("fieldGoalsMade")
                     + c("threePointersMade") + c("freeThrowsMade")])
    all_null = ~any_of([c(s).isNotNull() for s in stats])
    absent = all_null & (c("comment").isNull() | (c("comment") == ""))
    rule = F.lit(None).cast("string")
    for name, cond in reversed(list(zip(PLAYER_RULES, [nan, negative, made, threes,
                                                       rebounds, points, absent]))):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return rule


def validated_player_lines(player_box: DataFrame) -> DataFrame:
    """Every player_box row with ``valid`` and the first ``rule`` broken."""
    from courtline.sources.schemas import PLAYER_TRADITIONAL_STATS
    rule = player_line_rule(PLAYER_TRADITIONAL_STATS)
    return player_box.withColumn("rule", rule) \
        .withColumn("valid", F.col("rule").isNull())


def write_validated(spark: SparkSession, checked: DataFrame) -> str:
    """Write checked lines once, partitioned by ``valid``: ``valid=true`` is
    the clean table, ``valid=false`` the quarantine with the rule broken."""
    path = new_run_dir(spark, "validated_player_lines")
    checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return path


# ------------------------------------------------------------ jobs

def box_payload_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    lines, rejects = box_payload_ingest(LeagueTables(spark, root).box_payloads)
    write_rejects(spark, rejects)
    return lines


def box_payload_team_lines_job(spark: SparkSession, root: str) -> DataFrame:
    chosen = choose_payloads(parse_payloads(LeagueTables(spark, root).box_payloads))
    return payload_team_lines(chosen).select(
        "game_id", "team_id", "team_tricode", "is_home", "points",
        "field_goals_attempted", "minutes", "game_date")


def _base_targets(t: LeagueTables) -> dict[str, DataFrame]:
    return {name: read_target(t.spark, t.root, name)
            for name in ("player_box", "team_box", "player_advanced")}


def missing_games_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return missing_games(t.game_schedule, _base_targets(t))


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return backfill_plan(t.game_schedule, read_target(spark, root, "player_box"),
                         read_target(spark, root, "team_box"))


def pending_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    chosen = choose_payloads(parse_payloads(t.box_payloads))
    return pending_payloads(chosen, _base_targets(t))


def incremental_box_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed payloads into targets whose base is the given tables
    and whose append area is a fresh folder of this run."""
    targets = league_targets(root, new_run_dir(spark, "box_targets"))
    return incremental_box_load(spark, LeagueTables(spark, root).box_payloads, targets)


def validated_player_lines_job(spark: SparkSession, root: str) -> DataFrame:
    checked = validated_player_lines(LeagueTables(spark, root).player_box)
    path = write_validated(spark, checked)
    out = spark.read.parquet(path)
    return out.select("gameId", "teamId", "personId", "loadedAt",
                      F.col("valid").cast("boolean").alias("valid"), "rule")


def player_minutes_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    from courtline.functions import clock_seconds
    pb = LeagueTables(spark, root).player_box
    return pb.select("gameId", "teamId", "personId", "loadedAt", "minutes",
                     clock_seconds(F.col("minutes")).alias("seconds"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state the same results.

CHOSEN_PAYLOADS_CTE = """
usable AS (
  SELECT * FROM box_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_extract_string(body, '$.gameId') IS NOT NULL
    AND json_type(body, '$.homeTeam') = 'OBJECT'
    AND json_type(body, '$.awayTeam') = 'OBJECT'),
chosen AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, endpoint
                                 ORDER BY fetched_at DESC, payload_id) AS _rn
    FROM usable) WHERE _rn = 1),
sides AS (
  SELECT game_id, endpoint, payload_id, fetched_at, 1 AS is_home,
         json_extract(body, '$.homeTeam') AS t,
         CAST(json_extract_string(body, '$.gameDate') AS DATE) AS game_date
  FROM chosen
  UNION ALL
  SELECT game_id, endpoint, payload_id, fetched_at, 0, json_extract(body, '$.awayTeam'),
         CAST(json_extract_string(body, '$.gameDate') AS DATE)
  FROM chosen)"""

BOX_PAYLOAD_INGEST_SQL = "WITH " + CHOSEN_PAYLOADS_CTE + """,
entries AS (
  SELECT s.*, i, json_extract(t, '$.players[' || i || ']') AS p
  FROM sides s, range(CAST(coalesce(json_array_length(t, '$.players'), 0) AS BIGINT)) r(i))
SELECT game_id, endpoint, CAST(json_extract(t, '$.teamId') AS BIGINT) AS team_id,
       is_home, CAST(i + 1 AS INTEGER) AS position_in_team,
       CAST(json_extract(p, '$.personId') AS BIGINT) AS person_id,
       json_extract_string(p, '$.firstName') AS first_name,
       json_extract_string(p, '$.familyName') AS family_name,
       json_extract_string(p, '$.comment') AS comment,
       json_extract_string(p, '$.statistics.minutes') AS minutes,
       CAST(json_extract(p, '$.statistics.points') AS DOUBLE) AS points,
       CAST(json_extract(p, '$.statistics.fieldGoalsAttempted') AS DOUBLE)
         AS field_goals_attempted,
       game_date
FROM entries"""

BOX_PAYLOAD_TEAM_LINES_SQL = "WITH " + CHOSEN_PAYLOADS_CTE + """
SELECT game_id, CAST(json_extract(t, '$.teamId') AS BIGINT) AS team_id,
       json_extract_string(t, '$.teamTricode') AS team_tricode, is_home,
       CAST(json_extract(t, '$.statistics.points') AS INTEGER) AS points,
       CAST(json_extract(t, '$.statistics.fieldGoalsAttempted') AS INTEGER)
         AS field_goals_attempted,
       json_extract_string(t, '$.statistics.minutes') AS minutes, game_date
FROM sides WHERE endpoint = 'traditional'"""

_FINALS_CTE = """
finals AS (
  SELECT game_id, min(game_date) AS game_date, min(season) AS season
  FROM game_schedule WHERE status = 'Final' GROUP BY game_id)"""

MISSING_GAMES_SQL = "WITH " + _FINALS_CTE + """
SELECT 'player_box' AS target, game_id, game_date, season FROM finals
WHERE game_id NOT IN (SELECT gameId FROM player_box)
UNION ALL
SELECT 'team_box', game_id, game_date, season FROM finals
WHERE game_id NOT IN (SELECT game_id FROM team_box)
UNION ALL
SELECT 'player_advanced', game_id, game_date, season FROM finals
WHERE game_id NOT IN (SELECT gameId FROM player_advanced)"""

BACKFILL_PLAN_SQL = "WITH " + _FINALS_CTE + """
SELECT game_id, game_date, season,
       game_id NOT IN (SELECT gameId FROM player_box) AS missing_player,
       game_id NOT IN (SELECT game_id FROM team_box) AS missing_team
FROM finals
WHERE game_id NOT IN (SELECT gameId FROM player_box)
   OR game_id NOT IN (SELECT game_id FROM team_box)"""

PENDING_PAYLOADS_SQL = "WITH " + CHOSEN_PAYLOADS_CTE + """
SELECT 'player_box' AS target, game_id, payload_id, fetched_at FROM chosen
WHERE endpoint = 'traditional' AND game_id NOT IN (SELECT gameId FROM player_box)
UNION ALL
SELECT 'team_box', game_id, payload_id, fetched_at FROM chosen
WHERE endpoint = 'traditional' AND game_id NOT IN (SELECT game_id FROM team_box)
UNION ALL
SELECT 'player_advanced', game_id, payload_id, fetched_at FROM chosen
WHERE endpoint = 'advanced' AND game_id NOT IN (SELECT gameId FROM player_advanced)"""

_STATS = ["fieldGoalsMade", "fieldGoalsAttempted", "fieldGoalsPercentage",
          "threePointersMade", "threePointersAttempted", "threePointersPercentage",
          "freeThrowsMade", "freeThrowsAttempted", "freeThrowsPercentage",
          "reboundsOffensive", "reboundsDefensive", "reboundsTotal", "assists",
          "steals", "blocks", "turnovers", "foulsPersonal", "points", "plusMinusPoints"]

VALIDATED_PLAYER_LINES_SQL = """
WITH ruled AS (
  SELECT gameId, teamId, personId, loadedAt,
    CASE
      WHEN """ + " OR ".join(f"coalesce(isnan({s}), false)" for s in _STATS) + """ THEN 'nan'
      WHEN """ + " OR ".join(f"coalesce({s} < 0, false)" for s in _STATS
                             if s != "plusMinusPoints") + """ THEN 'negative'
      WHEN coalesce(fieldGoalsMade > fieldGoalsAttempted, false)
        OR coalesce(threePointersMade > threePointersAttempted, false)
        OR coalesce(freeThrowsMade > freeThrowsAttempted, false) THEN 'made_gt_attempted'
      WHEN coalesce(threePointersMade > fieldGoalsMade, false) THEN 'threes_gt_made'
      WHEN coalesce(reboundsTotal <> reboundsOffensive + reboundsDefensive, false)
        THEN 'rebounds'
      WHEN coalesce(points <> 2 * fieldGoalsMade + threePointersMade + freeThrowsMade, false)
        THEN 'points'
      WHEN (comment IS NULL OR comment = '') AND """ + " AND ".join(
    f"{s} IS NULL" for s in _STATS) + """ THEN 'unexplained_absence'
    END AS rule
  FROM player_box)
SELECT gameId, teamId, personId, loadedAt, rule IS NULL AS valid, rule FROM ruled"""

PLAYER_MINUTES_SECONDS_SQL = """
SELECT gameId, teamId, personId, loadedAt, minutes,
  CASE WHEN regexp_full_match(minutes, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+):[0-9]+')
       THEN CAST(trunc(CAST(split_part(minutes, ':', 1) AS DOUBLE) * 60
                       + CAST(split_part(minutes, ':', 2) AS DOUBLE)) AS INTEGER)
  END AS seconds
FROM player_box"""
