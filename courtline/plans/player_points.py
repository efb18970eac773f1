"""Player-points workload: the wide player-game table, leak-free player,
opponent and head-to-head form, rest days, the rolling-mean baseline, the
window-size sweep and time-ordered folds.

Every history is a row frame that ends one row before the current line, so
a feature never sees the game it describes.  The player frames all partition
by ``personId`` (the head-to-head frame by ``personId`` and opponent, which
the same hash partitioning already satisfies), so the player features cost
one shuffle of the player lines; the opponent frame partitions the much
smaller team lines by team.

Global orders (the 75/25 split, folds) never use an unpartitioned window:
they count rows per game date, take running totals of that small histogram
and number rows only inside a date (see ``operators.ordering``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import clock_seconds
from courtline.operators.dedup import latest_per_key
from courtline.operators.history import previous_rows, trailing_mean
from courtline.operators.ordering import scalar_row, with_head_flag, with_ordinal
from courtline.plans.cleaning import (_PLAYER_TIE_ORDER, PLAYER_LINE, TEAM_GAMES_CTE,
                                      current_player_box, current_team_box, nan_to_null,
                                      player_lines, team_games)
from courtline.plans.stored import written
from courtline.session import new_run_dir
from courtline.sources.schemas import (PLAYER_ADVANCED_STATS,
                                       PLAYER_TRADITIONAL_STATS)
from courtline.sources.tables import LeagueTables

PLAYER_ORDER = ["gameDate", "gameId"]
TEAM_ORDER = ["game_date", "game_id"]
SPLIT_ORDER = ["gameDate", "gameId", "personId"]
# The 42 per-line statistics that player form averages.
FORM_STATS = PLAYER_TRADITIONAL_STATS + PLAYER_ADVANCED_STATS + ["seconds"]
# Team statistics of the opponent's trailing form.
OPP_STATS = ["pts", "fga", "fg_pct", "fg3_pct", "ft_pct", "trb", "ast", "stl",
             "blk", "tov", "ortg", "drtg", "pace", "possessions"]
FORM_WINDOW, FORM_MIN = 15, 11
H2H_WINDOW, H2H_MIN = 4, 3
TRAIN_FRACTION = 0.75


def _nan_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def game_sides(tg: DataFrame) -> DataFrame:
    """team_games rows with the opponent's points beside the team's own."""
    game = Window.partitionBy("game_id")
    # Each game has two rows; the other row's points are the game total less
    # this row's, or the whole total when this row's points are missing.
    total, known = F.sum("pts").over(game), F.count("pts").over(game)
    opp_pts = F.when(F.col("pts").isNull(), total) \
        .when(known == 2, total - F.col("pts"))
    return tg.select("game_id", "team_id", "opp_id", "season", "is_home", "win",
                     "pts", opp_pts.cast("int").alias("opp_pts"))


# ------------------------------------------------------------ tables

def player_game_table(player_box: DataFrame, player_advanced: DataFrame,
                      tg: DataFrame) -> DataFrame:
    """Current player lines (unresolved players included) with advanced
    statistics, seconds, and their team's venue, result and score."""
    trad = current_player_box(player_box)
    adv = latest_per_key(
        player_advanced.filter(F.col("personId") != 0).select(
            "gameId", "teamId", "personId", "loadedAt", *PLAYER_ADVANCED_STATS),
        PLAYER_LINE, ["loadedAt"]).drop("loadedAt")
    sides = game_sides(tg).select(
        F.col("game_id").alias("gameId"), F.col("team_id").alias("teamId"), "season",
        F.col("is_home").alias("home"), F.col("win").alias("won"),
        F.col("opp_id").alias("opp_team_id"), F.col("pts").alias("team_pts"), "opp_pts")
    lines = trad.join(sides, ["gameId", "teamId"]) \
        .join(adv, PLAYER_LINE, "left")
    return lines.select(
        "gameId", "teamId", "personId", "gameDate",
        clock_seconds(F.col("minutes")).alias("seconds"),
        *PLAYER_TRADITIONAL_STATS, *PLAYER_ADVANCED_STATS,
        "home", "won", "opp_team_id", "team_pts", "opp_pts", "season")


def written_player_game_table(spark: SparkSession, root: str) -> DataFrame:
    """The player-game table written partitioned by season and read back."""
    t = LeagueTables(spark, root)
    path = new_run_dir(spark, "player_game_table")
    table = player_game_table(t.player_box, t.player_advanced,
                              team_games(t.team_box, t.game_schedule))
    table.write.mode("errorifexists").partitionBy("season").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ form

def player_form(lines: DataFrame, n: int = FORM_WINDOW,
                min_count: int = FORM_MIN) -> DataFrame:
    """Per player line, ``<stat>_rolling``: the mean of each statistic over
    the player's previous ``n`` lines, needing ``min_count`` values."""
    w = previous_rows(["personId"], PLAYER_ORDER, n)
    return lines.select("gameId", "personId",
                        *[trailing_mean(s, w, min_count).alias(f"{s}_rolling")
                          for s in FORM_STATS])


def team_form_lines(team_box: DataFrame, tg: DataFrame, n: int = FORM_WINDOW,
                    min_count: int = FORM_MIN) -> DataFrame:
    """Per current team line of a paired Final game, the team's means of the
    opponent statistics over its previous ``n`` lines."""
    keys = tg.select("game_id", "team_id")
    lines = current_team_box(team_box.select(
        "game_id", "team_id", "game_date", "loaded_at", "feed_seq", *OPP_STATS)) \
        .join(keys, ["game_id", "team_id"], "left_semi")
    w = previous_rows(["team_id"], TEAM_ORDER, n)
    return lines.select("game_id", "team_id",
                        *[trailing_mean(_nan_null(s), w, min_count).alias(f"{s}_rolling")
                          for s in OPP_STATS])


def _opposing_form(team_box: DataFrame, tg: DataFrame) -> DataFrame:
    """Team form keyed as the opponent of a game."""
    return team_form_lines(team_box, tg).select(
        F.col("game_id").alias("gameId"), F.col("team_id").alias("opp_team_id"),
        *[F.col(f"{s}_rolling").alias(f"opp_{s}_rolling") for s in OPP_STATS])


def opponent_form(lines: DataFrame, team_box: DataFrame, tg: DataFrame) -> DataFrame:
    """Per player line, the opposing team's trailing form in that game."""
    opp = tg.select(F.col("game_id").alias("gameId"), F.col("team_id").alias("teamId"),
                    F.col("opp_id").alias("opp_team_id"))
    return lines.select("gameId", "teamId", "personId") \
        .join(opp, ["gameId", "teamId"], "left") \
        .join(_opposing_form(team_box, tg), ["gameId", "opp_team_id"], "left") \
        .select("gameId", "personId", "opp_team_id",
                *[f"opp_{s}_rolling" for s in OPP_STATS])


def head_to_head_form(lines: DataFrame, tg: DataFrame, n: int = H2H_WINDOW,
                      min_count: int = H2H_MIN) -> DataFrame:
    """Per player line with an opponent, the player's means over his previous
    ``n`` lines against that opponent, whichever team he played for."""
    opp = tg.select(F.col("game_id").alias("gameId"), F.col("team_id").alias("teamId"),
                    F.col("opp_id").alias("opp_team_id"))
    with_opp = lines.join(opp, ["gameId", "teamId"])
    w = previous_rows(["personId", "opp_team_id"], PLAYER_ORDER, n)
    return with_opp.select(
        "gameId", "personId", "opp_team_id",
        *[trailing_mean(s, w, min_count).alias(f"{s}_player_vs_opp_rolling")
          for s in FORM_STATS])


def player_rest_days(lines: DataFrame) -> DataFrame:
    """Days since the player's previous line; null on his first."""
    prev = F.lag("gameDate").over(Window.partitionBy("personId").orderBy(*PLAYER_ORDER))
    return lines.select("gameId", "personId", "gameDate",
                        F.datediff("gameDate", prev).cast("int").alias("rest_days"))


# ------------------------------------------------------------ baselines

def _error_summary(df: DataFrame, actual: str, forecast: str) -> list[Column]:
    err = F.col(forecast) - F.col(actual)
    return [F.count(F.lit(1)).alias("test_rows"),
            F.avg(err * err).alias("mse"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(err)).alias("mae")]


def baseline_rows(lines: DataFrame) -> DataFrame:
    """Player lines with points and their trailing 15-line mean, both known,
    flagged ``train`` for the first 75% in (gameDate, gameId, personId)."""
    w = previous_rows(["personId"], PLAYER_ORDER, FORM_WINDOW)
    rows = lines.select("gameId", "personId", "gameDate", "points",
                        trailing_mean("points", w, FORM_MIN).alias("points_rolling")) \
        .filter(F.col("points").isNotNull() & F.col("points_rolling").isNotNull())
    return with_head_flag(rows, SPLIT_ORDER, TRAIN_FRACTION, name="train")


def rolling_points_baseline_report(lines: DataFrame) -> DataFrame:
    """Error of 'points equal the trailing 15-line mean' on the test rows."""
    test = baseline_rows(lines).filter(~F.col("train"))
    return test.agg(*_error_summary(test, "points", "points_rolling"))


def _test_sums(rows: DataFrame) -> DataFrame:
    """Counts and sums of ``_se`` over each ``n``'s test rows, the last 25% in
    (gameDate, gameId, personId).

    Whole dates are summed before any shuffle.  The split of an ``n`` falls into
    one date and there into one game, so single games are looked at for one date
    of each ``n``, and single lines for one game.  Where the split parts lines of
    one player in one game, they count with their mean.
    """
    sums = [F.count(F.lit(1)).alias("_n"), F.sum("_se").alias("_sum")]
    whole = Window.partitionBy("n")
    found, keys, left = [], ["n"], None
    for key in SPLIT_ORDER:
        before = whole.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        cells = rows.groupBy("n", key).agg(*sums) if left is None else \
            rows.join(F.broadcast(left), keys).groupBy("n", *keys[1:], key, "_left").agg(*sums)
        head = F.floor(F.sum("_n").over(whole) * F.lit(TRAIN_FRACTION)) if left is None else F.col("_left")
        cells = cells.withColumn("_left", head - F.coalesce(F.sum("_n").over(before), F.lit(0)))
        found.append(cells.filter(F.col("_left") <= 0).select("n", "_n", "_sum"))
        keys.append(key)
        split = cells.filter((F.col("_left") > 0) & (F.col("_left") < F.col("_n")))
        left = split.select(*keys, "_left")
    parted = F.col("_n") - F.col("_left")
    found.append(split.select("n", parted.alias("_n"), (F.col("_sum") / F.col("_n") * parted).alias("_sum")))
    return reduce(DataFrame.unionByName, found)


def window_sweep(lines: DataFrame, max_n: int = 81) -> DataFrame:
    """Test RMSE of forecasting points by the mean of the previous N lines,
    for N = 1..max_n, each N on its own rows and its own 75/25 split.

    Means come from differences of running sums (exact for point counts), so
    all sizes cost one window pass; rows are then expanded to one row per
    usable size and summed per size and date, from which each size is split.
    """
    order = Window.partitionBy("personId").orderBy(*PLAYER_ORDER)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    base = lines.select(
        "gameId", "personId", "gameDate", "points",
        F.coalesce(F.sum("points").over(before), F.lit(0.0)).alias("_s"),
        F.count("points").over(before).alias("_c"))
    fc = []
    for k in range(1, max_n + 1):
        s_k = F.lag("_s", k).over(order)
        c_k = F.lag("_c", k).over(order)
        fc.append(F.when(F.col("_c") - c_k == k, (F.col("_s") - s_k) / k))
    wide = base.select("gameId", "personId", "gameDate", "points",
                       F.array(*fc).alias("_fc")).filter(F.col("points").isNotNull())
    # The split reads these rows three times (all dates, the cut date, the
    # cut game); writing them once keeps the 162 lag expressions to one pass.
    spark = lines.sparkSession
    path = new_run_dir(spark, "window_sweep_forecasts")
    wide.write.mode("errorifexists").parquet(path)
    wide = spark.read.parquet(path)
    rows = wide.select("gameId", "personId", "gameDate", "points",
                       F.posexplode("_fc").alias("_i", "forecast")) \
        .filter(F.col("forecast").isNotNull()) \
        .select((F.col("_i") + 1).cast("int").alias("n"), "gameId", "personId",
                "gameDate", ((F.col("forecast") - F.col("points")) ** 2).alias("_se"))
    per_n = _test_sums(rows).groupBy("n").agg(
        F.sum("_n").alias("test_rows"), F.sqrt(F.sum("_sum") / F.sum("_n")).alias("rmse"))
    rank = Window.orderBy("rmse", "n")
    return per_n.select("n", "test_rows", "rmse",
                        (F.row_number().over(rank) == 1).alias("best"))


# ------------------------------------------------------------ model table

def player_points_rows(lines: DataFrame, team_box: DataFrame, tg: DataFrame) -> DataFrame:
    """The baseline rows (points and their rolling mean known) with player form,
    opponent form, head-to-head form, rest days and venue.

    The lines meet their game's sides once; all player histories are then
    windows over one partitioning by player."""
    sides = tg.select(F.col("game_id").alias("gameId"), F.col("team_id").alias("teamId"),
                      F.col("opp_id").alias("opp_team_id"), F.col("is_home").alias("home"))
    own = previous_rows(["personId"], PLAYER_ORDER, FORM_WINDOW)
    met = previous_rows(["personId", "opp_team_id"], PLAYER_ORDER, H2H_WINDOW)
    before = F.lag("gameDate").over(Window.partitionBy("personId").orderBy(*PLAYER_ORDER))
    form = {f"{s}_rolling": trailing_mean(s, own, FORM_MIN) for s in FORM_STATS}
    h2h = {f"{s}_player_vs_opp_rolling":
           F.when(F.col("opp_team_id").isNotNull(), trailing_mean(s, met, H2H_MIN))
           for s in FORM_STATS}
    keys = ["gameId", "teamId", "personId", "gameDate", "points"]
    return lines.join(sides, ["gameId", "teamId"], "left").select(
        *keys, "opp_team_id", "home", F.datediff("gameDate", before).cast("int").alias("rest_days"),
        *[value.alias(name) for name, value in (form | h2h).items()]) \
        .filter(F.col("points").isNotNull() & F.col("points_rolling").isNotNull()) \
        .join(_opposing_form(team_box, tg), ["gameId", "opp_team_id"], "left") \
        .select(*keys, *form, *[f"opp_{s}_rolling" for s in OPP_STATS], *h2h, "rest_days", "home")


def player_points_features(lines: DataFrame, team_box: DataFrame,
                           tg: DataFrame) -> DataFrame:
    """The model table: ``player_points_rows`` with ``train``, which flags the
    first 75% in (gameDate, gameId, personId).

    The split is found on the rows' keys alone, which are all that is written;
    the some 100 wide columns are then computed once, by whoever reads them."""
    rows = player_points_rows(lines, team_box, tg)
    order = [*SPLIT_ORDER, "teamId"]
    split = with_head_flag(written(rows.select(*order), "player-points-keys"), order, TRAIN_FRACTION, name="train")
    last = scalar_row(split.filter("train").agg(*[
        F.max(F.struct(*order))[c].alias(c) for c in order]))
    train = F.struct(*order) <= F.struct(*[F.lit(last[c]).cast(rows.schema[c].dataType).alias(c) for c in order])
    return rows.filter(F.col("gameDate").isNotNull()) \
        .withColumn("train", train if last["gameDate"] is not None else F.lit(False))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("_rolling")] + ["rest_days", "home"]


def time_series_folds(features: DataFrame, folds: int = 5) -> DataFrame:
    """Fold k tests one block of b = floor(n / (folds + 1)) rows after all
    earlier rows, which it trains on.  One summary row per fold, all folds
    from a single aggregation pass over the numbered rows."""
    numbered = with_ordinal(features.select(*SPLIT_ORDER), SPLIT_ORDER, "_o",
                            start=0, total="_n")
    b = F.floor(F.col("_n") / (folds + 1))
    o, day = F.col("_o"), F.col("gameDate")
    aggs = []
    for k in range(1, folds + 1):
        lo = F.col("_n") - (folds + 1 - k) * b
        hi = F.col("_n") - (folds - k) * b
        train, test = o < lo, (o >= lo) & (o < hi)
        aggs += [F.count_if(train).alias(f"_train_rows{k}"),
                 F.count_if(test).alias(f"_test_rows{k}"),
                 F.max(F.when(train, day)).alias(f"_train_last{k}"),
                 F.min(F.when(test, day)).alias(f"_test_first{k}")]
    summary = numbered.agg(*aggs)
    per_fold = F.array(*[F.struct(
        F.lit(k).alias("fold"), F.col(f"_train_rows{k}").alias("train_rows"),
        F.col(f"_test_rows{k}").alias("test_rows"),
        F.col(f"_train_last{k}").alias("train_last_date"),
        F.col(f"_test_first{k}").alias("test_first_date")) for k in range(1, folds + 1)])
    return summary.select(F.inline(per_fold)).select(
        F.col("fold").cast("int"), F.col("train_rows").cast("long"),
        F.col("test_rows").cast("long"), "train_last_date", "test_first_date")


def fold_membership(features: DataFrame, folds: int = 5) -> DataFrame:
    """``features`` with ``_o`` (global ordinal) and ``_n`` (row count), from
    which fold k's train (``_o < lo``) and test rows follow."""
    return with_ordinal(features, SPLIT_ORDER, "_o", start=0, total="_n")


# ------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, root: str):
    t = LeagueTables(spark, root)
    return t, player_lines(t.player_box, t.player_advanced), \
        team_games(t.team_box, t.game_schedule)


def player_game_table_job(spark: SparkSession, root: str) -> DataFrame:
    return written_player_game_table(spark, root).drop("season")


def player_form_job(spark: SparkSession, root: str) -> DataFrame:
    _, lines, _ = _inputs(spark, root)
    return player_form(lines)


def opponent_form_job(spark: SparkSession, root: str) -> DataFrame:
    t, lines, tg = _inputs(spark, root)
    return opponent_form(lines, t.team_box, tg)


def head_to_head_form_job(spark: SparkSession, root: str) -> DataFrame:
    _, lines, tg = _inputs(spark, root)
    return head_to_head_form(lines, tg)


def player_rest_days_job(spark: SparkSession, root: str) -> DataFrame:
    box = LeagueTables(spark, root).player_box.filter(F.col("personId") != 0)
    return player_rest_days(current_player_box(
        box.select("gameId", "teamId", "personId", "gameDate", "loadedAt")))


def _scored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Points of resolved, current player lines, without the advanced feed.

    The other columns are read as well: they break ties between deliveries."""
    box = LeagueTables(spark, root).player_box.filter(F.col("personId") != 0)
    return current_player_box(box).select("gameId", "teamId", "personId", "gameDate", nan_to_null("points"))


def rolling_points_baseline_report_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_points_baseline_report(_scored_lines(spark, root))


def window_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return window_sweep(_scored_lines(spark, root))


def written_player_points_features(spark: SparkSession, root: str) -> DataFrame:
    """The model table written once: every model and fold reads this copy
    instead of recomputing some 200 window expressions."""
    return written(player_points_features_job(spark, root), "player_points_features")


def player_points_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The points-model table (form, opponent form, head-to-head form, rest
    days, venue) with its 75/25 ``train`` flag, as the models read it."""
    t, lines, tg = _inputs(spark, root)
    return player_points_features(lines, t.team_box, tg)


def time_series_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """The folds of the points-model table, of which they read the order only."""
    t, lines, tg = _inputs(spark, root)
    return time_series_folds(written(player_points_rows(lines, t.team_box, tg).select(*SPLIT_ORDER),
                                     "player-points-order"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state the same results.

_ADV_LIST = ", ".join(PLAYER_ADVANCED_STATS)
_ADV_TIE_ORDER = ", ".join(f"{c} DESC" for c in PLAYER_ADVANCED_STATS)
_TRAD_NULLED = ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}"
                         for s in PLAYER_TRADITIONAL_STATS)
_ADV_NULLED = ", ".join(f"CASE WHEN isnan(a.{s}) THEN NULL ELSE a.{s} END AS {s}"
                        for s in PLAYER_ADVANCED_STATS)
_SECONDS = """CASE WHEN regexp_full_match(minutes, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+):[0-9]+')
       THEN CAST(trunc(CAST(split_part(minutes, ':', 1) AS DOUBLE) * 60
                       + CAST(split_part(minutes, ':', 2) AS DOUBLE)) AS INTEGER) END"""

PLAYER_LINES_CTE = """
_trad AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gameId, teamId, personId
                                 ORDER BY loadedAt DESC, """ + _PLAYER_TIE_ORDER + """) AS _rn
    FROM player_box WHERE personId <> 0) WHERE _rn = 1),
_adv AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT gameId, teamId, personId, """ + _ADV_LIST + """,
           row_number() OVER (PARTITION BY gameId, teamId, personId
                              ORDER BY loadedAt DESC, """ + _ADV_TIE_ORDER + """) AS _rn
    FROM player_advanced WHERE personId <> 0) WHERE _rn = 1),
lines AS (
  SELECT t.gameId, t.teamId, t.personId, t.gameDate, """ + _SECONDS.replace(
    "minutes", "t.minutes") + """ AS seconds,
         """ + _TRAD_NULLED + """, """ + _ADV_NULLED + """
  FROM _trad t LEFT JOIN _adv a USING (gameId, teamId, personId))"""


def _rolling_sql(stats, partition, n, m, suffix):
    frame = (f"OVER (PARTITION BY {partition} ORDER BY gameDate, gameId "
             f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)")
    return ",\n  ".join(
        f"CASE WHEN count({s}) {frame} >= {m} THEN avg({s}) {frame} END AS {s}{suffix}"
        for s in stats)


PLAYER_FORM_CTE = PLAYER_LINES_CTE + """,
player_form AS (
  SELECT gameId, personId,
  """ + _rolling_sql(FORM_STATS, "personId", FORM_WINDOW, FORM_MIN, "_rolling") + """
  FROM lines)"""

PLAYER_FORM_SQL = "WITH " + PLAYER_FORM_CTE + "\nSELECT * FROM player_form"

HEAD_TO_HEAD_FORM_SQL = "WITH " + PLAYER_LINES_CTE + "," + TEAM_GAMES_CTE + """,
with_opp AS (
  SELECT l.*, g.opp_id AS opp_team_id FROM lines l
  JOIN team_games g ON g.game_id = l.gameId AND g.team_id = l.teamId)
SELECT gameId, personId, opp_team_id,
  """ + _rolling_sql(FORM_STATS, "personId, opp_team_id", H2H_WINDOW, H2H_MIN,
                     "_player_vs_opp_rolling") + """
FROM with_opp"""

_OPP_FRAME = ("OVER (PARTITION BY team_id ORDER BY game_date, game_id "
              f"ROWS BETWEEN {FORM_WINDOW} PRECEDING AND 1 PRECEDING)")
_OPP_NULLED = ", ".join(f"CASE WHEN isnan(c.{s}) THEN NULL ELSE c.{s} END AS {s}"
                        for s in OPP_STATS)

OPPONENT_FORM_SQL = "WITH " + PLAYER_LINES_CTE + "," + TEAM_GAMES_CTE + """,
team_lines AS (
  SELECT c.game_id, c.team_id, c.game_date, """ + _OPP_NULLED + """
  FROM current_team_box c
  JOIN team_games g ON g.game_id = c.game_id AND g.team_id = c.team_id),
team_form AS (
  SELECT game_id, team_id,
  """ + ",\n  ".join(f"CASE WHEN count({s}) {_OPP_FRAME} >= {FORM_MIN} "
                     f"THEN avg({s}) {_OPP_FRAME} END AS opp_{s}_rolling"
                     for s in OPP_STATS) + """
  FROM team_lines)
SELECT l.gameId, l.personId, g.opp_id AS opp_team_id,
  """ + ", ".join(f"f.opp_{s}_rolling" for s in OPP_STATS) + """
FROM lines l
LEFT JOIN team_games g ON g.game_id = l.gameId AND g.team_id = l.teamId
LEFT JOIN team_form f ON f.game_id = l.gameId AND f.team_id = g.opp_id"""

PLAYER_REST_DAYS_SQL = "WITH " + PLAYER_LINES_CTE + """
SELECT gameId, personId, gameDate,
  CAST(gameDate - lag(gameDate) OVER (PARTITION BY personId ORDER BY gameDate, gameId)
       AS INTEGER) AS rest_days
FROM lines"""

ROLLING_POINTS_BASELINE_REPORT_SQL = "WITH " + PLAYER_FORM_CTE + """,
rows AS (
  SELECT l.gameDate, l.gameId, l.personId, l.points, f.points_rolling,
         row_number() OVER (ORDER BY l.gameDate, l.gameId, l.personId) AS _o,
         count(*) OVER () AS _n
  FROM lines l JOIN player_form f USING (gameId, personId)
  WHERE l.points IS NOT NULL AND f.points_rolling IS NOT NULL)
SELECT count(*) AS test_rows, avg((points_rolling - points) ^ 2) AS mse,
       sqrt(avg((points_rolling - points) ^ 2)) AS rmse,
       avg(abs(points_rolling - points)) AS mae
FROM rows WHERE _o > floor(0.75 * _n)"""

WINDOW_SWEEP_SQL = "WITH " + PLAYER_LINES_CTE + """,
sizes AS (SELECT range AS n FROM range(1, 82)),
hist AS (
  SELECT personId, gameDate, gameId, points,
         row_number() OVER (PARTITION BY personId ORDER BY gameDate, gameId) AS _i,
         list(points) OVER (PARTITION BY personId ORDER BY gameDate, gameId
                            ROWS BETWEEN 81 PRECEDING AND 1 PRECEDING) AS _prev
  FROM lines),
fc AS (
  SELECT s.n, h.personId, h.gameDate, h.gameId, h.points,
         list_slice(h._prev, len(h._prev) - s.n + 1, len(h._prev)) AS _w
  FROM hist h, sizes s
  WHERE h.points IS NOT NULL AND len(h._prev) >= s.n),
valid AS (
  SELECT n, gameDate, gameId, personId, points, list_avg(_w) AS forecast
  FROM fc WHERE list_count(_w) = n),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY n ORDER BY gameDate, gameId, personId) AS _o,
         count(*) OVER (PARTITION BY n) AS _m
  FROM valid),
per_n AS (
  SELECT CAST(n AS INTEGER) AS n, count(*) AS test_rows,
         sqrt(avg((forecast - points) ^ 2)) AS rmse
  FROM ranked WHERE _o > floor(0.75 * _m) GROUP BY n)
SELECT n, test_rows, rmse, row_number() OVER (ORDER BY rmse, n) = 1 AS best FROM per_n"""

# The model table: the statements above composed as-is, keeping lines whose
# points and trailing points are known, flagged train for the first 75% in
# (gameDate, gameId, personId) order.
PLAYER_POINTS_FEATURES_SQL = "WITH " + PLAYER_FORM_CTE + "," + TEAM_GAMES_CTE + """,
_opp AS (""" + OPPONENT_FORM_SQL + """),
_h2h AS (""" + HEAD_TO_HEAD_FORM_SQL + """),
_rest AS (""" + PLAYER_REST_DAYS_SQL + """),
_rows AS (
  SELECT l.gameId, l.personId, l.teamId, l.gameDate, l.points,
         f.* EXCLUDE (gameId, personId),
         o.* EXCLUDE (gameId, personId, opp_team_id),
         h.* EXCLUDE (gameId, personId, opp_team_id),
         r.rest_days, g.is_home AS home
  FROM lines l JOIN player_form f USING (gameId, personId)
  LEFT JOIN _opp o ON o.gameId = l.gameId AND o.personId = l.personId
  LEFT JOIN _h2h h ON h.gameId = l.gameId AND h.personId = l.personId
  LEFT JOIN _rest r ON r.gameId = l.gameId AND r.personId = l.personId
  LEFT JOIN team_games g ON g.game_id = l.gameId AND g.team_id = l.teamId
  WHERE l.points IS NOT NULL AND f.points_rolling IS NOT NULL),
_numbered AS (
  SELECT *, row_number() OVER (ORDER BY gameDate, gameId, personId) AS _o,
         count(*) OVER () AS _n
  FROM _rows)
SELECT * EXCLUDE (_o, _n), _o <= floor(""" + str(TRAIN_FRACTION) + """ * _n) AS train
FROM _numbered"""

PLAYER_GAME_TABLE_SQL = "WITH " + TEAM_GAMES_CTE + """,
_resolved AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gameId, teamId, personId
                                 ORDER BY loadedAt DESC, """ + _PLAYER_TIE_ORDER + """) AS _rn
    FROM player_box WHERE personId <> 0) WHERE _rn = 1),
_current AS (SELECT * FROM _resolved UNION ALL
             SELECT DISTINCT * FROM player_box WHERE personId = 0),
_adv AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT gameId, teamId, personId, """ + _ADV_LIST + """,
           row_number() OVER (PARTITION BY gameId, teamId, personId
                              ORDER BY loadedAt DESC, """ + _ADV_TIE_ORDER + """) AS _rn
    FROM player_advanced WHERE personId <> 0) WHERE _rn = 1),
_sides AS (
  SELECT a.game_id, a.team_id, a.opp_id, a.is_home, a.win, a.pts, b.pts AS opp_pts
  FROM team_games a JOIN team_games b ON a.game_id = b.game_id AND a.opp_id = b.team_id)
SELECT p.gameId, p.teamId, p.personId, p.gameDate, """ + _SECONDS.replace(
    "minutes", "p.minutes") + """ AS seconds,
  """ + ", ".join(f"p.{s}" for s in PLAYER_TRADITIONAL_STATS) + """,
  """ + ", ".join(f"a.{s}" for s in PLAYER_ADVANCED_STATS) + """,
  s.is_home AS home, s.win AS won, s.opp_id AS opp_team_id, s.pts AS team_pts, s.opp_pts
FROM _current p
JOIN _sides s ON s.game_id = p.gameId AND s.team_id = p.teamId
LEFT JOIN _adv a ON a.gameId = p.gameId AND a.teamId = p.teamId AND a.personId = p.personId"""
