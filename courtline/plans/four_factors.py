"""Four-factor outcome workload: point-in-time team factors per game.

Every feature describes a game using only the teams' earlier games, ordered
by (game_date, game_id) across seasons and venues.  Team histories are
windows partitioned by team, so the work spreads over teams; the two sides of
a game are then folded together with one shuffle by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import four_factors
from courtline.functions.basketball import logit_loss
from courtline.operators.history import (as_of_latest, history_window,
                                         previous_rows, spread_sides)
from courtline.operators.ordering import scalar_row, with_head_flag, with_ordinal
from courtline.operators.pairing import pair_sides
from courtline.plans.cleaning import (CURRENT_TEAM_BOX_CTE, FINAL_GAMES_CTE,
                                      TEAM_GAMES_CTE, current_team_box,
                                      final_games, written_team_games)
from courtline.sources.tables import LeagueTables

ORDER = ["game_date", "game_id"]
FACTORS = ["efg", "ftr", "orb", "tov"]
STORED_FACTORS = ["efg_pct", "tov_pct", "orb_pct", "ft_rate"]
PREVIOUS_GAME_STATS = ["pts", "fg_pct", "fg3_pct", "ft_pct", "ast", "stl",
                       "ortg", "ts_pct", "blk", "drtg", "drb_pct", "efg_pct",
                       "tov_pct"]
POOLED_COLUMNS = [f"{s}_{f}" for s in ("h", "a") for f in FACTORS]


def pooled_four_factors(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Both teams' four factors pooled over their previous ``n`` games.

    The factors are ratios of means over the window (not means of per-game
    ratios): one window pass per team computes seven trailing means.
    """
    w = previous_rows(["team_id"], ORDER, n)
    inputs = ("fg", "fga", "fg3", "ft", "fta", "orb_pct", "tov")
    # Each mean is computed once; the factor formulas reuse some of them.
    means = team_games.select("game_id", "team_id", "game_date", "is_home", "win",
                              *[F.avg(c).over(w).alias(f"_m_{c}") for c in inputs])
    m = {c: F.col(f"_m_{c}") for c in inputs}
    ff = four_factors(m["fg"], m["fga"], m["fg3"], m["ft"], m["fta"],
                      m["orb_pct"], m["tov"])
    rows = means.select("game_id", "team_id", "game_date", "is_home",
                        "win", *[ff[f].alias(f) for f in FACTORS])
    paired = pair_sides(rows, "game_id", "is_home", "team_id",
                        ["team_id", "win", *FACTORS], "h_", "a_",
                        keep=["game_date"])
    return paired.select(
        "game_id", "game_date", F.col("h_team_id").alias("home_team_id"),
        F.col("a_team_id").alias("away_team_id"),
        F.col("h_win").alias("home_win"), *POOLED_COLUMNS)


def _factor_history(team_games: DataFrame, n: int) -> DataFrame:
    """Per team game, the per-game factors of the team's previous ``n``
    games as an array, newest first."""
    ff = four_factors(F.col("fg"), F.col("fga"), F.col("fg3"), F.col("ft"),
                      F.col("fta"), F.col("orb_pct"), F.col("tov"))
    step = F.struct(*[ff[f].alias(f) for f in FACTORS])
    hist = F.reverse(F.collect_list(step).over(previous_rows(["team_id"], ORDER, n)))
    return team_games.select("game_id", "team_id", "game_date", "is_home",
                             "win", hist.alias("hist"))


def _paired_histories(team_games: DataFrame, n: int) -> DataFrame:
    rows = _factor_history(team_games, n)
    return pair_sides(rows, "game_id", "is_home", "team_id",
                      ["team_id", "win", "hist"], "h_", "a_",
                      keep=["game_date"])


def four_factor_lags(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Per-game four factors of both sides at lags 1..n (1 = newest earlier
    game): ``a_<factor>_<k>`` then ``h_<factor>_<k>``.  Short histories leave
    the trailing lags null."""
    p = _paired_histories(team_games, n)
    cols = [F.get(F.col(f"{s}_hist"), k - 1)[f].alias(f"{s}_{f}_{k}")
            for s in ("a", "h") for f in FACTORS for k in range(1, n + 1)]
    return p.select("game_id", "game_date",
                    F.col("h_team_id").alias("home_team_id"),
                    F.col("a_team_id").alias("away_team_id"),
                    F.col("h_win").alias("home_win"), *cols)


def _complete_pairs(team_games: DataFrame, n: int) -> DataFrame:
    """Paired histories where both sides have ``n`` earlier games and no
    factor is null."""
    p = _paired_histories(team_games, n)
    full = (F.size("a_hist") == n) & (F.size("h_hist") == n)
    no_null = F.forall(F.concat("a_hist", "h_hist"),
                       lambda s: s["efg"].isNotNull() & s["ftr"].isNotNull()
                       & s["orb"].isNotNull() & s["tov"].isNotNull())
    return p.filter(full & no_null)


def matchup_sequences(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Per game, ``n`` steps of [away factors, home factors], newest first."""
    p = _complete_pairs(team_games, n)
    seq = F.zip_with("a_hist", "h_hist", lambda a, h: F.array(
        a["efg"], a["ftr"], a["orb"], a["tov"],
        h["efg"], h["ftr"], h["orb"], h["tov"]))
    return p.select("game_id", F.col("h_win").alias("home_win"), seq.alias("seq"))


def difference_sequences(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Per game, ``n`` steps of home minus away factors, newest first."""
    p = _complete_pairs(team_games, n)
    seq = F.zip_with("a_hist", "h_hist", lambda a, h: F.array(
        *[h[f] - a[f] for f in FACTORS]))
    return p.select("game_id", F.col("h_win").alias("home_win"), seq.alias("seq"))


def last_n_games(team_games: DataFrame, n: int = 10) -> DataFrame:
    """For each team game, the team's ``n`` latest earlier games, rank 1 the
    newest."""
    prior = F.reverse(F.collect_list(F.struct("game_id", "game_date"))
                      .over(previous_rows(["team_id"], ORDER, n)))
    rows = team_games.select("game_id", "team_id", prior.alias("prior"))
    out = rows.select("game_id", "team_id", F.posexplode("prior").alias("pos", "g"))
    return out.select("game_id", "team_id", (F.col("pos") + 1).alias("rank"),
                      F.col("g.game_id").alias("prior_game_id"),
                      F.col("g.game_date").alias("prior_game_date"))


def outcome_profile(pooled: DataFrame) -> DataFrame:
    """Mean and count of the home pooled offensive-rebound factor, for home
    losses and for home wins."""
    outcome = F.when(F.col("home_win") == 0, "loss").otherwise("win")
    return pooled.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("games"), F.count("h_orb").alias("n"),
        F.avg("h_orb").alias("mean_h_orb"))


def _game_sides(schedule: DataFrame) -> DataFrame:
    """Final games unpivoted to one row per side: game, side, team, date."""
    g = final_games(schedule)
    return g.select("game_id", "game_date", "home_team_id", "away_team_id",
                    (F.col("home_pts") > F.col("away_pts")).cast("int").alias("home_win"),
                    F.explode(F.array(
                        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")),
                        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id")),
                    )).alias("s")).select("*", "s.side", "s.team_id").drop("s")


def previous_game_features(team_box: DataFrame, schedule: DataFrame) -> DataFrame:
    """Both teams' statistics from their single previous Final game.

    The previous game is found with an as-of lookup over the team's Final
    games (strictly earlier date, ties by highest game id), then its current
    team line is joined; a game where either side lacks one is dropped.
    """
    sides = _game_sides(schedule)
    hist = sides.select("team_id", "game_date",
                        F.col("game_id").alias("prev_game_id"))
    probes = sides.select("game_id", "game_date", "home_team_id",
                          "away_team_id", "home_win", "side", "team_id")
    prev = as_of_latest(hist, probes, "team_id", "game_date", ["prev_game_id"],
                        probes.columns, tiebreak=["prev_game_id"])
    lines = current_team_box(team_box.select(
        "game_id", "team_id", "loaded_at", "feed_seq", *PREVIOUS_GAME_STATS))
    lines = lines.select(F.col("game_id").alias("prev_game_id"), "team_id",
                         *[F.col(c).cast("double").alias(c) for c in PREVIOUS_GAME_STATS])
    with_stats = prev.join(lines, ["prev_game_id", "team_id"])
    spread = spread_sides(with_stats, "game_id", "side", PREVIOUS_GAME_STATS,
                          keep=["game_date", "home_team_id", "away_team_id", "home_win"])
    complete = F.col("_sides") == 2
    counted = with_stats.groupBy("game_id").agg(F.count(F.lit(1)).alias("_sides"))
    return spread.join(counted.filter(complete), "game_id", "left_semi")


def expanding_factor_means(team_box: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per game and side, the mean of each stored factor over all of the
    side's team lines with a strictly earlier date.

    Running means over each team's lines (an unbounded-preceding frame is
    computed incrementally) are carried forward to the games with an as-of
    lookup, so no game joins against its whole history.
    """
    lines = current_team_box(team_box.select(
        "game_id", "team_id", "game_date", "loaded_at", "feed_seq", *STORED_FACTORS))
    upto = history_window(["team_id"], ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = lines.select("team_id", "game_date", "game_id",
                        *[F.avg(c).over(upto).alias(c) for c in STORED_FACTORS])
    sides = _game_sides(schedule)
    probes = sides.select("game_id", "game_date", "home_team_id", "away_team_id",
                          "home_win", "side", "team_id")
    hist = hist.withColumnRenamed("game_id", "line_game_id")
    got = as_of_latest(hist, probes, "team_id", "game_date", STORED_FACTORS,
                       probes.columns, tiebreak=["line_game_id"])
    return spread_sides(got, "game_id", "side", STORED_FACTORS,
                        keep=["game_date", "home_team_id", "away_team_id", "home_win"])


def stored_factor_lag_matrix(team_box: DataFrame, schedule: DataFrame,
                             n: int = 10) -> DataFrame:
    """Per game, both sides' stored factors at lags 1..n over their team
    lines with a strictly earlier date, home first; incomplete rows dropped."""
    lines = current_team_box(team_box.select(
        "game_id", "team_id", "game_date", "loaded_at", "feed_seq", *STORED_FACTORS))
    upto = history_window(["team_id"], ORDER).rowsBetween(-(n - 1), Window.currentRow)
    step = F.struct(*[F.col(c) for c in STORED_FACTORS])
    hist = lines.select("team_id", "game_date", F.col("game_id").alias("line_game_id"),
                        F.reverse(F.collect_list(step).over(upto)).alias("lags"))
    sides = _game_sides(schedule)
    probes = sides.select("game_id", "game_date", "home_team_id", "away_team_id",
                          "home_win", "side", "team_id")
    got = as_of_latest(hist, probes, "team_id", "game_date", ["lags"],
                       probes.columns, tiebreak=["line_game_id"])
    spread = spread_sides(got, "game_id", "side", ["lags"],
                          keep=["game_date", "home_team_id", "away_team_id", "home_win"])
    cols = [F.get(F.col(f"{s}_lags"), k - 1)[c].alias(f"{s}_{c}_{k}")
            for s in ("home", "away") for c in STORED_FACTORS for k in range(1, n + 1)]
    out = spread.select("game_id", "game_date", "home_team_id", "away_team_id",
                        "home_win", *cols)
    return out.dropna(subset=[c for c in out.columns if c[-1].isdigit()])


def ordered_split(pooled: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Ordinal in (game_date, game_id) order; the first floor(0.8 n) train."""
    with_ord = with_ordinal(pooled.select("game_id", "game_date"), ORDER,
                            total="_n")
    train = F.col("ordinal") <= F.floor(F.col("_n") * F.lit(fraction))
    return with_ord.select("game_id", F.col("ordinal").cast("long").alias("ordinal"),
                           F.when(train, "train").otherwise("test").alias("part"))


def complete_pooled(pooled: DataFrame) -> DataFrame:
    return pooled.dropna(subset=POOLED_COLUMNS)


def min_max_scaled_factors(pooled: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Pooled factors scaled to [0, 1] with bounds from the training games
    (the first floor(0.8 n) complete rows in date order)."""
    rows = with_head_flag(complete_pooled(pooled), ORDER, fraction, "train")
    b = scalar_row(rows.filter("train").agg(
        *[F.min(c).alias(f"min_{c}") for c in POOLED_COLUMNS],
        *[F.max(c).alias(f"max_{c}") for c in POOLED_COLUMNS]))

    def scale(c: str):
        lo, hi = b[f"min_{c}"], b[f"max_{c}"]
        if lo is None or hi is None or not hi > lo:
            return F.lit(None).cast("double").alias(c)
        return ((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c)
    return rows.select("game_id", *[scale(c) for c in POOLED_COLUMNS])


def constant_logit_baseline(pooled: DataFrame) -> DataFrame:
    """Accuracy and loss of the constant logits 0 and 1 on the home win."""
    y = F.col("home_win")
    stats = pooled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((y == 0).cast("double")).alias("acc0"),
        F.avg((y == 1).cast("double")).alias("acc1"),
        F.avg(logit_loss(F.lit(0.0), y)).alias("loss0"),
        F.avg(logit_loss(F.lit(1.0), y)).alias("loss1"))
    return stats.select(F.inline(F.array(
        F.struct(F.lit(0).alias("logit"), "rows", F.col("acc0").alias("accuracy"),
                 F.col("loss0").alias("log_loss")),
        F.struct(F.lit(1).alias("logit"), "rows", F.col("acc1").alias("accuracy"),
                 F.col("loss1").alias("log_loss")))))


# ---------------------------------------------------------------- jobs

def team_games_job(spark: SparkSession, root: str) -> DataFrame:
    return written_team_games(spark, root)


def pooled_four_factors_job(spark: SparkSession, root: str) -> DataFrame:
    return pooled_four_factors(written_team_games(spark, root))


def four_factor_lags_job(spark: SparkSession, root: str) -> DataFrame:
    return four_factor_lags(written_team_games(spark, root))


def matchup_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return matchup_sequences(written_team_games(spark, root))


def difference_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return difference_sequences(written_team_games(spark, root))


def last_n_games_job(spark: SparkSession, root: str) -> DataFrame:
    return last_n_games(written_team_games(spark, root))


def outcome_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return outcome_profile(pooled_four_factors_job(spark, root))


def previous_game_features_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return previous_game_features(t.team_box, t.game_schedule)


def expanding_factor_means_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return expanding_factor_means(t.team_box, t.game_schedule)


def stored_factor_lag_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return stored_factor_lag_matrix(t.team_box, t.game_schedule)


def ordered_split_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_split(pooled_four_factors_job(spark, root))


def min_max_scaled_factors_job(spark: SparkSession, root: str) -> DataFrame:
    return min_max_scaled_factors(pooled_four_factors_job(spark, root))


def constant_logit_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return constant_logit_baseline(pooled_four_factors_job(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables, stating the results independently:
# trailing windows are written as range joins on the team's game order.


POOLED_FOUR_FACTORS_CTE = TEAM_GAMES_CTE + """,
_tg_ord AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS _k
  FROM team_games),
_pooled_side AS (
  SELECT g.game_id, g.team_id, g.is_home, g.win, g.game_date,
         avg(h.fg) AS fg, avg(h.fga) AS fga, avg(h.fg3) AS fg3, avg(h.ft) AS ft,
         avg(h.fta) AS fta, avg(h.orb_pct) AS orb_pct, avg(h.tov) AS tov
  FROM _tg_ord g LEFT JOIN _tg_ord h
    ON h.team_id = g.team_id AND h._k BETWEEN g._k - 10 AND g._k - 1
  GROUP BY ALL),
_pooled_factors AS (
  SELECT game_id, team_id, is_home, win, game_date,
         CASE WHEN fga <> 0 THEN (fg + 0.5 * fg3) / fga END AS efg,
         CASE WHEN fga <> 0 THEN ft / fga END AS ftr,
         orb_pct / 100.0 AS orb,
         CASE WHEN fga + 0.44 * fta + tov <> 0 THEN tov / (fga + 0.44 * fta + tov) END AS tov
  FROM _pooled_side),
pooled_four_factors AS (
  SELECT h.game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
         h.win AS home_win, h.efg AS h_efg, h.ftr AS h_ftr, h.orb AS h_orb, h.tov AS h_tov,
         a.efg AS a_efg, a.ftr AS a_ftr, a.orb AS a_orb, a.tov AS a_tov
  FROM _pooled_factors h JOIN _pooled_factors a
    ON h.game_id = a.game_id AND h.team_id <> a.team_id
  WHERE h.is_home > a.is_home OR (h.is_home = a.is_home AND h.team_id < a.team_id))"""

POOLED_FOUR_FACTORS_SQL = "WITH " + POOLED_FOUR_FACTORS_CTE + "\nSELECT * FROM pooled_four_factors"

# Per-game factors at lags 1..10: a range join over the team's game ordinals,
# pivoted by lag, then the two sides paired as in the pooled statement.
_LAGS = range(1, 11)
_LAG_PIVOT = ",\n         ".join(
    f"max(CASE WHEN h._k = g._k - {k} THEN h.{f} END) AS {f}_{k}"
    for f in FACTORS for k in _LAGS)
_LAG_COLUMNS = ",\n         ".join(
    f"{s}.{f}_{k} AS {s}_{f}_{k}" for s in ("a", "h") for f in FACTORS for k in _LAGS)
_LAG_COMPLETE = " AND ".join(
    f"{s}_{f}_{k} IS NOT NULL" for s in ("a", "h") for f in FACTORS for k in _LAGS)

FOUR_FACTOR_LAGS_CTE = TEAM_GAMES_CTE + """,
_ff_game AS (
  SELECT game_id, team_id, is_home, win, game_date,
         row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS _k,
         CASE WHEN fga <> 0 THEN (fg + 0.5 * fg3) / fga END AS efg,
         CASE WHEN fga <> 0 THEN ft / fga END AS ftr,
         orb_pct / 100.0 AS orb,
         CASE WHEN fga + 0.44 * fta + tov <> 0 THEN tov / (fga + 0.44 * fta + tov) END AS tov
  FROM team_games),
_ff_side AS (
  SELECT g.game_id, g.team_id, g.is_home, g.win, g.game_date,
         """ + _LAG_PIVOT + """
  FROM _ff_game g LEFT JOIN _ff_game h
    ON h.team_id = g.team_id AND h._k BETWEEN g._k - 10 AND g._k - 1
  GROUP BY g.game_id, g.team_id, g.is_home, g.win, g.game_date),
four_factor_lags AS (
  SELECT h.game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
         h.win AS home_win,
         """ + _LAG_COLUMNS + """
  FROM _ff_side h JOIN _ff_side a
    ON h.game_id = a.game_id AND h.team_id <> a.team_id
  WHERE h.is_home > a.is_home OR (h.is_home = a.is_home AND h.team_id < a.team_id))"""

FOUR_FACTOR_LAGS_SQL = "WITH " + FOUR_FACTOR_LAGS_CTE + "\nSELECT * FROM four_factor_lags"

MATCHUP_SEQUENCES_SQL = "WITH " + FOUR_FACTOR_LAGS_CTE + """
SELECT game_id, home_win,
       [""" + ", ".join(
    "[" + ", ".join(f"{s}_{f}_{k}" for s in ("a", "h") for f in FACTORS) + "]"
    for k in _LAGS) + """] AS seq
FROM four_factor_lags
WHERE """ + _LAG_COMPLETE

DIFFERENCE_SEQUENCES_SQL = "WITH " + FOUR_FACTOR_LAGS_CTE + """
SELECT game_id, home_win,
       [""" + ", ".join(
    "[" + ", ".join(f"h_{f}_{k} - a_{f}_{k}" for f in FACTORS) + "]"
    for k in _LAGS) + """] AS seq
FROM four_factor_lags
WHERE """ + _LAG_COMPLETE

MIN_MAX_SCALED_FACTORS_SQL = "WITH " + POOLED_FOUR_FACTORS_CTE + """,
_complete AS (
  SELECT *, row_number() OVER (ORDER BY game_date, game_id) AS _o, count(*) OVER () AS _n
  FROM pooled_four_factors
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in POOLED_COLUMNS) + """),
_bounds AS (
  SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in POOLED_COLUMNS) + """
  FROM _complete WHERE _o <= floor(_n * 0.8))
SELECT game_id,
       """ + ",\n       ".join(
    f"CASE WHEN hi_{c} > lo_{c} THEN ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in POOLED_COLUMNS) + """
FROM _complete, _bounds
"""

LAST_N_GAMES_SQL = "WITH " + TEAM_GAMES_CTE + """,
_tg_ord AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS _k
  FROM team_games)
SELECT g.game_id, g.team_id, CAST(g._k - h._k AS INTEGER) AS rank,
       h.game_id AS prior_game_id, h.game_date AS prior_game_date
FROM _tg_ord g JOIN _tg_ord h
  ON h.team_id = g.team_id AND h._k BETWEEN g._k - 10 AND g._k - 1
"""

OUTCOME_PROFILE_SQL = "WITH " + POOLED_FOUR_FACTORS_CTE + """
SELECT CASE WHEN home_win = 0 THEN 'loss' ELSE 'win' END AS outcome,
       count(*) AS games, count(h_orb) AS n, avg(h_orb) AS mean_h_orb
FROM pooled_four_factors GROUP BY 1
"""

ORDERED_SPLIT_SQL = "WITH " + POOLED_FOUR_FACTORS_CTE + """,
o AS (SELECT game_id, row_number() OVER (ORDER BY game_date, game_id) AS ordinal,
             count(*) OVER () AS n FROM pooled_four_factors)
SELECT game_id, ordinal, CASE WHEN ordinal <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS part
FROM o
"""

CONSTANT_LOGIT_BASELINE_SQL = "WITH " + POOLED_FOUR_FACTORS_CTE + """
SELECT z AS logit, count(*) AS rows,
       avg(CASE WHEN (CASE WHEN z > 0 THEN 1 ELSE 0 END) = home_win THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(greatest(z, 0) - z * home_win + ln(1 + exp(-abs(z)))) AS log_loss
FROM pooled_four_factors, (SELECT unnest([0, 1]) AS z) GROUP BY z
"""

_SIDES_CTE = """
_sides AS (
  SELECT game_id, game_date, home_team_id, away_team_id,
         CAST(home_pts > away_pts AS INTEGER) AS home_win, 'home' AS side, home_team_id AS team_id
  FROM final_games
  UNION ALL
  SELECT game_id, game_date, home_team_id, away_team_id,
         CAST(home_pts > away_pts AS INTEGER), 'away', away_team_id FROM final_games)"""

EXPANDING_FACTOR_MEANS_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + "," + FINAL_GAMES_CTE + "," + _SIDES_CTE + """,
_m AS (
  SELECT s.game_id, s.side, avg(l.efg_pct) AS efg_pct, avg(l.tov_pct) AS tov_pct,
         avg(l.orb_pct) AS orb_pct, avg(l.ft_rate) AS ft_rate
  FROM _sides s LEFT JOIN current_team_box l
    ON l.team_id = s.team_id AND l.game_date < s.game_date
  GROUP BY ALL)
SELECT f.game_id, f.game_date, f.home_team_id, f.away_team_id,
       CAST(f.home_pts > f.away_pts AS INTEGER) AS home_win,
       h.efg_pct AS home_efg_pct, h.tov_pct AS home_tov_pct, h.orb_pct AS home_orb_pct,
       h.ft_rate AS home_ft_rate, a.efg_pct AS away_efg_pct, a.tov_pct AS away_tov_pct,
       a.orb_pct AS away_orb_pct, a.ft_rate AS away_ft_rate
FROM final_games f JOIN _m h ON h.game_id = f.game_id AND h.side = 'home'
JOIN _m a ON a.game_id = f.game_id AND a.side = 'away'
"""

# Each side's ten latest team lines dated strictly before the game, ranked
# newest first and pivoted by rank; a side short of ten complete lines drops
# the game.
_STORED_PIVOT = ",\n         ".join(
    f"max(CASE WHEN _r = {k} THEN {c} END) AS {c}_{k}" for c in STORED_FACTORS for k in _LAGS)
_STORED_COLUMNS = [f"{s}_{c}_{k}" for s in ("home", "away") for c in STORED_FACTORS
                   for k in _LAGS]

STORED_FACTOR_LAG_MATRIX_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + "," + FINAL_GAMES_CTE + "," \
    + _SIDES_CTE + """,
_ranked AS (
  SELECT s.game_id, s.side, l.efg_pct, l.tov_pct, l.orb_pct, l.ft_rate,
         row_number() OVER (PARTITION BY s.game_id, s.side
                            ORDER BY l.game_date DESC, l.game_id DESC) AS _r
  FROM _sides s JOIN current_team_box l
    ON l.team_id = s.team_id AND l.game_date < s.game_date),
_lags AS (
  SELECT game_id, side,
         """ + _STORED_PIVOT + """
  FROM _ranked WHERE _r <= 10 GROUP BY game_id, side),
_matrix AS (
  SELECT f.game_id, f.game_date, f.home_team_id, f.away_team_id,
         CAST(f.home_pts > f.away_pts AS INTEGER) AS home_win,
         """ + ",\n         ".join(
    f"{'h' if c.startswith('home') else 'a'}.{c.split('_', 1)[1]} AS {c}"
    for c in _STORED_COLUMNS) + """
  FROM final_games f
  JOIN _lags h ON h.game_id = f.game_id AND h.side = 'home'
  JOIN _lags a ON a.game_id = f.game_id AND a.side = 'away')
SELECT * FROM _matrix
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _STORED_COLUMNS) + "\n"

PREVIOUS_GAME_FEATURES_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + "," + FINAL_GAMES_CTE + "," + _SIDES_CTE + """,
_prev AS (
  SELECT s.game_id, s.side, s.team_id,
         (SELECT p.game_id FROM _sides p
          WHERE p.team_id = s.team_id AND p.game_date < s.game_date
          ORDER BY p.game_date DESC, p.game_id DESC LIMIT 1) AS prev_game_id
  FROM _sides s),
_stats AS (
  SELECT p.game_id, p.side, CAST(l.pts AS DOUBLE) AS pts, l.fg_pct, l.fg3_pct, l.ft_pct,
         CAST(l.ast AS DOUBLE) AS ast, CAST(l.stl AS DOUBLE) AS stl, l.ortg, l.ts_pct,
         CAST(l.blk AS DOUBLE) AS blk, l.drtg, l.drb_pct, l.efg_pct, l.tov_pct
  FROM _prev p JOIN current_team_box l
    ON l.game_id = p.prev_game_id AND l.team_id = p.team_id)
SELECT f.game_id, f.game_date, f.home_team_id, f.away_team_id,
       CAST(f.home_pts > f.away_pts AS INTEGER) AS home_win,
       h.pts AS home_pts, h.fg_pct AS home_fg_pct, h.fg3_pct AS home_fg3_pct,
       h.ft_pct AS home_ft_pct, h.ast AS home_ast, h.stl AS home_stl, h.ortg AS home_ortg,
       h.ts_pct AS home_ts_pct, h.blk AS home_blk, h.drtg AS home_drtg,
       h.drb_pct AS home_drb_pct, h.efg_pct AS home_efg_pct, h.tov_pct AS home_tov_pct,
       a.pts AS away_pts, a.fg_pct AS away_fg_pct, a.fg3_pct AS away_fg3_pct,
       a.ft_pct AS away_ft_pct, a.ast AS away_ast, a.stl AS away_stl, a.ortg AS away_ortg,
       a.ts_pct AS away_ts_pct, a.blk AS away_blk, a.drtg AS away_drtg,
       a.drb_pct AS away_drb_pct, a.efg_pct AS away_efg_pct, a.tov_pct AS away_tov_pct
FROM final_games f JOIN _stats h ON h.game_id = f.game_id AND h.side = 'home'
JOIN _stats a ON a.game_id = f.game_id AND a.side = 'away'
"""
