"""Diagnostics of probability forecasts: accuracy, loss, curves, bins,
thresholds, betting results and weekly performance.

Input is a scored table with a 0/1 label ``y`` and a probability ``p``.
Every report first reduces the rows to a small histogram (per score, per
bin or per threshold index) with a partially aggregated ``groupBy``; only
that histogram, whose size is bounded by the number of bins or thresholds,
is ever ordered or windowed.  Threshold grids are built from integers
(k / 100), and a row's place in a grid is found by comparing ``p`` with the
grid values themselves, so bin edges never drift with floating point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import (american_odds_away, american_odds_home,
                                 clipped_log_loss)
from courtline.operators.ordering import scalar_row
from courtline.plans.cleaning import written_team_games
from courtline.plans.four_factors import (POOLED_FOUR_FACTORS_CTE,
                                          pooled_four_factors)

# Payout of a winning -110 bet per unit staked, and the stake per bet.
WIN_PAYOUT = 100.0 / 110.0
STAKE = 100.0


def baseline_scored_games(pooled: DataFrame) -> DataFrame:
    """A closed-form stand-in score from pooled shooting:
    p = round(clip(0.5 + 2 (h_efg - a_efg), 0, 1), 3)."""
    rows = pooled.filter(F.col("h_efg").isNotNull() & F.col("a_efg").isNotNull())
    raw = F.lit(0.5) + F.lit(2.0) * (F.col("h_efg") - F.col("a_efg"))
    p = F.round(F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)), 3)
    return rows.select("game_id", "game_date", F.col("home_win").alias("y"), p.alias("p"))


def _grid(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _bin_by_edges(p: Column, edges: Sequence[float], right_closed: bool = False) -> Column:
    """1 + the number of inner edges that ``p`` has passed."""
    passed = [(p > F.lit(e)) if right_closed else (p >= F.lit(e)) for e in edges]
    total = F.lit(1)
    for c in passed:
        total = total + c.cast("int")
    return total


def accuracy_log_loss(scored: DataFrame) -> DataFrame:
    """Rows, accuracy at p >= 0.5, accuracy at p > 0.5 and clipped log loss."""
    y = F.col("y")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(((F.col("p") >= 0.5).cast("int") == y).cast("double")).alias("accuracy"),
        F.avg(((F.col("p") > 0.5).cast("int") == y).cast("double")).alias("accuracy_strict"),
        F.avg(clipped_log_loss(F.col("p"), y)).alias("log_loss"))


# Score buckets for the running totals of the ROC curve: running sums are
# taken over this many buckets (a small table) and then inside each bucket.
ROC_BUCKETS = 4096


def roc_curve(scored: DataFrame) -> DataFrame:
    """One point per distinct score (descending) plus the origin, and the
    trapezoid area under the curve on every row.

    Counts are taken per distinct score, then per score bucket; running
    totals run over the bucket table and then inside each bucket, so no
    single task sees every distinct score.  With cumulative counts the
    trapezoid of score i is ``neg_i * (2 tp_i - pos_i) / (2 n_neg n_pos)``,
    so the area is a plain sum.
    """
    bucket = F.coalesce(F.least(F.greatest(F.floor(F.col("p") * ROC_BUCKETS), F.lit(0)),
                                F.lit(ROC_BUCKETS)), F.lit(-1)).cast("int")
    per_score = scored.groupBy("p").agg(
        F.sum("y").alias("pos"), F.sum(F.lit(1) - F.col("y")).alias("neg")) \
        .withColumn("_b", bucket)
    hist = per_score.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(
        "_b", F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("_bp").over(Window.partitionBy()).alias("n_pos"),
        F.sum("_bn").over(Window.partitionBy()).alias("n_neg"))
    # At most ROC_BUCKETS + 2 rows, whatever the input size.
    within = Window.partitionBy("_b").orderBy(F.desc("p")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    pts = per_score.join(F.broadcast(offsets), "_b").select(
        "_b", F.col("p").alias("threshold"), "pos", "neg", "n_pos", "n_neg",
        (F.col("_on") + F.sum("neg").over(within)).alias("fp"),
        (F.col("_op") + F.sum("pos").over(within)).alias("tp"))
    area = pts.groupBy("_b").agg(
        F.sum(F.col("neg").cast("double") * (F.lit(2) * F.col("tp") - F.col("pos"))).alias("_a"),
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"))
    area = area.select("_b", "n_pos", "n_neg",
                       F.sum("_a").over(Window.partitionBy()).alias("_area"))
    valid = (F.col("n_neg") > 0) & (F.col("n_pos") > 0)
    auc = F.when(valid, F.col("_area") / (F.lit(2.0) * F.col("n_neg") * F.col("n_pos")))
    curve = pts.drop("n_pos", "n_neg").join(F.broadcast(area), "_b").select(
        "threshold", F.when(valid, F.col("fp") / F.col("n_neg")).alias("fpr"),
        F.when(valid, F.col("tp") / F.col("n_pos")).alias("tpr"), auc.alias("auc"))
    summary = area.agg(F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"),
                       F.max("_area").alias("_area"))
    origin = summary.select(F.lit(None).cast("double").alias("threshold"),
                            F.when(valid, F.lit(0.0)).alias("fpr"),
                            F.when(valid, F.lit(0.0)).alias("tpr"), auc.alias("auc"))
    return origin.unionByName(curve)


def calibration_table(scored: DataFrame, bins: int = 5) -> DataFrame:
    """Mean p, win rate and count per [lo, hi) bin; the last bin is closed."""
    edges = [k / bins for k in range(1, bins)]
    b = _bin_by_edges(F.col("p"), edges)
    lo = F.element_at(_grid([k / bins for k in range(bins)]), F.col("bin"))
    hi = F.element_at(_grid([k / bins for k in range(1, bins + 1)]), F.col("bin"))
    agg = scored.groupBy(b.alias("bin")).agg(
        F.avg("p").alias("mean_p"), F.avg("y").alias("win_rate"),
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                      "mean_p", "win_rate", "count")


def reliability_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Uniform right-closed bins ((i-1)/n, i/n] (0 falls in bin 1) with the
    gap between observed rate and mean prediction."""
    edges = [k / bins for k in range(1, bins)]
    b = _bin_by_edges(F.col("p"), edges, right_closed=True)
    agg = scored.groupBy(b.alias("bin")).agg(
        F.avg("p").alias("mean_p"), F.avg("y").alias("frac_pos"),
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("bin").cast("int"), "mean_p", "frac_pos", "count",
                      (F.col("frac_pos") - F.col("mean_p")).alias("gap"))


def score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Density of scores per class in ``bins`` bins over the class's own
    range; every (class, bin) appears, empty bins with count 0."""
    ranges = scored.groupBy("y").agg(F.min("p").alias("lo"), F.max("p").alias("hi"),
                                     F.count(F.lit(1)).alias("rows"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("width", width)
    # Two rows, one per class: a bounded dimension joined to every score.
    rows = scored.join(F.broadcast(ranges), "y")

    def edge(k: Column) -> Column:
        return F.col("lo") + (k - F.lit(1)) * F.col("width")
    guess = F.floor((F.col("p") - F.col("lo")) / F.col("width")).cast("int") + F.lit(1)
    rows = rows.withColumn("_g", F.when(F.col("width") > 0, guess).otherwise(F.lit(1)))
    fixed = F.when(F.col("width") <= 0, F.lit(1)) \
        .when(F.col("p") < edge(F.col("_g")), F.col("_g") - 1) \
        .when(F.col("p") >= edge(F.col("_g") + 1), F.col("_g") + 1) \
        .otherwise(F.col("_g"))
    rows = rows.withColumn("bin", F.least(F.lit(bins), F.greatest(F.lit(1), fixed)))
    counts = rows.groupBy("y", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("y", "lo", "width", "rows",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["y", "bin"], "left").fillna(0, subset=["count"])
    density = F.when(F.col("width") > 0,
                     F.col("count") / (F.col("rows") * F.col("width")))
    return out.select(F.col("y").cast("int"), F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lo_edge"),
                      F.col("count").cast("long"), density.alias("density"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The four cells of actual against predicted at p >= threshold."""
    pred = (F.col("p") >= threshold).cast("int")
    y = F.col("y")
    c = scored.agg(*[F.count_if((y == a) & (pred == b)).alias(f"c{a}{b}")
                     for a in (0, 1) for b in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"),
                               F.col(f"c{a}{b}").alias("count"),
                               (F.col(f"c{a}0") + F.col(f"c{a}1")).alias("_rows"))
                      for a in (0, 1) for b in (0, 1)])
    out = c.select(F.inline(cells))
    return out.select("actual", "predicted", "count",
                      F.when(F.col("_rows") > 0, F.col("count") / F.col("_rows")).alias("share"))


def threshold_counts(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Per threshold t: rows with p >= t, positives among them, all rows and
    all positives.  Rows are first reduced to a histogram of how many grid
    thresholds they reach, which is then spread over the grid."""
    grid = _grid(thresholds)
    reached = F.size(F.filter(grid, lambda t: F.col("p") >= t))
    hist = scored.groupBy(reached.alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_pos"))
    spread = hist.select(F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("idx"),
                         "_n", "_pos")
    per_idx = spread.groupBy("idx").agg(F.sum("_n").alias("predicted"),
                                        F.sum("_pos").alias("true_pos"))
    # Every row reaches index 0, which therefore holds the totals.
    g = scored.sparkSession.createDataFrame(list(enumerate([None, *map(float, thresholds)])),
                                            "idx int, threshold double")
    out = g.join(per_idx, "idx", "left").fillna(0, subset=["predicted", "true_pos"])

    def of_all(c: str) -> Column:
        return F.max(F.when(F.col("idx") == 0, F.col(c))).over(Window.partitionBy())
    return out.select("idx", "threshold", F.col("predicted").cast("long").alias("predicted"),
                      F.col("true_pos").cast("long").alias("true_pos"),
                      of_all("predicted").cast("long").alias("total"),
                      of_all("true_pos").cast("long").alias("positives")) \
        .filter(F.col("idx") > 0).drop("idx")


def threshold_sweep(scored: DataFrame, lo: int = 30, hi: int = 79) -> DataFrame:
    """Accuracy, precision and recall at thresholds k / 100, k = lo..hi, and
    the best threshold by accuracy (ties to the lowest)."""
    c = threshold_counts(scored, [k / 100 for k in range(lo, hi + 1)])
    tp, pp = F.col("true_pos"), F.col("predicted")
    tn = F.col("total") - F.col("positives") - (pp - tp)
    acc = F.when(F.col("total") > 0, (tp + tn) / F.col("total")).otherwise(0.0)
    prec = F.when(pp > 0, tp / pp).otherwise(0.0)
    rec = F.when(F.col("positives") > 0, tp / F.col("positives")).otherwise(0.0)
    out = c.select("threshold", acc.alias("accuracy"), prec.alias("precision"),
                   rec.alias("recall"))
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), "threshold"))
    return out.withColumn("best", rank == 1)


def betting_backtest(scored: DataFrame, lo: int = 50, hi: int = 80) -> DataFrame:
    """Backing the home side at -110 for 100 whenever p >= k / 100."""
    c = threshold_counts(scored, [k / 100 for k in range(lo, hi + 1)])
    bets, wins = F.col("predicted"), F.col("true_pos")
    profit = wins * F.lit(STAKE * WIN_PAYOUT) - (bets - wins) * F.lit(STAKE)
    profit = F.when(bets > 0, profit).otherwise(0.0)
    roi = F.when(bets > 0, profit / (bets * F.lit(STAKE))).otherwise(0.0)
    return c.select("threshold", bets.alias("bets"), wins.alias("wins"),
                    profit.alias("profit"), roi.alias("roi"))


def expected_value_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Count, win rate and expected value of a -110 home bet per tenth of
    probability; all bins appear, empty ones with count 0."""
    edges = [k / bins for k in range(1, bins)]
    b = _bin_by_edges(F.col("p"), edges)
    agg = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"),
                                             F.avg("y").alias("win_rate"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(k + 1, k / bins) for k in range(bins)], "bin int, lo double")
    out = grid.join(agg, "bin", "left").fillna(0, subset=["count"])
    r = F.col("win_rate")
    ev = r * F.lit(WIN_PAYOUT) - (F.lit(1.0) - r)
    return out.select("bin", "lo", F.col("count").cast("long"), "win_rate", ev.alias("ev"),
                      F.coalesce(ev > 0, F.lit(False)).alias("positive"))


def weekly_performance(scored: DataFrame) -> DataFrame:
    """Weekly accuracy (weeks start on Monday) with a moving average over
    the week and up to three earlier weeks that have games."""
    week = F.trunc("game_date", "week")
    correct = ((F.col("p") >= 0.5).cast("int") == F.col("y")).cast("double")
    weekly = scored.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(correct).alias("accuracy"),
        F.avg("p").alias("mean_p"))
    w = Window.orderBy("week").rowsBetween(-3, 0)
    return weekly.withColumn("moving_accuracy", F.avg("accuracy").over(w))


def american_odds(scored: DataFrame) -> DataFrame:
    p = F.col("p")
    return scored.select("game_id", "p", american_odds_home(p).alias("american_odds_home"),
                         american_odds_away(p).alias("american_odds_away"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Accuracy at p >= 0.5, area under the ROC curve and log loss."""
    auc = scalar_row(roc_curve(scored).select("auc"))["auc"]
    return accuracy_log_loss(scored).select(
        "rows", "accuracy", "log_loss", F.lit(auc).cast("double").alias("auc"))


# ---------------------------------------------------------------- jobs

def scored_games(spark: SparkSession, root: str) -> DataFrame:
    return baseline_scored_games(pooled_four_factors(written_team_games(spark, root)))


def baseline_scored_games_job(spark, root):
    return scored_games(spark, root)


def accuracy_log_loss_job(spark, root):
    return accuracy_log_loss(scored_games(spark, root))


def roc_curve_job(spark, root):
    return roc_curve(scored_games(spark, root))


def calibration_table_job(spark, root):
    return calibration_table(scored_games(spark, root))


def reliability_curve_job(spark, root):
    return reliability_curve(scored_games(spark, root))


def score_histogram_job(spark, root):
    return score_histogram(scored_games(spark, root))


def confusion_matrix_job(spark, root):
    return confusion_matrix(scored_games(spark, root))


def threshold_sweep_job(spark, root):
    return threshold_sweep(scored_games(spark, root))


def betting_backtest_job(spark, root):
    return betting_backtest(scored_games(spark, root))


def expected_value_bins_job(spark, root):
    return expected_value_bins(scored_games(spark, root))


def weekly_performance_job(spark, root):
    return weekly_performance(scored_games(spark, root))


def american_odds_job(spark, root):
    return american_odds(scored_games(spark, root))


# ------------------------------------------------------------ reference SQL

SCORED_CTE = POOLED_FOUR_FACTORS_CTE + """,
scored AS (
  SELECT game_id, game_date, home_win AS y,
         round(least(1.0, greatest(0.0, 0.5 + 2 * (h_efg - a_efg))), 3) AS p
  FROM pooled_four_factors WHERE h_efg IS NOT NULL AND a_efg IS NOT NULL)"""

BASELINE_SCORED_GAMES_SQL = "WITH " + SCORED_CTE + "\nSELECT * FROM scored"

ACCURACY_LOG_LOSS_SQL = "WITH " + SCORED_CTE + """
SELECT count(*) AS rows,
       avg(CASE WHEN (p >= 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN (p > 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS accuracy_strict,
       avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM scored
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_CTE + """,
cells AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)),
c AS (SELECT c.actual, c.predicted,
             (SELECT count(*) FROM scored s WHERE s.y = c.actual AND (s.p >= 0.5)::INT = c.predicted) AS count,
             (SELECT count(*) FROM scored s WHERE s.y = c.actual) AS n
      FROM cells c)
SELECT actual, predicted, count, CASE WHEN n > 0 THEN count / n END AS share FROM c
"""

CALIBRATION_TABLE_SQL = "WITH " + SCORED_CTE + """,
b AS (SELECT *, 1 + (p >= 0.2)::INT + (p >= 0.4)::INT + (p >= 0.6)::INT + (p >= 0.8)::INT AS bin FROM scored)
SELECT bin, ([0.0, 0.2, 0.4, 0.6, 0.8]::DOUBLE[])[bin] AS lo, ([0.2, 0.4, 0.6, 0.8, 1.0]::DOUBLE[])[bin] AS hi,
       avg(p) AS mean_p, avg(y) AS win_rate, count(*) AS count
FROM b GROUP BY bin
"""

RELIABILITY_CURVE_SQL = "WITH " + SCORED_CTE + """,
b AS (SELECT *, 1 + (p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT
                  + (p > 0.5)::INT + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT
                  + (p > 0.9)::INT AS bin FROM scored)
SELECT bin, avg(p) AS mean_p, avg(y) AS frac_pos, count(*) AS count, avg(y) - avg(p) AS gap
FROM b GROUP BY bin
"""

EXPECTED_VALUE_BINS_SQL = "WITH " + SCORED_CTE + """,
b AS (SELECT *, 1 + (p >= 0.1)::INT + (p >= 0.2)::INT + (p >= 0.3)::INT + (p >= 0.4)::INT
                  + (p >= 0.5)::INT + (p >= 0.6)::INT + (p >= 0.7)::INT + (p >= 0.8)::INT
                  + (p >= 0.9)::INT AS bin FROM scored),
g AS (SELECT range + 1 AS bin, range / 10 AS lo FROM range(10)),
a AS (SELECT bin, count(*) AS n, avg(y) AS r FROM b GROUP BY bin)
SELECT g.bin, g.lo, coalesce(a.n, 0) AS count, a.r AS win_rate,
       a.r * 100.0 / 110.0 - (1 - a.r) AS ev,
       coalesce(a.r * 100.0 / 110.0 - (1 - a.r) > 0, false) AS positive
FROM g LEFT JOIN a USING (bin)
"""

BETTING_BACKTEST_SQL = "WITH " + SCORED_CTE + """,
g AS (SELECT range / 100 AS threshold FROM range(50, 81)),
c AS (SELECT threshold, count(s.p) AS bets, coalesce(sum(s.y), 0) AS wins
      FROM g LEFT JOIN scored s ON s.p >= g.threshold GROUP BY threshold)
SELECT threshold, bets, wins,
       CASE WHEN bets > 0 THEN wins * 100.0 * 100.0 / 110.0 - (bets - wins) * 100.0 ELSE 0.0 END AS profit,
       CASE WHEN bets > 0 THEN (wins * 100.0 * 100.0 / 110.0 - (bets - wins) * 100.0) / (bets * 100.0)
            ELSE 0.0 END AS roi
FROM c
"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + """,
g AS (SELECT range / 100 AS threshold FROM range(30, 80)),
c AS (SELECT threshold,
             (SELECT count(*) FROM scored) AS total,
             (SELECT sum(y) FROM scored) AS positives,
             count(s.p) AS pp, coalesce(sum(s.y), 0) AS tp
      FROM g LEFT JOIN scored s ON s.p >= g.threshold GROUP BY threshold),
m AS (SELECT threshold,
             CASE WHEN total > 0 THEN (tp + (total - positives - (pp - tp))) / total ELSE 0.0 END AS accuracy,
             CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
             CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall
      FROM c)
SELECT *, row_number() OVER (ORDER BY accuracy DESC, threshold) = 1 AS best FROM m
"""

WEEKLY_PERFORMANCE_SQL = "WITH " + SCORED_CTE + """,
w AS (SELECT CAST(date_trunc('week', game_date) AS DATE) AS week, count(*) AS games,
             avg(CASE WHEN (p >= 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(p) AS mean_p FROM scored GROUP BY 1)
SELECT *, avg(accuracy) OVER (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS moving_accuracy
FROM w
"""

AMERICAN_ODDS_SQL = "WITH " + SCORED_CTE + """
SELECT game_id, p,
  CASE WHEN p <= 0 OR p >= 1 THEN NULL
       WHEN p > 0.5 THEN -CAST(trunc(p / (1 - p) * 100) AS BIGINT)
       ELSE CAST(trunc((1 - p) / p * 100) AS BIGINT) END AS american_odds_home,
  CASE WHEN p <= 0 OR p >= 1 THEN NULL
       WHEN p > 0.5 THEN CAST(trunc(p / (1 - p) * 100) AS BIGINT)
       ELSE -CAST(trunc((1 - p) / p * 100) AS BIGINT) END AS american_odds_away
FROM scored
"""

ROC_CURVE_SQL = "WITH " + SCORED_CTE + """,
d AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY p),
t AS (SELECT sum(pos) AS np, sum(neg) AS nn FROM d),
c AS (SELECT p AS threshold,
             sum(neg) OVER (ORDER BY p DESC) / (SELECT nn FROM t) AS fpr,
             sum(pos) OVER (ORDER BY p DESC) / (SELECT np FROM t) AS tpr FROM d
      UNION ALL SELECT NULL, 0.0, 0.0),
a AS (SELECT *, (fpr - lag(fpr) OVER (ORDER BY threshold DESC NULLS FIRST))
               * (tpr + lag(tpr) OVER (ORDER BY threshold DESC NULLS FIRST)) / 2 AS area FROM c)
SELECT threshold, fpr, tpr, sum(area) OVER () AS auc FROM a
"""

SCORE_HISTOGRAM_SQL = "WITH " + SCORED_CTE + """,
_ranges AS (
  SELECT y, min(p) AS lo, (max(p) - min(p)) / 30.0 AS width, count(*) AS n
  FROM scored GROUP BY y),
_grid AS (SELECT r.*, b.range AS bin FROM _ranges r, range(1, 31) b),
_counts AS (
  SELECT g.y, g.bin, g.lo, g.width, g.n, count(s.p) AS count
  FROM _grid g LEFT JOIN scored s ON s.y = g.y AND CASE
    WHEN g.width > 0 THEN s.p >= g.lo + (g.bin - 1) * g.width
                          AND (s.p < g.lo + g.bin * g.width OR g.bin = 30)
    ELSE g.bin = 1 END
  GROUP BY ALL)
SELECT y, bin, lo + (bin - 1) * width AS lo_edge, count,
       CASE WHEN width > 0 THEN count / (n * width) END AS density
FROM _counts
"""
