"""Money-line workload: team form, matchup features, splits and the
home-win classifier.

Team form is a set of trailing windows over each team's current lines; the
two lines of a game are folded into one matchup row; splits are computed
from bounded summaries (a minimum date and an exact date quantile whose
distinct values are calendar days); the classifier is an MLlib pipeline
whose first stage imputes and standardises with training statistics, so the
model, the scaler and the feature list are stored and reloaded together.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import is_home_from_matchup, weekday_monday0
from courtline.operators.history import previous_rows
from courtline.operators.ordering import scalar_row
from courtline.operators.pairing import pair_sides
from courtline.plans import diagnostics
from courtline.plans.cleaning import (CURRENT_TEAM_BOX_CTE, FINAL_GAMES_CTE,
                                      TEAM_GAMES_CTE, current_team_box,
                                      current_team_lines, final_games, written_team_games)
from courtline.plans.stored import input_version, model_path, store_model, stored_rows, written
from courtline.session import new_run_dir
from courtline.sources.tables import LeagueTables

ORDER = ["game_date", "game_id"]
FORM_STATS = ["pts", "fg_pct", "fg3_pct", "ft_pct", "trb", "ast", "stl", "blk", "tov"]
SIDE_FEATURES = [f"{s}_roll" for s in FORM_STATS] + ["win_rate_roll", "rest_days"]
DIFF_STATS = ["pts", "fg_pct", "fg3_pct", "trb", "ast", "win_rate"]
FEATURES = ([f"home_{c}" for c in SIDE_FEATURES] + [f"away_{c}" for c in SIDE_FEATURES]
            + [f"{s}_diff" for s in DIFF_STATS] + ["rest_advantage", "month", "day_of_week"])
# Priors for a team with no earlier game: points, shooting rates, rebounds,
# assists, steals, blocks, turnovers, then the win rate.
FORM_PRIORS = {"pts": 100.0, "fg_pct": 0.45, "fg3_pct": 0.35, "ft_pct": 0.75,
               "trb": 45.0, "ast": 25.0, "stl": 7.0, "blk": 5.0, "tov": 15.0,
               "win_rate": 0.5}
FIRST_REST_DAYS = 3


def trailing_team_form(lines: DataFrame, n: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Per team line: means of nine statistics and the win share over the
    team's previous ``n`` lines, days of rest (3 for the first line), and the
    line's own columns named in ``keep``."""
    w = previous_rows(["team_id"], ORDER, n)
    won = F.when(F.col("wl") == "W", 1.0).otherwise(0.0)
    prev_date = F.lag("game_date").over(Window.partitionBy("team_id").orderBy(*ORDER))
    return lines.select(
        "game_id", "team_id", "game_date", *keep,
        *[F.avg(s).over(w).alias(f"{s}_roll") for s in FORM_STATS],
        F.avg(won).over(w).alias("win_rate_roll"),
        F.coalesce(F.datediff("game_date", prev_date),
                   F.lit(FIRST_REST_DAYS)).cast("int").alias("rest_days"))


def _with_calendar_and_diffs(df: DataFrame, date_col: str) -> DataFrame:
    diffs = [(F.col(f"home_{s}_roll") - F.col(f"away_{s}_roll")).alias(f"{s}_diff")
             for s in DIFF_STATS]
    return df.select(
        "*", *diffs,
        (F.col("home_rest_days") - F.col("away_rest_days")).cast("int").alias("rest_advantage"),
        F.month(date_col).alias("month"),
        weekday_monday0(F.col(date_col)).alias("day_of_week"))


def moneyline_features(lines: DataFrame, n: int = 10) -> DataFrame:
    """One row per game with exactly two current lines: both sides' form,
    home-minus-away differences, calendar features and the home-win label."""
    sides = trailing_team_form(lines, n, ["matchup", "wl"]) \
        .withColumn("is_home", is_home_from_matchup(F.col("matchup"))) \
        .withColumn("win", (F.col("wl") == "W").cast("int"))
    paired = pair_sides(sides, "game_id", "is_home", "team_id",
                        ["team_id", "win", *SIDE_FEATURES], keep=["game_date"])
    paired = paired.withColumn("home_win", F.coalesce(F.col("home_win"), F.lit(0)))
    out = _with_calendar_and_diffs(paired, "game_date")
    return out.select("game_id", "game_date", "home_team_id", "away_team_id",
                      "home_win", *FEATURES)


def warmup_date_split(features: DataFrame, warmup_days: int = 30,
                      q: float = 0.8) -> DataFrame:
    """Drop the first ``warmup_days`` of history (a global bound), then split
    at the exact ``q`` quantile of the remaining game dates."""
    first = scalar_row(features.agg(F.min("game_date").alias("d")))["d"]
    kept = features.filter(F.col("game_date") > F.date_add(F.lit(first), warmup_days))
    day = F.unix_date("game_date")
    cut = scalar_row(kept.agg(F.percentile(day, q).alias("c")))["c"]
    return kept.select("game_id", "game_date",
                       F.when(day < F.lit(cut), "train").otherwise("test").alias("split"),
                       F.lit(cut).cast("double").alias("cut_day"))


def approx_split_date(features: DataFrame, warmup_days: int = 30, q: float = 0.8,
                      accuracy: int = 10000) -> DataFrame:
    """The ``q`` quantile of game dates after the warm-up, from a mergeable
    sketch instead of a sort (rank error at most 1 / ``accuracy``)."""
    first = scalar_row(features.agg(F.min("game_date").alias("d")))["d"]
    kept = features.filter(F.col("game_date") > F.date_add(F.lit(first), warmup_days))
    return kept.agg(F.percentile_approx(F.unix_date("game_date"), q, accuracy)
                    .cast("double").alias("cut_day"))


def validation_split(train_rows: DataFrame, fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """A reproducible random share of games set aside for validation: the
    choice is a seeded hash of the game id, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("game_id")), F.lit(10000))
    return train_rows.select(
        "game_id", F.when(bucket < int(round(fraction * 10000)), "validation")
        .otherwise("train").alias("part"))


def training_statistics(train: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Per column: mean of non-null values and the population deviation of
    the mean-imputed column (a bounded summary brought to the driver)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"),
                 F.count(x).alias(f"n_{c}")]
    row = scalar_row(train.agg(F.count(F.lit(1)).alias("_rows"), *aggs))
    stats = {}
    for c in columns:
        mean, var, n = row[f"m_{c}"], row[f"v_{c}"], row[f"n_{c}"]
        sd = None if var is None else (var * n / row["_rows"]) ** 0.5
        stats[c] = (mean, sd)
    return stats


def standardizer_statement(stats: dict[str, tuple], suffix: str = "_z") -> str:
    """A SQL statement adding ``<feature>_z``: the feature imputed with its
    training mean and standardised (a constant feature gives 0)."""
    parts = []
    for c, (mean, sd) in stats.items():
        if mean is None:
            expr = "CAST(NULL AS DOUBLE)"
        elif not sd:
            expr = "0.0D"
        else:
            expr = f"(coalesce(CAST(`{c}` AS DOUBLE), ({mean!r}D)) - ({mean!r}D)) / ({sd!r}D)"
        parts.append(f"{expr} AS `{c}{suffix}`")
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


def standardized_features(features: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Long table (game_id, feature, z) of imputed, standardised features."""
    train = features.join(train_ids, "game_id", "left_semi")
    stats = training_statistics(train, FEATURES)
    z = SQLTransformer(statement=standardizer_statement(stats)).transform(
        features.select("game_id", *FEATURES))
    z = z.select("game_id", *[F.col(f"{c}_z").alias(c) for c in FEATURES])
    return z.unpivot(["game_id"], FEATURES, "feature", "z")


def moneyline_splits(features: DataFrame) -> DataFrame:
    """Per game: 'train', 'validation' or 'test' after the warm-up."""
    split = warmup_date_split(features)
    val = validation_split(split.filter(F.col("split") == "train"))
    return split.join(val, "game_id", "left").select(
        "game_id", F.coalesce("part", "split").alias("part"))


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """The number of rounds with the least loss (the fewest on a tie), and
    whether ``patience`` rounds in a row then failed to improve on it."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The same model with its first ``rounds`` trees only.

    Boosting adds trees one by one, so these are the trees that a fit of fewer
    rounds would have grown.
    """
    old = model._java_obj
    cut = SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        old.uid(), old.trees()[:rounds], old.treeWeights()[:rounds], old.numFeatures(), old.numClasses())
    return GBTClassificationModel(cut.copy(old.extractParamMap()))


def fit_moneyline_model(features: DataFrame, parts: DataFrame, seed: int = 42,
                        max_rounds: int = 300, min_leaf: int = 20,
                        patience: int = 20) -> PipelineModel:
    """Boosted trees on the 31 features: up to 300 rounds, depth 6, rate
    0.03, row and feature sampling 0.8, stopping after ``patience`` rounds
    without a lower validation loss and keeping the rounds up to the lowest.

    MLlib's own stop has no patience, so the losses of the rounds are read
    after a first, short fit, and after one of all rounds where the short one
    did not reach the stop; the trees after the best round are then cut off.
    MLlib cannot go on from a fit, so each further budget in between would grow
    all earlier trees again.  It has no leaf-weight penalty
    either, so a minimum of ``min_leaf`` games per leaf is the regulariser.
    Without validation games the training games' losses decide.
    The returned pipeline starts with the imputing scaler."""
    data = written(features.join(parts, "game_id").filter(F.col("part") != "test").select(
        (F.col("part") == "validation").alias("is_validation"), F.col("home_win").cast("double").alias("label"),
        *FEATURES), "moneyline-training")
    stats = training_statistics(data.filter(~F.col("is_validation")), FEATURES)
    scaler = Pipeline(stages=[
        SQLTransformer(statement=standardizer_statement(stats)),
        VectorAssembler(inputCols=[f"{c}_z" for c in FEATURES], outputCol="features"),
    ]).fit(data)
    ready = scaler.transform(data).select("is_validation", "label", "features").persist()
    train, validation = ready.filter(~F.col("is_validation")), ready.filter("is_validation")
    if validation.isEmpty():
        validation = train
    trees = GBTClassifier(maxDepth=6, stepSize=0.03, subsamplingRate=0.8,
                          featureSubsetStrategy="0.8", minInstancesPerNode=min_leaf,
                          seed=seed, labelCol="label")
    for budget in (min(4 * patience, max_rounds), max_rounds):
        model = trees.fit(train, {trees.maxIter: budget})
        rounds, stopped = best_round(model.evaluateEachIteration(validation), patience)
        if stopped or budget == max_rounds:
            break
    ready.unpersist()
    return PipelineModel([*scaler.stages, first_trees(model, rounds)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append p, the positive-class probability."""
    out = model.transform(df)
    return out.withColumn("p", vector_to_array("probability")[1])


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of the tables as they are now, which splits, fits and
    scores read several times."""
    return stored_rows(spark, "moneyline-table", _version(spark, root), lambda: _features(spark, root))


def _fitted(spark: SparkSession, root: str) -> PipelineModel:
    features = _stored_features(spark, root)
    return fit_moneyline_model(features, moneyline_splits(features))


def train_and_store(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """Train the money-line model, save it to a new folder and list it."""
    model = _fitted(spark, root)
    return model, store_model(spark, "moneyline", _version(spark, root), model)


def _version(spark: SparkSession, root: str) -> str:
    return input_version(spark, root, ["team_box", "game_schedule"])


def stored_model_path(spark: SparkSession, root: str) -> str:
    """Where the money-line model last trained on the tables as they are now
    lies, after training and storing it when there is none yet."""
    return model_path(spark, "moneyline", _version(spark, root), lambda: _fitted(spark, root))


def stored_model(spark: SparkSession, root: str) -> PipelineModel:
    return PipelineModel.load(stored_model_path(spark, root))


def scored_test_games(spark: SparkSession, root: str) -> DataFrame:
    """The stored model's test games with ``home_win``, ``p`` and ``prediction``,
    scored once for each stored model."""
    path = stored_model_path(spark, root)

    def build() -> DataFrame:
        features = _stored_features(spark, root)
        test = moneyline_splits(features).filter(F.col("part") == "test")
        scored = score(PipelineModel.load(path), features.join(test, "game_id", "left_semi"))
        return scored.select("game_id", "game_date", "home_win", "p",
                             (F.col("p") >= 0.5).cast("int").alias("prediction"))
    return stored_rows(spark, "moneyline-scores", path, build)


def outcome_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Games, home wins, accuracy of ``prediction``, area under the ROC curve
    and log loss, over all games or by group.

    The area is the share of pairs of a home win and a home loss in which the
    win has the higher ``p``, equal ones counting half.  Games are counted by
    score first, and running totals are taken over those counts.  Games
    without a score count as games only.
    """
    by, known = list(by), F.col("p").isNotNull()
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = F.when(known, -F.log(F.when(F.col("home_win") == 1, p).otherwise(1 - p)))
    right = (F.col("prediction") == F.col("home_win")).cast("long")
    per_score = scored.groupBy(*by, "p").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("home_win"), F.lit(0)).alias("_wins"),
        F.sum(right).alias("_right"), F.sum(loss).alias("_loss"))
    lower = Window.partitionBy(*by).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    losses = F.col("_n") - F.col("_wins")
    beaten = F.when(known, F.col("_wins") * (F.coalesce(F.sum(losses).over(lower), F.lit(0)) + losses / 2))
    games, wins = F.sum("_n"), F.sum("_wins")
    pairs = wins.cast("double") * (games - wins)
    return per_score.withColumn("_beaten", beaten).groupBy(*by).agg(
        F.coalesce(games, F.lit(0)).alias("games"), F.coalesce(wins, F.lit(0)).alias("home_wins"),
        (F.sum("_right") / games).alias("accuracy"),
        F.when(pairs > 0, F.sum("_beaten") / pairs).alias("auc"),
        (F.sum("_loss") / games).alias("log_loss"))


#: The tables behind a report's charts; each takes ``game_date``, ``y`` and ``p``.
REPORT_TABLES = {
    "roc_curve": diagnostics.roc_curve,
    "reliability_curve": diagnostics.reliability_curve,
    "score_histogram": diagnostics.score_histogram,
    "confusion_matrix": diagnostics.confusion_matrix,
    "threshold_sweep": diagnostics.threshold_sweep,
    "betting_backtest": diagnostics.betting_backtest,
    "expected_value_bins": diagnostics.expected_value_bins,
    "weekly_performance": diagnostics.weekly_performance,
}


def write_report_tables(scored: DataFrame, folder: str) -> None:
    """Write each of ``REPORT_TABLES`` to ``<folder>/<name>``."""
    rows = scored.select("game_date", F.col("home_win").alias("y"), "p")
    for name, table in REPORT_TABLES.items():
        table(rows).write.mode("errorifexists").parquet(f"{folder}/{name}")


def season_evaluation(features: DataFrame, seasons: DataFrame, warmup_days: int = 30,
                      parallelism: int = 3) -> DataFrame:
    """Evaluate the model season by season, each time trained on all games of
    the seasons before.

    ``seasons`` gives the ``season`` of a ``game_id``.  The feature table is
    written once by season, so each fit reads only earlier seasons, and a later
    season changes no earlier row.  Fits run side by side.  Where the earlier
    games have one outcome, nothing is trained and the scores are null.
    """
    spark = features.sparkSession
    first = scalar_row(features.agg(F.min("game_date").alias("d")))["d"]
    path = new_run_dir(spark, "moneyline-features")
    features.filter(F.col("game_date") > F.date_add(F.lit(first), warmup_days)) \
        .join(seasons, "game_id").write.mode("errorifexists").partitionBy("season").parquet(path)
    schema = features.withColumn("season", F.lit("")).schema
    table = spark.read.schema(schema).parquet(path)
    counts = {r["season"]: (r["games"], r["wins"]) for r in table.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.sum("home_win").alias("wins")).toLocalIterator()}
    ordered = sorted(counts)

    def evaluate(i: int) -> DataFrame:
        season = ordered[i]
        games, wins = (sum(counts[s][k] for s in ordered[:i]) for k in (0, 1))
        test = table.filter(F.col("season") == season)
        if 0 < wins < games:
            train = table.filter(F.col("season") < season)
            parts = validation_split(train)
            if parts.filter(F.col("part") == "train").isEmpty():
                parts = parts.withColumn("part", F.lit("train"))
            scored = score(fit_moneyline_model(train, parts), test)
        else:
            scored = test.withColumn("p", F.lit(None).cast("double"))
        scored = scored.select("home_win", "p", (F.col("p") >= 0.5).cast("int").alias("prediction"))
        report = new_run_dir(spark, "moneyline-seasons")
        outcome_report(scored).select(F.lit(season).alias("season"), F.lit(games).cast("long").alias("train_games"),
                                      "*").write.mode("errorifexists").parquet(report)
        return spark.read.parquet(report)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        reports = list(pool.map(evaluate, range(1, len(ordered))))
    empty = spark.createDataFrame([], "season string, train_games long, games long, home_wins long, "
                                      "accuracy double, auc double, log_loss double")
    for report in reports:
        empty = empty.union(report)
    return empty


def feature_importance(model: PipelineModel, top: int = 15) -> DataFrame:
    """The ``top`` features by the model's importance, normalised to sum 1
    over all features; ties broken by name."""
    spark = SparkSession.getActiveSession()
    names = [c[:-2] for c in model.stages[1].getInputCols()]
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    df = spark.createDataFrame([(n, float(v) / total) for n, v in zip(names, imp)],
                               "feature string, importance double")
    ranked = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("rank", "feature", "importance")


# ---------------------------------------------------------------- jobs

def _features(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return moneyline_features(current_team_lines(t.team_box, t.game_schedule))


def trailing_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return trailing_team_form(current_team_lines(t.team_box, t.game_schedule))


def moneyline_features_job(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def warmup_date_split_job(spark: SparkSession, root: str) -> DataFrame:
    return warmup_date_split(_features(spark, root))


def approx_split_date_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_split_date(_features(spark, root))


def validation_split_job(spark: SparkSession, root: str) -> DataFrame:
    split = warmup_date_split(_features(spark, root))
    return validation_split(split.filter(F.col("split") == "train"))


def standardized_features_job(spark: SparkSession, root: str) -> DataFrame:
    features = _features(spark, root)
    val = validation_split(warmup_date_split(features).filter(F.col("split") == "train"))
    return standardized_features(features, val.filter(F.col("part") == "train").select("game_id"))


def moneyline_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, store, reload and score the test games with the reloaded model."""
    train_and_store(spark, root)
    return scored_test_games(spark, root).drop("game_date")


def moneyline_model_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, log loss and area under the ROC curve on the test games."""
    scored = scored_test_games(spark, root)
    return diagnostics.classification_report(scored.select(F.col("home_win").alias("y"), "p"))


def moneyline_test_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the stored model on its test games; the tables behind the
    charts are written to ``moneyline-report`` below the shared work folder."""
    scored = scored_test_games(spark, root)
    write_report_tables(scored, new_run_dir(spark, "moneyline-report"))
    return outcome_report(scored)


def moneyline_season_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """The money-line model's figures in each season, trained on earlier ones."""
    games = final_games(LeagueTables(spark, root).game_schedule)
    return season_evaluation(_stored_features(spark, root), games.select("game_id", "season"))


def moneyline_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against actual home-win rates of the test games, in five bins."""
    scored = scored_test_games(spark, root)
    return diagnostics.calibration_table(scored.select(F.col("home_win").alias("y"), "p"))


def moneyline_feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_importance(stored_model(spark, root))


def recent_games(team_games: DataFrame, before: str = "2024-01-01",
                 n: int = 10) -> DataFrame:
    """Each team's ``n`` latest games before a date, newest first."""
    w = Window.partitionBy("team_id").orderBy(F.desc("game_date"), F.desc("game_id"))
    ranked = team_games.filter(F.col("game_date") < F.lit(before).cast("date")) \
        .withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "team_id", F.col("rank").cast("int"), "game_id", "game_date", "pts")


def recent_games_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_games(written_team_games(spark, root))


SUMMARY_STATS = ["pts", "fga", "fg_pct", "fg3_pct", "ft_pct", "trb", "ast", "stl",
                 "blk", "tov", "orb_pct", "efg_pct", "tov_pct", "ft_rate", "ortg",
                 "drtg", "pace"]


def team_stat_summary(lines: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of the main statistics,
    one aggregate pass, then one row per statistic."""
    aggs = []
    for s in SUMMARY_STATS:
        x = F.col(s).cast("double")
        aggs.append(F.struct(F.lit(s).alias("stat"), F.min(x).alias("min"),
                             F.max(x).alias("max"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("stddev")).alias(s))
    return lines.agg(*aggs).select(F.inline(F.array(*SUMMARY_STATS)))


def team_stat_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return team_stat_summary(current_team_box(LeagueTables(spark, root).team_box))


# ------------------------------------------------------------ reference SQL

TRAILING_TEAM_FORM_CTE = CURRENT_TEAM_BOX_CTE + "," + FINAL_GAMES_CTE + """,
_lines AS (
  SELECT l.*, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS _k
  FROM current_team_box l WHERE game_id IN (SELECT game_id FROM final_games)),
trailing_team_form AS (
  SELECT g.game_id, g.team_id, g.game_date,
    avg(h.pts) AS pts_roll, avg(h.fg_pct) AS fg_pct_roll, avg(h.fg3_pct) AS fg3_pct_roll,
    avg(h.ft_pct) AS ft_pct_roll, avg(h.trb) AS trb_roll, avg(h.ast) AS ast_roll,
    avg(h.stl) AS stl_roll, avg(h.blk) AS blk_roll, avg(h.tov) AS tov_roll,
    avg(CASE WHEN h.wl = 'W' THEN 1.0 WHEN h.game_id IS NOT NULL THEN 0.0 END) AS win_rate_roll,
    CAST(coalesce(g.game_date - (SELECT p.game_date FROM _lines p
                                 WHERE p.team_id = g.team_id AND p._k = g._k - 1), 3) AS INTEGER) AS rest_days
  FROM _lines g LEFT JOIN _lines h ON h.team_id = g.team_id AND h._k BETWEEN g._k - 10 AND g._k - 1
  GROUP BY g.game_id, g.team_id, g.game_date, g._k)"""

TRAILING_TEAM_FORM_SQL = "WITH " + TRAILING_TEAM_FORM_CTE + "\nSELECT * FROM trailing_team_form"

MONEYLINE_FEATURES_CTE = TRAILING_TEAM_FORM_CTE + """,
_ml_sides AS (
  SELECT f.*, CASE WHEN l.matchup LIKE '%@%' THEN 0 ELSE 1 END AS is_home,
         CASE WHEN l.wl = 'W' THEN 1 ELSE 0 END AS win,
         count(*) OVER (PARTITION BY f.game_id) AS _n
  FROM trailing_team_form f JOIN _lines l USING (game_id, team_id)),
moneyline_features AS (
  SELECT h.game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
    h.win AS home_win,
    h.pts_roll AS home_pts_roll, h.fg_pct_roll AS home_fg_pct_roll,
    h.fg3_pct_roll AS home_fg3_pct_roll, h.ft_pct_roll AS home_ft_pct_roll,
    h.trb_roll AS home_trb_roll, h.ast_roll AS home_ast_roll, h.stl_roll AS home_stl_roll,
    h.blk_roll AS home_blk_roll, h.tov_roll AS home_tov_roll,
    h.win_rate_roll AS home_win_rate_roll, h.rest_days AS home_rest_days,
    a.pts_roll AS away_pts_roll, a.fg_pct_roll AS away_fg_pct_roll,
    a.fg3_pct_roll AS away_fg3_pct_roll, a.ft_pct_roll AS away_ft_pct_roll,
    a.trb_roll AS away_trb_roll, a.ast_roll AS away_ast_roll, a.stl_roll AS away_stl_roll,
    a.blk_roll AS away_blk_roll, a.tov_roll AS away_tov_roll,
    a.win_rate_roll AS away_win_rate_roll, a.rest_days AS away_rest_days,
    h.pts_roll - a.pts_roll AS pts_diff, h.fg_pct_roll - a.fg_pct_roll AS fg_pct_diff,
    h.fg3_pct_roll - a.fg3_pct_roll AS fg3_pct_diff, h.trb_roll - a.trb_roll AS trb_diff,
    h.ast_roll - a.ast_roll AS ast_diff, h.win_rate_roll - a.win_rate_roll AS win_rate_diff,
    h.rest_days - a.rest_days AS rest_advantage,
    CAST(month(h.game_date) AS INTEGER) AS month,
    CAST(isodow(h.game_date) - 1 AS INTEGER) AS day_of_week
  FROM _ml_sides h JOIN _ml_sides a ON h.game_id = a.game_id AND h.team_id <> a.team_id
  WHERE h._n = 2 AND (h.is_home > a.is_home OR (h.is_home = a.is_home AND h.team_id < a.team_id)))"""

MONEYLINE_FEATURES_SQL = "WITH " + MONEYLINE_FEATURES_CTE + "\nSELECT * FROM moneyline_features"

WARMUP_DATE_SPLIT_SQL = "WITH " + MONEYLINE_FEATURES_CTE + """,
kept AS (SELECT * FROM moneyline_features
         WHERE game_date > (SELECT min(game_date) FROM moneyline_features) + INTERVAL 30 DAY),
cut AS (SELECT quantile_cont(epoch(game_date) / 86400, 0.8) AS c FROM kept)
SELECT game_id, game_date,
       CASE WHEN epoch(game_date) / 86400 < (SELECT c FROM cut) THEN 'train' ELSE 'test' END AS split,
       (SELECT c FROM cut) AS cut_day
FROM kept
"""

RECENT_GAMES_SQL = "WITH " + TEAM_GAMES_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS rank
      FROM team_games WHERE game_date < DATE '2024-01-01')
SELECT team_id, CAST(rank AS INTEGER) AS rank, game_id, game_date, pts FROM r WHERE rank <= 10
"""

TEAM_STAT_SUMMARY_SQL = "WITH " + CURRENT_TEAM_BOX_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS stat, min(CAST({s} AS DOUBLE)) AS min, max(CAST({s} AS DOUBLE)) AS max, "
    f"avg(CAST({s} AS DOUBLE)) AS mean, stddev_samp(CAST({s} AS DOUBLE)) AS stddev "
    f"FROM current_team_box" for s in SUMMARY_STATS)
