"""Money-line preparation against brute-force pandas versions: imputation
and standardisation with training statistics, and the seeded validation
share, on the real tables and on rows built here with a constant feature, an
all-missing feature and scattered nulls."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline.plans import moneyline as ml


def _brute_z(features: pd.DataFrame, train_ids: set) -> dict[tuple, float | None]:
    train = features[features["game_id"].isin(train_ids)]
    out = {}
    for c in ml.FEATURES:
        x = features[c].astype("float64")
        t = train[c].astype("float64")
        mean = t.mean() if t.notna().any() else None
        if mean is None:
            z = pd.Series([None] * len(x), index=x.index)
        else:
            filled_t = t.fillna(mean)
            sd = math.sqrt(((filled_t - mean) ** 2).mean()) if len(filled_t) else 0.0
            filled = x.fillna(mean)
            z = (filled - mean) / sd if sd else filled * 0.0
        for g, v in zip(features["game_id"], z):
            out[(g, c)] = None if v is None or pd.isna(v) else float(v)
    return out


def _assert_close(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] is not None and abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standardized_features_match_pandas(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    features = ml._features(spark, root)
    val = ml.validation_split(
        ml.warmup_date_split(features).filter(F.col("split") == "train"))
    train_ids = {r.game_id for r in val.filter(F.col("part") == "train").collect()}
    got = {(r.game_id, r.feature): r.z
           for r in ml.standardized_features_job(spark, root).collect()}
    want = _brute_z(features.select("game_id", *ml.FEATURES).toPandas(), train_ids)
    _assert_close(got, want)


def test_standardized_features_on_built_rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        row = {"game_id": f"g{i:03d}"}
        for j, c in enumerate(ml.FEATURES):
            if j == 0:
                row[c] = 4.0                      # constant: z is 0
            elif j == 1:
                row[c] = None                     # never observed: z is null
            elif j == 2:
                row[c] = None if i < 50 else 1.5  # missing in every training row
            else:
                row[c] = None if rnd.random() < 0.15 else rnd.gauss(j, 3.0)
        rows.append(row)
    pdf = pd.DataFrame(rows)
    schema = "game_id string, " + ", ".join(f"`{c}` double" for c in ml.FEATURES)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), schema)
    train_ids = {f"g{i:03d}" for i in range(0, 50)}
    ids = spark.createDataFrame([(g,) for g in sorted(train_ids)], "game_id string")
    got = {(r.game_id, r.feature): r.z
           for r in ml.standardized_features(df, ids).collect()}
    _assert_close(got, _brute_z(pdf, train_ids))
    assert all(got[(f"g{i:03d}", ml.FEATURES[0])] == 0.0 for i in range(60))


def test_validation_split_ignores_partitioning(spark, sf01):
    features = ml._features(spark, sf01)
    train = ml.warmup_date_split(features).filter(F.col("split") == "train")
    a = {(r.game_id, r.part) for r in ml.validation_split(train).collect()}
    b = {(r.game_id, r.part) for r in ml.validation_split(train.repartition(7)).collect()}
    assert a == b
    share = sum(p == "validation" for _, p in a) / len(a)
    assert 0.1 < share < 0.3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_split_date_rank_error(spark, data_dir, folder):
    features = ml._features(spark, f"{data_dir}/{folder}")
    dates = [r.game_date for r in features.select("game_date").collect()]
    first = min(dates)
    days = sorted((d - pd.Timestamp(0).date()).days for d in dates
                  if (d - first).days > 30)
    cut = ml.approx_split_date(features).collect()[0].cut_day
    n = len(days)
    below = sum(d < cut for d in days)
    upto = sum(d <= cut for d in days)
    assert cut in days
    assert below <= 0.8 * n + 0.01 * n and upto >= 0.8 * n - 0.01 * n


def _auc(pairs: list[tuple[int, float]]) -> float:
    """Mann-Whitney area: the share of (win, loss) pairs ranked correctly,
    ties counting one half, from average ranks."""
    df = pd.DataFrame(pairs, columns=["y", "p"])
    df["r"] = df["p"].rank(method="average")
    pos, neg = int(df["y"].sum()), int((1 - df["y"]).sum())
    return (df.loc[df["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_moneyline_model_reloads_and_beats_chance(spark, sf01):
    from pyspark.ml import PipelineModel
    model, path = ml.train_and_store(spark, sf01)
    features = ml._features(spark, sf01)
    test = features.join(ml.moneyline_splits(features).filter(F.col("part") == "test"),
                         "game_id", "left_semi")
    fresh = {r.game_id: (r.home_win, r.p) for r in ml.score(model, test).collect()}
    loaded = {r.game_id: (r.home_win, r.p)
              for r in ml.score(PipelineModel.load(path), test).collect()}
    assert fresh == loaded and len(loaded) == test.count()
    ys = [y for y, _ in loaded.values()]
    acc = sum((p >= 0.5) == (y == 1) for y, p in loaded.values()) / len(ys)
    majority = max(sum(ys), len(ys) - sum(ys)) / len(ys)
    assert all(0.0 <= p <= 1.0 for _, p in loaded.values())
    assert acc > majority - 0.01
    assert _auc(list(loaded.values())) > 0.55

    report = ml.moneyline_model_report_job(spark, sf01).first()
    assert (report["rows"], report["accuracy"]) == (len(ys), pytest.approx(acc))
    assert report["auc"] == pytest.approx(_auc(list(loaded.values())))
    assert sum(r["count"] for r in ml.moneyline_calibration_job(spark, sf01).collect()) == len(ys)

    top = ml.feature_importance(PipelineModel.load(path)).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 16))
    assert len({r.feature for r in top}) == 15 and {r.feature for r in top} <= set(ml.FEATURES)
    imp = [r.importance for r in top]
    assert all(v >= 0 for v in imp) and imp == sorted(imp, reverse=True)
    assert sum(imp) <= 1.0 + 1e-9


def test_best_round_waits_before_it_stops():
    assert ml.best_round([5, 4, 4.5, 4.4, 3, 3, 3.1], 3) == (5, False)
    assert ml.best_round([5, 4, 4.5, 4.4, 4, 3], 3) == (2, True)
    assert ml.best_round([5], 3) == (1, False)


def test_long_fits_grow_their_trees_twice_at_most(spark, monkeypatch):
    rows = spark.range(60).select(
        F.col("id").cast("string").alias("game_id"), (F.col("id") % 2).cast("int").alias("home_win"),
        *[(F.hash("id", F.lit(c)) % 100).alias(c) for c in ml.FEATURES])
    parts = rows.select("game_id", F.when(F.col("game_id") < "3", "train").otherwise("validation").alias("part"))
    grown = []

    def never_stops(losses, patience):
        grown.append(len(losses))
        return len(losses), False
    monkeypatch.setattr(ml, "best_round", never_stops)
    model = ml.fit_moneyline_model(rows, parts, max_rounds=16, patience=1)
    assert grown == [4, 16] and model.stages[-1].getNumTrees == 16
