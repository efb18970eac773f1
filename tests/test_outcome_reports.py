"""Outcome reports against brute force, models cut to their best rounds, and
evaluations that later seasons must not touch."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import partial
from itertools import product

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from courtline.plans import moneyline as ml
from courtline.plans import stored


def test_outcome_report_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(g, rng.randrange(2), rng.choice([0.0, 1.0, 0.25, 0.5, 0.75, rng.random()])) for g in "ab" for _ in range(60)]
    rows += [("c", 1, 0.3), ("c", 1, 0.9), ("d", 0, None)]
    frame = spark.createDataFrame([(*r, None if r[2] is None else int(r[2] >= 0.5)) for r in rows],
                                  "model string, home_win int, p double, prediction int")
    got = {r["model"]: r for r in ml.outcome_report(frame, ["model"]).collect()}
    for g in "abc":
        own = [r for r in rows if r[0] == g]
        wins, losses = ([p for _, y, p in own if y == k] for k in (1, 0))
        assert (got[g]["games"], got[g]["home_wins"]) == (len(own), len(wins))
        assert got[g]["accuracy"] == pytest.approx(sum((p >= 0.5) == y for _, y, p in own) / len(own))
        pairs = [(a > b) + (a == b) / 2 for a, b in product(wins, losses)]
        assert got[g]["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        clipped = [(y, min(max(p, 1e-15), 1 - 1e-15)) for _, y, p in own]
        assert got[g]["log_loss"] == pytest.approx(-sum(math.log(p if y else 1 - p) for y, p in clipped) / len(own))
    assert tuple(got["d"]) == ("d", 1, 0, None, None, None)
    assert tuple(ml.outcome_report(frame.limit(0)).first()) == (0, 0, None, None, None)


def test_first_trees_score_like_a_shorter_fit(spark, tmp_path):
    rng = random.Random(2)
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(
        [(x, y, float(x + rng.random() > 1)) for x, y in ((rng.random(), rng.random()) for _ in range(300))],
        "a double, b double, label double")).cache()
    trees = GBTClassifier(maxDepth=3, subsamplingRate=0.8, seed=1)

    def scores(model):
        return [r[0] for r in model.transform(data).select(vector_to_array("probability")[1]).collect()]
    short, cut = trees.fit(data, {trees.maxIter: 4}), ml.first_trees(trees.fit(data, {trees.maxIter: 9}), 4)
    assert cut.getNumTrees == 4 and scores(cut) == scores(short)
    cut.save(str(tmp_path / "cut"))
    assert scores(type(cut).load(str(tmp_path / "cut"))) == scores(short)
    assert cut.featureImportances == short.featureImportances


def test_later_seasons_change_no_earlier_row(spark, monkeypatch):
    monkeypatch.setattr(ml, "fit_moneyline_model", partial(ml.fit_moneyline_model, max_rounds=3, min_leaf=3))
    rng = random.Random(3)

    def games(outcome):
        rows = []
        for season, year in enumerate((2001, 2002, 2003, 2004)):
            for i in range(40):
                x = [rng.random() for _ in ml.FEATURES]
                win = 1 if season == 0 else int(x[0] > 0.5) if season < 3 else outcome
                rows.append((f"{year}-{i}", dt.date(year, 1 + i // 4, 1 + i % 4), 1, 2, win, *x))
        return rows
    schema = "game_id string, game_date date, home_team_id long, away_team_id long, home_win int, " \
        + ", ".join(f"{c} double" for c in ml.FEATURES)
    first = games(1)
    changed = [r if r[0] < "2004" else (*r[:4], 0, *r[5:]) for r in first]
    results = []
    for rows in (first, changed):
        features = spark.createDataFrame(rows, schema)
        report = ml.season_evaluation(features, features.selectExpr("game_id", "substr(game_id, 1, 4) season"))
        results.append([tuple(r) for r in report.orderBy("season").collect()])
    a, b = results
    # The first games fall into the warm-up; the first season knows home wins only.
    before = sum(r[1] > dt.date(2001, 1, 31) for r in first if r[0] < "2002")
    assert a[0] == ("2002", before, 40, sum(r[4] for r in first if r[0][:4] == "2002"), None, None, None)
    assert a[:2] == b[:2] and a[1][1] == before + 40 and a[1][5] is not None
    assert a[2][2:4] == (40, 40) and b[2][2:4] == (40, 0) and a[2][5] is None


def test_rows_are_built_once_for_each_version(spark):
    built = []

    def build():
        built.append(1)
        return spark.range(len(built))
    counts = [stored.stored_rows(spark, "store-test", v, build).count() for v in ("a", "a", "b", "a")]
    assert counts == [1, 1, 2, 1]
