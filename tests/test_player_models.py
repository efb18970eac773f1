"""Player-points models: leak-free folds, model error against the rolling
baseline, PCA shares and the k-means archetype laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from courtline.plans import player_points as pp


@pytest.fixture(scope="module")
def features(spark, sf01):
    return pp.written_player_points_features(spark, sf01)


def test_folds_never_train_on_later_rows(features):
    n = features.count()
    b = n // 6
    folds = pp.time_series_folds(features).orderBy("fold").collect()
    assert [f.fold for f in folds] == [1, 2, 3, 4, 5]
    ordered = sorted((r.gameDate, r.gameId, r.personId)
                     for r in features.select(*pp.SPLIT_ORDER).collect())
    for f in folds:
        assert f.test_rows == b
        assert f.train_rows == n - (6 - f.fold) * b
        assert f.train_last_date <= f.test_first_date
        lo = n - (6 - f.fold) * b
        assert f.train_last_date == ordered[lo - 1][0]
        assert f.test_first_date == ordered[lo][0]


def test_split_is_first_three_quarters(features):
    n = features.count()
    assert features.filter("train").count() == int(0.75 * n)
    last_train = features.filter("train").agg(F.max("gameDate")).first()[0]
    first_test = features.filter("NOT train").agg(F.min("gameDate")).first()[0]
    assert last_train <= first_test


def test_feature_rows_are_the_forecastable_lines(features, spark, sf01):
    _, lines, _ = pp._inputs(spark, sf01)
    form = pp.player_form(lines).select("gameId", "personId", "points_rolling")
    expect = lines.select("gameId", "personId", "points").join(form, ["gameId", "personId"]) \
        .filter("points IS NOT NULL AND points_rolling IS NOT NULL")
    got = features.select("gameId", "personId")
    assert got.count() == got.distinct().count() == expect.count()
    assert got.subtract(expect.select("gameId", "personId")).count() == 0
    cols = pp.feature_columns(features)
    assert len(cols) == 100 and {"rest_days", "home"} <= set(cols)
