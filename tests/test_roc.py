"""The ROC curve against a brute-force trapezoid, on small scored rows built
here: tied scores, scores spread over many buckets, one class only, empty."""

from __future__ import annotations

import random

import pytest

from courtline.plans.diagnostics import roc_curve

EXAMPLE = [(0, .125), (0, .25), (1, .5), (1, .5), (0, .625), (1, .75), (0, .75), (1, .875)]


def _brute(rows):
    n_pos = sum(y for y, _ in rows)
    n_neg = len(rows) - n_pos
    if not n_pos or not n_neg:
        return None, None
    pts = [(None, 0.0, 0.0)]
    for t in sorted({p for _, p in rows}, reverse=True):
        pts.append((t, sum(1 - y for y, p in rows if p >= t) / n_neg,
                    sum(y for y, p in rows if p >= t) / n_pos))
    auc = sum((b[1] - a[1]) * (b[2] + a[2]) / 2 for a, b in zip(pts, pts[1:]))
    return pts, auc


def _curve(spark, rows):
    df = spark.createDataFrame(rows, "y int, p double")
    got = roc_curve(df).collect()
    return sorted(got, key=lambda r: (r.threshold is not None, -(r.threshold or 0)))


def test_example_area(spark):
    got = _curve(spark, EXAMPLE)
    assert got[0].auc == pytest.approx(0.71875)
    assert {r.auc for r in got} == {got[0].auc}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 1), round(rnd.random(), rnd.choice([1, 3, 6])))
            for _ in range(300)] + [(1, 1.0), (0, 0.0)]
    pts, auc = _brute(rows)
    got = _curve(spark, rows)
    assert len(got) == len(pts)
    for g, (t, fpr, tpr) in zip(got, pts):
        assert g.threshold == t
        assert g.fpr == pytest.approx(fpr) and g.tpr == pytest.approx(tpr)
        assert g.auc == pytest.approx(auc)


def test_one_class_gives_nulls(spark):
    got = _curve(spark, [(1, 0.2), (1, 0.7), (1, 0.7)])
    assert len(got) == 3
    assert all(r.fpr is None and r.tpr is None and r.auc is None for r in got)


def test_empty_input_gives_the_origin_only(spark):
    df = spark.createDataFrame([], "y int, p double")
    got = roc_curve(df).collect()
    assert [(r.threshold, r.fpr, r.tpr, r.auc) for r in got] == [(None, None, None, None)]
