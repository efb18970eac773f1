"""Global ordinals and ordered splits against a brute-force sort, on rows
built here with one date holding most rows, ties and a lone game."""

from __future__ import annotations

import random

import pytest

from courtline.operators.ordering import with_head_flag, with_ordinal


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        day = 5 if rnd.random() < 0.6 else rnd.randrange(1, 12)
        game = rnd.randrange(1, 6) if day == 5 else rnd.randrange(1, 3)
        rows.append((f"2024-01-{day:02d}", f"g{day:02d}{game}", i, rnd.choice(["a", "b"])))
    rows.append(("2024-02-01", "g999", 10_000, "a"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_ordinal_is_the_sorted_position(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "d string, g string, p long, grp string")
    got = {r.p: (r.o, r.n) for r in with_ordinal(df, ["d", "g", "p"], "o", start=0,
                                                 total="n").collect()}
    expect = {r[2]: (i, len(rows)) for i, r in enumerate(sorted(rows))}
    assert got == expect
    two = {r.p: r.o for r in with_ordinal(df, ["d", "g"], "o").collect()}
    assert sorted(two.values()) == list(range(1, len(rows) + 1))
    one = with_ordinal(df, ["d"], "o").collect()
    assert sorted(r.o for r in one) == list(range(1, len(rows) + 1))


def test_rows_do_not_move_for_their_dates_offset(spark):
    """Rows without a date or game get no ordinal, and dated ones count after them."""
    rows = [*_rows(5), (None, "g0", 20_000, "a"), ("2024-01-05", None, 20_001, "a")]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        out = with_ordinal(spark.createDataFrame(rows, "d string, g string, p long, grp string"), ["d", "g", "p"], "o")
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = {r.p: r.o for r in out.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
    ranked = sorted(rows, key=lambda r: (r[0] or "", r[1] or "", r[2]))
    assert got == {r[2]: i for i, r in enumerate(ranked, 1) if r[0] and r[1]}


@pytest.mark.parametrize("fraction,rounding", [(0.8, "floor"), (0.75, "round"), (0.0, "floor"),
                                               (1.0, "floor"), (0.33, "floor")])
def test_head_flag_takes_the_first_rows(spark, fraction, rounding):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "d string, g string, p long, grp string")
    got = {r.p for r in with_head_flag(df, ["d", "g", "p"], fraction, "head",
                                       rounding=rounding).filter("head").collect()}
    k = int(fraction * len(rows)) if rounding == "floor" else round(fraction * len(rows))
    assert got == {r[2] for r in sorted(rows)[:k]}
    assert with_head_flag(df, ["d", "g", "p"], fraction, "head").count() == len(rows)


def test_head_flag_per_group(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "d string, g string, p long, grp string")
    got = {r.p for r in with_head_flag(df, ["d", "g", "p"], 0.5, "head",
                                       groups=["grp"]).filter("head").collect()}
    expect = set()
    for grp in ("a", "b"):
        part = sorted(r for r in rows if r[3] == grp)
        expect |= {r[2] for r in part[:len(part) // 2]}
    assert got == expect
    single = with_head_flag(df, ["d"], 0.5, "head").filter("head").count()
    assert single == len(rows) // 2
