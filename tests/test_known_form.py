"""Form as known at tip-off: late lines and corrections leave earlier games alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans import known_form
from courtline.plans.moneyline import trailing_team_form_job
from courtline.sources.tables import LeagueTables

FORM = known_form._FORM


def _by_key(df):
    return {(r["game_id"], r["team_id"]): r for r in df.collect()}


def test_agrees_with_today_where_nothing_came_later(spark, sf01):
    t = LeagueTables(spark, sf01)
    moved = {(r[0], r[1]) for r in t.team_box.groupBy("game_id", "team_id")
             .agg(F.countDistinct("game_date").alias("n")).filter("n > 1").collect()}
    today = _by_key(trailing_team_form_job(spark, sf01))
    known = _by_key(known_form.team_form_as_known_job(spark, sf01))
    assert known.keys() == today.keys()
    same = [k for k, r in known.items() if r["later_lines"] == 0]
    assert same and not moved
    for k in same:
        for c in FORM:
            a, b = known[k][c], today[k][c]
            assert a == b or abs(a - b) < 1e-9


def test_later_deliveries_change_only_their_count(spark):
    day = dt.date(2024, 1, 1)

    def at(d, hour):
        return dt.datetime(2024, 1, 1 + d, hour)
    schedule = spark.createDataFrame(
        [(f"g{i}", day + dt.timedelta(i), at(i, 18), "Final") for i in range(3)],
        "game_id string, game_date date, tipoff_utc timestamp, status string")
    stats = [s for s in known_form.FORM_STATS if s != "pts"]
    schema = "game_id string, team_id long, game_date date, wl string, loaded_at timestamp, feed_seq int, pts int, " \
        + ", ".join(f"{s} double" for s in stats)

    def line(i, loaded, pts, seq=1):
        return (f"g{i}", 1, day + dt.timedelta(i), "W", loaded, seq, pts, *[None] * len(stats))
    rows = [line(0, at(0, 22), 90), line(1, at(1, 22), 110), line(2, at(2, 22), 70)]
    before = _by_key(known_form.team_form_as_known(spark.createDataFrame(rows, schema), schedule))
    assert [before[f"g{i}", 1]["pts_roll"] for i in range(3)] == [None, 90.0, 100.0]
    # A correction that is loaded exactly at tip-off of the last game is too late for it.
    rows += [line(0, at(2, 18), 10), line(1, at(2, 17), 120), line(1, at(2, 17), 130, seq=2)]
    after = _by_key(known_form.team_form_as_known(spark.createDataFrame(rows, schema), schedule))
    assert after["g1", 1]["pts_roll"] == 90.0 and after["g1", 1]["later_lines"] == 1
    assert after["g2", 1]["pts_roll"] == 110.0 and after["g2", 1]["later_lines"] == 1
    assert after["g2", 1]["known_lines"] == 2
