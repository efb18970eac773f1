"""Player lines from repeated, corrected and incomplete deliveries, built here."""

from __future__ import annotations

import datetime as dt

from courtline.plans.cleaning import player_lines
from courtline.sources.schemas import PLAYER_ADVANCED_STATS, TABLE_SCHEMAS


def _feed(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    filled = [{"gameDate": dt.date(2024, 1, 1), "teamTricode": "AAA", **row} for row in rows]
    return spark.createDataFrame([tuple(row.get(f) for f in schema.names) for row in filled], schema)


def _line(person, game, hour, team=7, **stats):
    return {"personId": person, "gameId": game, "teamId": team,
            "loadedAt": dt.datetime(2024, 1, 2, hour), **stats}


def test_each_line_keeps_its_latest_delivery(spark):
    box = _feed(spark, "player_box", [
        _line(1, "g1", 1, points=10.0), _line(1, "g1", 2, points=12.0), _line(1, "g1", 2, points=12.0),
        _line(1, "g2", 1, points=float("nan")), _line(2, "g1", 1, points=3.0),
        _line(2, "g1", 1, points=4.0, firstName="B"), _line(2, "g1", 1, points=5.0, firstName="A"),
        _line(3, None, 1, points=6.0), _line(3, "g1", 1, team=None, points=7.0), _line(0, "g1", 1, points=8.0)])
    stat = PLAYER_ADVANCED_STATS[0]
    advanced = _feed(spark, "player_advanced", [
        _line(1, "g1", 2, **{stat: 1.5}), _line(1, "g1", 1, **{stat: 9.0}),
        _line(3, None, 1, **{stat: 2.5}), _line(3, "g1", 1, team=None, **{stat: 3.5})])
    got = player_lines(box, advanced).select("personId", "gameId", "teamId", "points", stat)
    assert {tuple(r) for r in got.collect()} == {
        (1, "g1", 7, 12.0, 1.5), (1, "g2", 7, None, None), (2, "g1", 7, 4.0, None),
        (3, None, 7, 6.0, None), (3, "g1", None, 7.0, None)}
    assert got.count() == 5


def test_feeds_are_shuffled_once_and_sorted_by_player(spark):
    lines = player_lines(_feed(spark, "player_box", [_line(1, "g1", 1)]),
                         _feed(spark, "player_advanced", [_line(1, "g1", 1)]))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    shuffles = [part.split("#")[0] for part in plan.split("hashpartitioning(")[1:]]
    assert shuffles == ["personId", "personId"]
