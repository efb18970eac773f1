"""Incremental box load: reruns add nothing, a stop half way followed by a
rerun ends in the same targets as one clean run, and payload parsing sets
broken bodies aside."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.plans import ingest
from courtline.session import new_run_dir
from courtline.sources.tables import LeagueTables
from tests.compare import rows_of_spark

LOADED = dt.datetime(2024, 4, 1, 12, 0, 0)


def _contents(spark, targets):
    out = {}
    for name, t in targets.items():
        out[name] = sorted(rows_of_spark(t.read(spark)),
                           key=lambda r: tuple((x is None, str(x)) for x in r))
    return out


def test_rerun_adds_nothing(spark, sf01):
    targets = ingest.league_targets(sf01, new_run_dir(spark, "targets"))
    payloads = LeagueTables(spark, sf01).box_payloads
    first = {r.target: r for r in
             ingest.incremental_box_load(spark, payloads, targets, LOADED).collect()}
    assert all(r.games_added > 0 for r in first.values())
    assert all(r.games_after == r.games_before + r.games_added for r in first.values())
    second = ingest.incremental_box_load(spark, payloads, targets, LOADED).collect()
    assert all(r.games_added == 0 for r in second)
    assert {r.target: r.games_after for r in second} == \
        {k: r.games_after for k, r in first.items()}


def test_restart_after_stop_matches_clean_run(spark, sf01, monkeypatch):
    payloads = LeagueTables(spark, sf01).box_payloads
    clean = ingest.league_targets(sf01, new_run_dir(spark, "clean"))
    ingest.incremental_box_load(spark, payloads, clean, LOADED)

    stopped = ingest.league_targets(sf01, new_run_dir(spark, "stopped"))
    original = ingest.BoxTarget.append

    def stop_after_parts(self, spark_, rows):
        if self.name == "team_box":
            rows.write.parquet(f"{self.area}/parts/unfinished")
            raise RuntimeError("stopped before the commit")
        return original(self, spark_, rows)

    monkeypatch.setattr(ingest.BoxTarget, "append", stop_after_parts)
    with pytest.raises(RuntimeError):
        ingest.incremental_box_load(spark, payloads, stopped, LOADED)
    monkeypatch.setattr(ingest.BoxTarget, "append", original)
    ingest.incremental_box_load(spark, payloads, stopped, LOADED)
    assert _contents(spark, stopped) == _contents(spark, clean)


def test_broken_bodies_are_rejected(spark):
    # Made-up payloads for the test: one good, one cut off, one failed fetch,
    # one valid JSON without teams.
    good = ('{"gameId":"0022300000001","gameDate":"2023-11-01",'
            '"homeTeam":{"teamId":1,"teamTricode":"AAA","players":[{"personId":7,'
            '"firstName":"Ana ","familyName":"Núñez","comment":"",'
            '"statistics":{"minutes":"12:00","points":4,"fieldGoalsAttempted":3}}]},'
            '"awayTeam":{"teamId":2,"teamTricode":"BBB","players":[]}}')
    rows = [(1, "0022300000001", "traditional", dt.datetime(2024, 1, 1), 200, good),
            (2, "0022300000001", "traditional", dt.datetime(2024, 1, 2), 200, good[:80]),
            (3, "0022300000001", "traditional", dt.datetime(2024, 1, 3), 503, None),
            (4, "0022300000002", "advanced", dt.datetime(2024, 1, 3), 200, '{"gameId":"x"}')]
    df = spark.createDataFrame(rows, "payload_id long, game_id string, endpoint string, "
                                     "fetched_at timestamp, http_status int, body string")
    lines, rejects = ingest.box_payload_ingest(df)
    got = lines.collect()
    assert len(got) == 1
    assert (got[0].first_name, got[0].family_name, got[0].points) == ("Ana ", "Núñez", 4.0)
    assert {(r.payload_id, r.reason) for r in rejects.collect()} == \
        {(2, "parse"), (3, "http"), (4, "parse")}


def test_later_usable_payload_wins_ties_lowest_id(spark):
    # Made-up payloads for the test.
    body = ('{"gameId":"g","gameDate":"2023-11-01","homeTeam":{"teamId":1,'
            '"players":[{"personId":%d}]},"awayTeam":{"teamId":2,"players":[]}}')
    t = dt.datetime(2024, 1, 1)
    rows = [(5, "g", "advanced", t, 200, body % 5), (4, "g", "advanced", t, 200, body % 4),
            (9, "g", "advanced", t - dt.timedelta(days=1), 200, body % 9)]
    df = spark.createDataFrame(rows, "payload_id long, game_id string, endpoint string, "
                                     "fetched_at timestamp, http_status int, body string")
    lines, _ = ingest.box_payload_ingest(df)
    assert [r.person_id for r in lines.collect()] == [4]


def test_validation_rules_in_order(spark, sf01):
    checked = ingest.validated_player_lines(LeagueTables(spark, sf01).player_box)
    counts = {r.rule: r["count"] for r in checked.groupBy("rule").count().collect()}
    assert set(counts) <= set(ingest.PLAYER_RULES) | {None}
    assert checked.filter(F.col("valid") != F.col("rule").isNull()).count() == 0


def test_absent_target_is_empty_and_changed_one_fails(spark, tmp_path):
    from courtline.sources.tables import read_target
    assert read_target(spark, str(tmp_path), "team_box").count() == 0
    spark.range(3).write.parquet(str(tmp_path / "team_box.parquet"))
    with pytest.raises(ValueError, match="missing columns"):
        read_target(spark, str(tmp_path), "team_box")


def test_clock_reading_beyond_an_integer_is_null(spark):
    from courtline.functions.clock import clock_seconds
    texts = spark.createDataFrame([("99999999999:00",), ("36:12",), ("36.000000:12",)], "t string")
    assert [r[0] for r in texts.select(clock_seconds(texts.t)).collect()] == [None, 2172, 2172]


def test_mistyped_values_are_null_and_the_payload_stays(spark):
    # Made-up payloads for the test: text where numbers belong, a number in
    # quotes, ids with decimals, and a player list that is no list.
    body = ('{"gameId":"g","gameDate":"2023-11-01","homeTeam":{"teamId":1.0,"players":['
            '{"personId":5.0,"statistics":{}},{"personId":6.5,"statistics":{}},'
            '{"personId":7,"statistics":{"points":"12","fieldGoalsAttempted":"many"}},'
            '{"personId":8,"statistics":{"points":3,"fieldGoalsAttempted":2.0}}]},'
            '"awayTeam":{"teamId":2,"players":"none"}}')
    df = spark.createDataFrame([(1, "g", "traditional", dt.datetime(2024, 1, 1), 200, body)],
                               "payload_id long, game_id string, endpoint string, "
                               "fetched_at timestamp, http_status int, body string")
    lines, rejects = ingest.box_payload_ingest(df)
    rows = sorted(lines.collect(), key=lambda r: r.position_in_team)
    assert [(r.person_id, r.points, r.field_goals_attempted) for r in rows] == \
        [(5, None, None), (None, None, None), (7, 12.0, None), (8, 3.0, 2.0)]
    assert {r.team_id for r in rows} == {1}
    assert rejects.count() == 0
