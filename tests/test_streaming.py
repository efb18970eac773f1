"""Streaming jobs end equal to their batch counterparts whatever the order
in which rows arrive, and resume from their checkpoints after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from courtline.plans import ingest
from courtline.plans.moneyline import trailing_team_form_job
from courtline.sources.schemas import TEAM_BOX
from courtline.sources.tables import LeagueTables
from courtline.streaming import payloads as sp
from courtline.streaming import team_form as tf
from courtline.streaming import upserts
from tests.compare import rows_of_spark


def _sorted(df):
    return sorted(rows_of_spark(df), key=str)


def _land_in_pieces(df, folder, pieces, seed):
    """Split a table into files that land newest piece first."""
    parts = df.randomSplit([1.0] * pieces, seed=seed)
    return [(f"{folder}/f{i}", p) for i, p in enumerate(parts[::-1])]


def test_payload_stream_equals_batch_after_stops(spark, sf01):
    payloads = LeagueTables(spark, sf01).box_payloads
    want, rejects = ingest.box_payload_ingest(payloads)
    scratch = tempfile.mkdtemp(prefix="payload-stream-")
    out = f"{scratch}/out"
    for i, (path, part) in enumerate(_land_in_pieces(payloads, f"{scratch}/src", 5, 3)):
        part.write.parquet(path)
        if i in (1, 3):
            sp.run_payload_ingest(spark, f"{scratch}/src/*", out, files_per_trigger=1)
    got = sp.run_payload_ingest(spark, f"{scratch}/src/*", out, files_per_trigger=1)
    assert _sorted(got) == _sorted(want)
    assert spark.read.parquet(f"{out}/rejects").count() == rejects.count()


def test_team_form_stream_equals_batch_after_stops(spark, sf01, monkeypatch):
    monkeypatch.setattr(upserts, "EPOCH_BATCHES", 2)
    want = trailing_team_form_job(spark, sf01).select(*tf.FORM_COLUMNS)
    t = LeagueTables(spark, sf01)
    scratch = tempfile.mkdtemp(prefix="form-stream-")
    out = f"{scratch}/out"
    for i, (path, part) in enumerate(_land_in_pieces(t.team_box, f"{scratch}/src", 6, 9)):
        part.write.parquet(path)
        if i in (2, 4):
            tf.run_team_form(spark, f"{scratch}/src/*", t.game_schedule, out, files_per_trigger=1)
    got = tf.run_team_form(spark, f"{scratch}/src/*", t.game_schedule, out, files_per_trigger=1)
    assert _sorted(got) == _sorted(want)


def test_late_line_rewrites_eleven_games(spark, tmp_path):
    """A line in the middle arrives last, and then moves to an earlier date."""
    day = dt.date(2024, 1, 1)
    ids = [f"g{i:02}" for i in range(30)]
    schedule = spark.createDataFrame([(g, "Final", dt.datetime(2024, 1, 1)) for g in ids],
                                     "game_id string, status string, tipoff_utc timestamp")

    def land(name, games, shift=0, seq=1):
        rows = [(ids[i], 1, day + dt.timedelta(i - shift), "W", i, seq, dt.datetime(2024, 3, seq)) for i in games]
        lines = spark.createDataFrame(rows, "game_id string, team_id long, game_date date, wl string, pts int, "
                                            "feed_seq int, loaded_at timestamp")
        lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in TEAM_BOX]).write.parquet(f"{tmp_path}/src/{name}")
        return {r["game_id"]: r for r in tf.run_team_form(spark, f"{tmp_path}/src/*", schedule, f"{tmp_path}/out").collect()}

    def written(batch):
        folder = f"{tmp_path}/out/form/epoch=0/batch_id={batch}"
        return sorted(r["game_id"] for r in spark.read.parquet(folder).collect())
    land("a", [i for i in range(30) if i != 12])
    got = land("b", [12])
    assert written(1) == ids[12:23]
    assert got["g13"]["pts_roll"] == 7.5 and got["g22"]["pts_roll"] == 16.5 and len(got) == 30
    got = land("c", [12], shift=9, seq=2)
    assert set(ids[4:14]) | set(ids[13:23]) <= set(written(2)) and len(written(2)) <= 22
    assert got["g23"]["pts_roll"] == 17.5 and got["g22"]["pts_roll"] == (sum(range(13, 22)) + 11) / 10


def test_later_payload_without_players_replaces_lines(spark, tmp_path):
    # Made-up payloads for the test; an older one arrives last.
    body = '{"gameId":"g","homeTeam":{"teamId":1,"players":[%s]},"awayTeam":{"teamId":2,"players":[]}}'
    schema = "payload_id long, game_id string, endpoint string, fetched_at timestamp, http_status int, body string"
    landed = [(1, 5, '{"personId":7}'), (2, 9, ""), (3, 6, '{"personId":7},{"personId":8}')]
    for payload_id, day, players in landed:
        row = (payload_id, "g", "traditional", dt.datetime(2024, 1, day), 200, body % players)
        spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/src/f{payload_id}")
        got = sp.run_payload_ingest(spark, f"{tmp_path}/src/*", f"{tmp_path}/out")
        assert got.count() == (1 if payload_id == 1 else 0)
