"""File and database sources: exact round trips of small tables built here,
with odd rows (empty fields, unparsable numbers, quoted commas, nulls)."""

from __future__ import annotations

import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import types as T

from courtline.sources.database import database_scan
from courtline.sources.files import (csv_scan, materialize, season_scan, table_sink,
                                     typed_csv_scan)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="courtline-sources-")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_scan_binds_by_name_and_casts(spark, folder):
    path = _write(os.path.join(folder, "teams.csv"),
                  ",team,pts,note\n0,BOS,101,\"a, b\"\n1,NYK,x,\n2,LAL,,plain\n")
    df = csv_scan(spark, path, columns=["pts", "team"], types={"pts": "int"},
                  index_column=True)
    assert df.columns == ["pts", "team"]
    assert sorted(df.collect(), key=lambda r: r.team) == [
        (101, "BOS"), (None, "LAL"), (None, "NYK")]
    with pytest.raises(ValueError):
        csv_scan(spark, path, columns=["nope"])


SCHEMA = T.StructType([T.StructField("game", T.IntegerType()),
                       T.StructField("team", T.StringType()),
                       T.StructField("side", T.StringType()),
                       T.StructField("efg", T.DoubleType())])
ROWS = "1,BOS,home,0.51\n2,NYK,away,x\n3,LAL,home,\n4,,away,0.47\n5,MIA,home,0.5\n"


def test_typed_csv_scan_drops_rows_with_bad_numbers(spark, folder):
    path = _write(os.path.join(folder, "lags.csv"), ROWS)
    got = sorted(typed_csv_scan(spark, path, SCHEMA).collect())
    assert got == [(1, "BOS", "home", 0.51), (4, None, "away", 0.47), (5, "MIA", "home", 0.5)]


def test_typed_csv_scan_fails_on_bad_numbers(spark, folder):
    path = _write(os.path.join(folder, "lags.csv"), ROWS)
    with pytest.raises(Exception, match="unparsable row"):
        typed_csv_scan(spark, path, SCHEMA, on_error="fail").collect()
    good = _write(os.path.join(folder, "good.csv"), "1,BOS,home,0.5\n")
    assert typed_csv_scan(spark, good, SCHEMA, on_error="fail").count() == 1


def test_season_scan_tags_rows_with_their_file(spark, folder):
    _write(os.path.join(folder, "2019-20.csv"), "player,pts\n1,10\n2,12\n")
    _write(os.path.join(folder, "2020-21.csv"), "player,pts\n1,14\n")
    _write(os.path.join(folder, "2021-22.csv"), "player,pts\n9,99\n")
    got = sorted(season_scan(spark, folder, ["2019-20", "2020-21"]).collect())
    assert got == [("1", "10", "2019-20"), ("1", "14", "2020-21"), ("2", "12", "2019-20")]


def test_table_sink_round_trips(spark, folder):
    df = spark.createDataFrame([(1, "a,b", "2019-20"), (2, None, "2020-21")],
                               "id int, note string, season string")
    table_sink(df, f"{folder}/p", partition_by=["season"])
    back = spark.read.parquet(f"{folder}/p").select("id", "note", "season")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    table_sink(df, f"{folder}/c", fmt="csv")
    assert csv_scan(spark, f"{folder}/c", types={"id": "int"}).count() == 2
    table_sink(df.selectExpr("concat(id, ':', season) AS value"), f"{folder}/t", fmt="text")
    assert sorted(r.value for r in spark.read.text(f"{folder}/t").collect()) == [
        "1:2019-20", "2:2020-21"]


def test_materialize_builds_once(spark, folder):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)
    first = materialize(spark, f"{folder}/m", build)
    second = materialize(spark, f"{folder}/m", build)
    assert first.count() == second.count() == 5
    assert len(calls) == 1


def test_database_scan_reads_every_row_once(spark, folder):
    path = os.path.join(folder, "league.db")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE games (game_id TEXT, pts INTEGER, efg REAL, note)")
    rows = [(f"{i:012d}", i % 130, i / 7, None if i % 5 else "ot") for i in range(1, 1001)]
    rows.append(("000000009999", None, None, "bad"))
    con.executemany("INSERT INTO games VALUES (?, ?, ?, ?)", rows)
    con.execute("DELETE FROM games WHERE pts = 3")
    con.commit()
    con.close()
    df = database_scan(spark, path, "games", partitions=7)
    assert [f.dataType for f in df.schema.fields] == [
        T.StringType(), T.LongType(), T.DoubleType(), T.StringType()]
    assert df.rdd.getNumPartitions() == 7
    expect = sorted(r for r in rows if r[1] != 3)
    got = sorted(tuple(r) for r in df.collect())
    assert got == expect
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE empty_table (x INTEGER)")
    con.commit()
    con.close()
    assert database_scan(spark, path, "empty_table").count() == 0
