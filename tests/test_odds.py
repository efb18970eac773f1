"""American odds from a home-win probability: the worked examples, both
ends of the range and a missing probability."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.functions import american_odds_away, american_odds_home

CASES = [(0.75, -300, 300), (0.625, -166, 166), (0.5, 100, -100), (0.25, 300, -300),
         (0.0, None, None), (1.0, None, None), (None, None, None)]


def test_odds_examples(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in CASES], "p double")
    got = df.select("p", american_odds_home(F.col("p")).alias("home"),
                    american_odds_away(F.col("p")).alias("away")).collect()
    assert [(r.p, r.home, r.away) for r in got] == CASES
