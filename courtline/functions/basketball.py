"""Domain column expressions: four factors, venue, odds, logits, calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null on a zero or null denominator (never NaN or infinity)."""
    return F.when(den != 0, num / den)


def four_factors(fg: Column, fga: Column, fg3: Column, ft: Column,
                 fta: Column, orb_pct: Column, tov: Column) -> dict[str, Column]:
    """The four factors from (possibly averaged) box-score inputs.

    efg = (fg + 0.5 fg3) / fga, ftr = ft / fga, orb = orb_pct / 100,
    tov = tov / (fga + 0.44 fta + tov).  Fed with means over a window this is
    the pooled (ratio of means) form.
    """
    return {
        "efg": _ratio(fg + F.lit(0.5) * fg3, fga),
        "ftr": _ratio(ft, fga),
        "orb": orb_pct / F.lit(100.0),
        "tov": _ratio(tov, fga + F.lit(0.44) * fta + tov),
    }


def is_home_from_matchup(matchup: Column) -> Column:
    """1 for a home line ("AAA vs. BBB"), 0 for an away line ("AAA @ BBB")."""
    return F.when(matchup.contains("@"), F.lit(0)).otherwise(F.lit(1))


def american_odds_home(p: Column) -> Column:
    """American odds of the home side from its win probability p.

    A favourite (p > 0.5) gets -trunc(p / (1 - p) * 100), otherwise
    +trunc((1 - p) / p * 100); p of 0 or 1 (or null) gives null.
    """
    mag = F.when(p > 0.5, p / (F.lit(1.0) - p) * F.lit(100.0)) \
           .otherwise((F.lit(1.0) - p) / p * F.lit(100.0))
    mag = F.floor(mag).cast("long")
    return F.when((p > 0) & (p < 1), F.when(p > 0.5, -mag).otherwise(mag))


def american_odds_away(p: Column) -> Column:
    """American odds of the away side: the sign-flipped home odds."""
    return -american_odds_home(p)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logit_loss(z: Column, y: Column) -> Column:
    """Stable binary cross-entropy of a logit z against a 0/1 label."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def clipped_log_loss(p: Column, y: Column, eps: float = 1e-15) -> Column:
    """Binary cross-entropy of a probability, clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(d)


def weekday_monday0(d: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(d)
