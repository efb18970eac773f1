"""Landed box-score API responses: declared body schema and parsing.

A payload is usable when the fetch succeeded (HTTP 200) and its body parses
as JSON carrying ``gameId``, ``homeTeam`` and ``awayTeam``.  The body is
parsed with a declared schema and a corrupt-record column, so a cut-off
body is recognised as broken instead of yielding a partial struct.
Numbers are read as text and cast afterwards: a feed may write ``12``,
``12.0`` or ``"12"``, and one value of the wrong type becomes null without
costing the rest of its payload.  Ids stay decimals in the parsed body;
``whole_number`` reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counting statistics of a traditional player entry, in payload order.
PAYLOAD_COUNT_STATS = [
    "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade",
    "threePointersAttempted", "freeThrowsMade", "freeThrowsAttempted",
    "reboundsOffensive", "reboundsDefensive", "assists", "steals", "blocks",
    "turnovers", "foulsPersonal", "points",
]
# Statistics of an advanced player entry besides the minutes.
PAYLOAD_ADVANCED_STATS = ["possessions", "trueShootingPercentage"]

CORRUPT = "_corrupt"

_S, _ID, _D = T.StringType(), T.DecimalType(38, 10), T.DoubleType()

PLAYER_STATISTICS = T.StructType(
    [T.StructField("minutes", _S)]
    + [T.StructField(c, _D) for c in PAYLOAD_COUNT_STATS]
    + [T.StructField("plusMinusPoints", _D)]
    + [T.StructField(c, _D) for c in PAYLOAD_ADVANCED_STATS])

PLAYER_ENTRY = T.StructType([
    T.StructField("personId", _ID), T.StructField("firstName", _S),
    T.StructField("familyName", _S), T.StructField("position", _S),
    T.StructField("comment", _S), T.StructField("statistics", PLAYER_STATISTICS),
])

TEAM_ENTRY = T.StructType([
    T.StructField("teamId", _ID), T.StructField("teamTricode", _S),
    T.StructField("teamCity", _S), T.StructField("teamName", _S),
    T.StructField("statistics", T.StructType([
        T.StructField("points", _D), T.StructField("fieldGoalsAttempted", _D),
        T.StructField("minutes", _S)])),
    T.StructField("players", T.ArrayType(PLAYER_ENTRY)),
])

PAYLOAD_BODY = T.StructType([
    T.StructField("gameId", _S), T.StructField("gameDate", _S),
    T.StructField("homeTeam", TEAM_ENTRY), T.StructField("awayTeam", TEAM_ENTRY),
    T.StructField(CORRUPT, _S),
])


def _as_text(kind: T.DataType) -> T.DataType:
    """``kind`` with text in place of every number."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else _S


def parse_body(body: Column) -> Column:
    """The body as ``PAYLOAD_BODY``; ``_corrupt`` holds the text of a body
    that is not valid JSON or does not have the schema's nesting."""
    return F.from_json(body, _as_text(PAYLOAD_BODY), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).try_cast(PAYLOAD_BODY)


def whole_number(value: Column) -> Column:
    """A decimal as a long integer, null if it is not whole."""
    return F.when(value == F.floor(value), value.try_cast("long"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed body ``doc`` and ``reason``: null for a
    usable payload, ``http`` for a failed fetch, ``parse`` for a body that is
    missing, broken or lacks the game id or either team.

    The body is the only item of an exploded array, so later filters read the
    parsed body and each text is parsed once."""
    doc = F.col("doc")
    is_json = doc[CORRUPT].isNull() | F.try_parse_json("body").isNotNull()
    parsed_ok = (doc.isNotNull() & is_json & doc["gameId"].isNotNull()
                 & doc["homeTeam"].isNotNull() & doc["awayTeam"].isNotNull())
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http")
              .when(~parsed_ok, "parse"))
    return payloads.select("*", F.explode(F.array(parse_body(F.col("body")))).alias("doc")) \
        .withColumn("reason", F.coalesce(reason, F.lit(None).cast("string")))


def payload_date(doc: Column) -> Column:
    """``gameDate`` of a parsed body as a date, null when not YYYY-MM-DD."""
    return F.to_date(F.try_to_timestamp(doc["gameDate"], F.lit("yyyy-MM-dd")))
