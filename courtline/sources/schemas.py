"""Declared schemas of the box-score sources.

Every reader binds to one of these ``StructType``s so that a renamed or
missing column fails loudly instead of turning into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Integer counting statistics of a team line, in feed order.
TEAM_COUNT_STATS = [
    "fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb", "ast",
    "stl", "blk", "tov", "pf", "pts", "plus_minus",
]
# Rate and rating statistics of a team line, in feed order.
TEAM_RATE_STATS = [
    "fg_pct", "fg3_pct", "ft_pct", "ts_pct", "efg_pct", "fg3a_rate", "ft_rate",
    "orb_pct", "drb_pct", "trb_pct", "ast_pct", "stl_pct", "blk_pct",
    "tov_pct", "usg_pct", "ortg", "drtg", "pace", "possessions",
]

# The 19 traditional player statistics, in feed order.
PLAYER_TRADITIONAL_STATS = [
    "fieldGoalsMade", "fieldGoalsAttempted", "fieldGoalsPercentage",
    "threePointersMade", "threePointersAttempted", "threePointersPercentage",
    "freeThrowsMade", "freeThrowsAttempted", "freeThrowsPercentage",
    "reboundsOffensive", "reboundsDefensive", "reboundsTotal", "assists",
    "steals", "blocks", "turnovers", "foulsPersonal", "points",
    "plusMinusPoints",
]
# The 22 advanced player statistics, in feed order.
PLAYER_ADVANCED_STATS = [
    "estimatedOffensiveRating", "offensiveRating", "estimatedDefensiveRating",
    "defensiveRating", "estimatedNetRating", "netRating", "assistPercentage",
    "assistToTurnover", "assistRatio", "offensiveReboundPercentage",
    "defensiveReboundPercentage", "reboundPercentage", "turnoverRatio",
    "effectiveFieldGoalPercentage", "trueShootingPercentage",
    "usagePercentage", "estimatedUsagePercentage", "estimatedPace", "pace",
    "pacePer40", "possessions", "PIE",
]


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.DateType(), T.TimestampType())

SEASONS = _fields([
    ("season", S), ("start_year", I), ("regular_start", DT),
    ("regular_end", DT), ("playoffs_start", DT), ("playoffs_end", DT),
    ("games_per_team", I),
])

FRANCHISES = _fields([
    ("team_id", L), ("abbreviation", S), ("former_abbreviation", S),
    ("renamed_on", DT), ("city", S), ("nickname", S), ("conference", S),
])

GAME_SCHEDULE = _fields([
    ("game_id", S), ("season", S), ("season_type", S), ("game_date", DT),
    ("tipoff_utc", TS), ("home_team_id", L), ("away_team_id", L),
    ("home_code", S), ("away_code", S), ("status", S), ("home_pts", I),
    ("away_pts", I),
])

TEAM_BOX = _fields(
    [("game_id", S), ("team_id", L), ("team_tricode", S), ("game_date", DT),
     ("matchup", S), ("wl", S), ("minutes", S)]
    + [(c, I) for c in TEAM_COUNT_STATS]
    + [(c, D) for c in TEAM_RATE_STATS]
    + [("feed_seq", I), ("loaded_at", TS)]
)

PLAYER_BOX = _fields(
    [("gameId", S), ("teamId", L), ("personId", L), ("gameDate", DT),
     ("teamTricode", S), ("firstName", S), ("familyName", S), ("nameI", S),
     ("playerSlug", S), ("position", S), ("jerseyNum", S), ("comment", S),
     ("minutes", S)]
    + [(c, D) for c in PLAYER_TRADITIONAL_STATS]
    + [("loadedAt", TS)]
)

PLAYER_ADVANCED = _fields(
    [("gameId", S), ("teamId", L), ("personId", L), ("gameDate", DT),
     ("minutes", S)]
    + [(c, D) for c in PLAYER_ADVANCED_STATS]
    + [("loadedAt", TS)]
)

ROSTERS = _fields([
    ("roster_id", L), ("season", S), ("team_id", L), ("person_id", L),
    ("player_name", S), ("position", S), ("joined_on", DT), ("left_on", DT),
])

FIXTURES = _fields([
    ("fixture_id", L), ("game_date", DT), ("home_code", S), ("away_code", S),
    ("requested_at", TS),
])

BOX_PAYLOADS = _fields([
    ("payload_id", L), ("game_id", S), ("endpoint", S), ("fetched_at", TS),
    ("http_status", I), ("body", S),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "seasons": SEASONS,
    "franchises": FRANCHISES,
    "game_schedule": GAME_SCHEDULE,
    "team_box": TEAM_BOX,
    "player_box": PLAYER_BOX,
    "player_advanced": PLAYER_ADVANCED,
    "rosters": ROSTERS,
    "fixtures": FIXTURES,
    "box_payloads": BOX_PAYLOADS,
}
