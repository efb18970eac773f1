"""Column expressions used across the workloads (all JVM-side built-ins)."""

from courtline.functions.basketball import (
    american_odds_away, american_odds_home, clipped_log_loss, day_number,
    four_factors, is_home_from_matchup, logit_loss, sigmoid, weekday_monday0,
)
from courtline.functions.clock import clock_seconds
