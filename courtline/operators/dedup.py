"""Keep the latest delivery of each keyed row.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns.  Unlike a ranking window this aggregates partially on the
map side, so a key delivered millions of times (a hot key) is reduced before
the shuffle instead of landing whole in one task; ties on the ordering fall
back to comparing the remaining fields, which keeps the result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_row")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c)
                               for c in list(order) + rest]).select(*df.columns)
