"""Parsing of ``minutes:seconds`` clock text into whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock reading: decimal minutes (fractions allowed), one colon, whole seconds.
CLOCK_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+):[0-9]+$"


def clock_seconds(text: Column) -> Column:
    """Whole seconds of a clock reading such as ``36:12`` or ``36.000000:12``.

    Null, empty text, ``DNP``, text without a colon, with two colons or with
    a fractional seconds part give null, and so does a reading too large for
    an integer.  The total is truncated.
    """
    parts = F.split(text, ":")
    minutes = F.get(parts, 0).try_cast("double")
    seconds = F.get(parts, 1).try_cast("double")
    total = F.floor(minutes * F.lit(60.0) + seconds).try_cast("int")
    return F.when(text.rlike(CLOCK_PATTERN), total)
