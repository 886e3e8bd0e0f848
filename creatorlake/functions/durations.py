"""ISO 8601 durations to seconds.

Accepted forms are ``P<n>W`` alone, or ``P[<n>D][T[<n>H][<n>M][<n>S]]`` with at
least one component and, when ``T`` is present, at least one time component.
Years and months have no fixed length and are rejected, as are signs and
fractions. Everything runs as built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorlake.functions.json import TEXT_END

# Shape of a valid duration; the two further rules (not bare "P", nothing
# empty after "T") are checked separately.
DURATION_PATTERN = "^P(?:[0-9]+W|(?:[0-9]+D)?(?:T(?:[0-9]+H)?(?:[0-9]+M)?(?:[0-9]+S)?)?)" + TEXT_END

# Seconds per component.
_UNIT_SECONDS = (("W", 604800), ("D", 86400), ("H", 3600), ("M", 60), ("S", 1))


def duration_is_valid(text: Column) -> Column:
    """NULL for NULL text, else whether the text is a valid duration."""
    return F.when(
        text.isNotNull(),
        text.rlike(DURATION_PATTERN) & (text != "P") & ~text.endswith("T"),
    )


def duration_seconds(text: Column) -> Column:
    """Total seconds of a valid duration, NULL otherwise (or on overflow)."""
    total = F.lit(0).cast("bigint")
    for unit, seconds in _UNIT_SECONDS:
        part = F.regexp_extract(text, f"([0-9]+){unit}", 1)
        n = F.when(part == "", F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(n, F.lit(seconds).cast("bigint")))
    return F.when(duration_is_valid(text), total)
