"""Text normalisation shared by staging and the hierarchy seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed from titles: Java regex \s (space, tab, line feed,
# vertical tab, form feed, carriage return).
_OUTER_WS = r"^\s+|\s+$"
# Characters trimmed from seed fields: space, tab, line feed, carriage return.
_SEED_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def trim_outer(c: Column) -> Column:
    """Remove outer white space; NULL stays NULL."""
    return F.regexp_replace(c, _OUTER_WS, "")


def trim_seed(c: Column) -> Column:
    """Trim spaces, tabs and newlines; turn empty strings into NULL."""
    trimmed = F.regexp_replace(c, _SEED_WS, "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)
