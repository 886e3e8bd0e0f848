"""JSON access through Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` (NULL on malformed text) and
fields are read with ``try_variant_get``, which is case-sensitive on field names
and never throws. Counters arrive as quoted strings; their text is validated
before any cast so a bad value rejects the item instead of silently becoming
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches where no character follows. Unlike "$", it doesn't match before a last line feed, and
# unlike "\\z", it reads the same inside SQL text.
TEXT_END = "(?![^x]|x)"

# A counter is accepted when it is 1 to 18 ASCII digits (always fits a BIGINT).
COUNTER_PATTERN = "^[0-9]{1,18}" + TEXT_END


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT, NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one valid JSON object (not an array or scalar).

    A valid JSON text is an object when its first non-blank character is ``{``;
    only the characters before the first brace are inspected. The parser stops after
    the first value, so what follows is checked by reading the text as an array element and as
    an object's value: nothing after the first value can end both.
    """
    brace = F.instr(text, "{")
    blank_prefix = F.regexp_replace(F.substring(text, F.lit(1), brace - 1), "[ \t\n\r]", "") == ""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    valued = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(parsed.isNotNull() & (brace > 0) & blank_prefix & alone & valued, F.lit(False))


def is_json_object_sql(text: str, parsed: str) -> str:
    """``is_json_object`` as Spark SQL text, for persistent views."""
    return f"""coalesce({parsed} IS NOT NULL AND instr({text}, '{{') > 0
      AND regexp_replace(substring({text}, 1, instr({text}, '{{') - 1), '[ \\\\t\\\\n\\\\r]', '') = ''
      AND json_array_length(concat('[', {text}, ',0]')) = 2
      AND json_object_keys(concat('{{"v":', {text}, '}}')) = array('v'), false)"""


def vget(v: Column, path: str, type_: str) -> Column:
    """Typed value at a JSON path of a VARIANT, NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def counter_ok(raw: Column) -> Column:
    """A counter passes when absent/NULL or 1 to 18 ASCII digits."""
    return raw.isNull() | raw.rlike(COUNTER_PATTERN)


def counter_value(raw: Column) -> Column:
    """BIGINT value of a validated counter text."""
    return F.when(raw.rlike(COUNTER_PATTERN), raw.cast("bigint"))
