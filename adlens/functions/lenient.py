"""Lenient text-to-number conversion of raw log fields.

The log writer's readers parse numbers the way the JVM's ``Integer.parseInt``
and ``Double.parseDouble`` do and turn any failure into 0 or 0.0:

* an int is an optional sign and ASCII digits, nothing else (``" 12"`` and
  ``"1.5"`` fail; ``"+7"`` and ``"007"`` give 7; values beyond 32 bits fail);
* a double may be surrounded by control characters and spaces, may use an
  exponent and a trailing ``d``/``f`` type suffix, and may be exactly ``NaN``
  or ``Infinity`` (``"inf"`` and ``"nan"`` fail).

Spark's ``try_cast`` already parses these forms; it differs only in
trimming white space around ints and in also accepting other spellings of
NaN and infinity.  Those two cases are guarded with cheap checks, so the
common path is a single cast per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only spellings of the special values the JVM parser accepts.
JVM_SPECIAL_DOUBLES = ["NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "-Infinity"]
_EDGE_BLANKS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def readable_int(text: Column) -> Column:
    """``text`` as an int when it is a plain signed ASCII integer in range, else NULL."""
    ends = F.substring(text, 1, 1).between("+", "9") & F.substring(text, -1, 1).between("0", "9")
    return F.when(ends, text.try_cast("int"))


def readable_double(text: Column) -> Column:
    """``text`` as a double under the JVM rules, else NULL."""
    value = text.try_cast("double")
    special = (F.isnan(value) | (F.abs(value) == float("inf"))) & F.lower(text).contains("n")
    spelled_right = F.regexp_replace(text, _EDGE_BLANKS, "").isin(*JVM_SPECIAL_DOUBLES)
    return F.when(~special | spelled_right, value)


def lenient_int(text: Column) -> Column:
    """``text`` as an int when it is readable as one, else 0."""
    return F.coalesce(readable_int(text), F.lit(0))


def lenient_double(text: Column) -> Column:
    """``text`` as a double when it is readable as one, else 0.0."""
    return F.coalesce(readable_double(text), F.lit(0.0))
