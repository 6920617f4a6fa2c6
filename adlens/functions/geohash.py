"""Six-character geohash cells computed with integer column arithmetic.

A point's cell is found by scaling longitude and latitude to 15-bit grid
coordinates, interleaving the bits (longitude first, most significant
first) and spelling every 5 bits with the geohash base-32 alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geohash base-32 alphabet, in digit order.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
CELL_CHARS = 6
_AXIS_BITS = CELL_CHARS * 5 // 2
_GRID = 1 << _AXIS_BITS

# Plain decimal text: an optional sign, digits with an optional point.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_coordinate(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _grid(value: Column, low: float, span: float) -> Column:
    """Grid index of a coordinate, the top edge folded into the last cell (NULL stays NULL)."""
    index = F.floor((value - low) / span * _GRID)
    return F.when(index > _GRID - 1, F.lit(_GRID - 1).cast("long")).otherwise(index)


# Bit spreading of a byte: bit i of the index moves to bit 2i of the entry.
_SPREAD_BYTE = [sum(((b >> i) & 1) << (2 * i) for i in range(8)) for b in range(256)]

# Digits of Spark's ``conv`` to base 32, in digit order.
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def _spread(v: Column) -> Column:
    """A 15-bit index with its bits moved to the even positions of 30 bits (NULL stays NULL)."""
    table = F.lit(_SPREAD_BYTE)
    low = F.get(table, v.bitwiseAND(255).cast("int"))
    high = F.get(table, F.shiftright(v, 8).cast("int"))
    return F.when(v.isNotNull(), low.cast("long") + F.shiftleft(high.cast("long"), 16))


def _spell(x: Column, y: Column) -> Column:
    """Interleave two 15-bit grid indexes (x bit first) and spell them in base 32.

    The interleaved 30-bit number is written with ``conv`` in base 32 and
    its digits are mapped to the geohash alphabet, which keeps the generated
    code small.
    """
    interleaved = F.shiftleft(_spread(x), 1) + _spread(y)
    digits = F.lpad(F.lower(F.conv(interleaved.cast("string"), 10, 32)), CELL_CHARS, "0")
    return F.translate(digits, _CONV_DIGITS, BASE32)


def geohash6(long_text: Column, lat_text: Column) -> Column:
    """The 6-character cell of a text position, NULL when it has no cell.

    The position needs finite decimal numbers inside [-180, 180] and [-90, 90].
    An invalid coordinate is NULL and the NULL carries through the bit
    arithmetic; there is no outer condition, so Spark evaluates the parsed
    coordinates once per row and shares them across all 30 bits.
    """
    lon = parse_coordinate(long_text)
    lat = parse_coordinate(lat_text)
    x = _grid(F.when(lon.between(-180.0, 180.0), lon), -180.0, 360.0)
    y = _grid(F.when(lat.between(-90.0, 90.0), lat), -90.0, 180.0)
    return _spell(x, y)


# Join key of a position without a cell.  No cached cell is ''.
NO_CELL = ""


def cell_key(long_text: Column, lat_text: Column) -> Column:
    """The cell as a join key that is never NULL (``NO_CELL`` without a cell).

    Catalyst adds ``key IS NOT NULL`` filters below joins on nullable keys
    and pushes them into the scan, where the cell expression would be
    evaluated again without shared subexpressions.  A non-NULL key gets no
    such filter, and ``NO_CELL`` matches no cached cell.
    """
    return F.coalesce(geohash6(long_text, lat_text), F.lit(NO_CELL))
