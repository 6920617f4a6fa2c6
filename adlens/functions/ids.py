"""Device ids of an event and the user ids built from them.

An event may carry up to five device ids.  In priority order they are the
IMEI, MAC, IDFA, OpenUDID and Android id; an id is present when its text is
not empty (a value of spaces counts).  Hashed copies of the ids are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.labels import UNKNOWN

# Device id columns in priority order, with the type prefix of each.
DEVICE_IDS = [("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OP"),
              ("androidid", "AD")]

ID_COLUMNS = [name for name, _ in DEVICE_IDS]


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def _prefixed(name: str, prefix: str, sep: str) -> Column:
    return F.when(_present(name), F.concat(F.lit(prefix + sep), F.col(name)))


def is_identified() -> Column:
    """True when the event carries at least one device id."""
    return reduce(lambda a, b: a | b, [_present(n) for n in ID_COLUMNS])


def primary_user_id(sep: str = ":", unknown: str = UNKNOWN) -> Column:
    """Prefix and value of the first present id, or ``unknown`` without one."""
    return F.coalesce(*[_prefixed(n, p, sep) for n, p in DEVICE_IDS], F.lit(unknown))


def all_user_ids(sep: str = ":") -> Column:
    """Every present id, prefixed, in priority order (an empty array without one)."""
    return F.array_compact(F.array(*[_prefixed(n, p, sep) for n, p in DEVICE_IDS]))
