"""Words and word n-grams of a text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters outside A-Z whose lower case is, or begins with, an ASCII letter.
KELVIN_SIGN, DOTTED_CAPITAL_I = "K", "İ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased.

    None for NULL.  The two letters above are swapped for others that no
    ASCII word contains, so that only A-Z can become a-z.
    """
    plain = F.translate(text, KELVIN_SIGN + DOTTED_CAPITAL_I, "ĸı")
    rare = text.contains(KELVIN_SIGN) | text.contains(DOTTED_CAPITAL_I)
    lowered = F.lower(F.when(rare, plain).otherwise(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), NOT_WORD), "")


def gram_hash(words: Column, start: Column, n: int) -> Column:
    """A 64-bit hash of the ``n`` words from ``start`` (counted from 0)."""
    return F.xxhash64(*[F.get(words, start + i) for i in range(n)])


def gram_starts(words: Column, n: int) -> Column:
    """Starts of all runs of ``n`` words; none if there are fewer words."""
    return F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
        F.array().cast("array<int>"))
