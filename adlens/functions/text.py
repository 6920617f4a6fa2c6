"""Text forms shared by reports and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts twice)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def java_double_text(value: Column) -> Column:
    """A number written as the JVM writes a double (``Double.toString``).

    Shortest round-trip digits with at least one decimal; plain notation for
    magnitudes in [1e-3, 1e7) and computerized scientific notation
    (``1.2E7``, ``5.0E-4``) outside it; ``NaN``, ``Infinity``, ``0.0``.
    Java's formatter prints a boxed double with ``%s`` in exactly that form.
    """
    return F.format_string("%s", value.cast("double"))
