"""Raw comma-separated ad log lines: splitting, quarantine and typing.

A line is split at every comma (no quoting, no header handling, empty
fields kept, trailing ones included).  Lines with fewer than 85 fields are
dropped by ingest and kept in a quarantine table instead; extra fields are
ignored; a header line with 85 fields is ordinary data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.lenient import (lenient_double, lenient_int, readable_double,
                                      readable_int)
from adlens.sources.layout import FIELD_COUNT, log_fields


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw log text files as ``(file_name, line)`` rows, one per line."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def raw_fields(line: Column) -> Column:
    """The fields of a line, split at every comma with empty fields kept."""
    return F.split(line, ",", -1)


def split_raw_fields(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` to ``(file_name, line_no, fields, field_count)``."""
    fields = raw_fields(F.col("line"))
    return lines.select("file_name", "line_no", fields.alias("fields"),
                        F.size(fields).alias("field_count"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines ingest drops: fewer than 85 fields, with their number of fields."""
    count = F.length("line") - F.length(F.replace("line", F.lit(","))) + 1
    return lines.withColumn("field_count", count).where(F.col("field_count") < FIELD_COUNT)


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return lenient_int(field)
    if kind == "double":
        return lenient_double(field)
    return field


def type_log(lines: DataFrame) -> DataFrame:
    """Kept lines as the typed 85-column event table.

    Strings are kept exactly; ints and doubles are parsed leniently, with 0
    and 0.0 for text that does not parse.  The whole conversion is one
    projection inside the scan stage.
    """
    fields = raw_fields(F.col("line"))
    kept = lines.select(fields.alias("_f")).where(F.size("_f") >= FIELD_COUNT)
    return kept.select(*[_typed(F.col("_f").getItem(i), kind).alias(name)
                         for i, (name, kind) in enumerate(log_fields())])


def field_quality(lines: DataFrame) -> DataFrame:
    """``(file_name, column_name, line_count, empty, unreadable)`` of the kept lines.

    ``unreadable`` fields are those that typing turns into 0 because they are
    no number of their column's type.  Counts are combined in every task, so
    only one row for each file, column and task is shuffled.
    """
    names, kinds = zip(*log_fields())
    fields = raw_fields(F.col("line"))
    kept = lines.select("file_name", fields.alias("fields")).where(F.size("fields") >= FIELD_COUNT)
    values = kept.select("file_name", F.posexplode("fields").alias("pos", "value")).where(
        F.col("pos") < FIELD_COUNT)
    value = F.col("value")
    # The JVM also reads hexadecimal numbers; nothing that writes logs means them.
    lost = (F.when(_column_is(kinds, "int"), readable_int(value).isNull())
            .when(_column_is(kinds, "double"),
                  readable_double(value).isNull() | F.lower(value).contains("x"))
            .otherwise(False))
    counts = values.groupBy("file_name", "pos").agg(
        F.count("*").alias("line_count"), F.count_if(value == "").alias("empty"),
        F.count_if((value != "") & lost).alias("unreadable"))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("pos") + 1)
    return counts.select("file_name", name.alias("column_name"), "line_count", "empty",
                         "unreadable")


def _column_is(kinds: tuple[str, ...], kind: str) -> Column:
    return F.col("pos").isin([i for i, k in enumerate(kinds) if k == kind])
