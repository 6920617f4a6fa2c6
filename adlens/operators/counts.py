"""Event counts per province and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_counts(events: DataFrame) -> DataFrame:
    """``(ct, provincename, cityname)``: rows with a non-NULL city per exact pair."""
    return (events.groupBy("provincename", "cityname")
            .agg(F.count("cityname").alias("ct"))
            .select("ct", "provincename", "cityname"))


def keyed_records(counts: DataFrame) -> DataFrame:
    """Each count row rendered as ``[ct,province,city]``, the name of its output."""
    record = F.concat(F.lit("["), F.col("ct").cast("string"), F.lit(","),
                      F.col("provincename"), F.lit(","), F.col("cityname"), F.lit("]"))
    return counts.select(record.alias("record"), "ct", "provincename", "cityname")
