"""The nine-measure KPI report for any grouping of the ad log.

Every dimensional report is one ``groupBy(...).agg(...)``: Spark aggregates
partially inside each scan task (so a hot key such as a dominant app or city
costs one partial row per task, not one row per event), shuffles only those
partial rows on the grouping key, and finishes the sums after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.labels import device_type_label, os_label
from adlens.functions.measures import (MEASURE_INPUTS, MEASURES, STRICT,
                                       measure_aggregates, per_event_flags)

# Names of the seven dimensional reports, in the order they are listed.
REPORTS = ["region", "carrier", "network", "device_type", "os", "media", "channel"]


def event_measures(events: DataFrame, rules: str = STRICT,
                   keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Per-event 0/1 flags and spend amounts, before any grouping."""
    return events.select(*keep, *per_event_flags(rules))


def kpi_report(events: DataFrame, dims: Sequence[str | Column], rules: str = STRICT,
               with_rates: bool = False) -> DataFrame:
    """Nine measures per distinct value of ``dims`` (exact text, NULL is a group).

    ``with_rates`` adds ``win_rate = wins / bids`` and
    ``click_rate = clicks / impressions``, NULL where the divisor is 0.
    """
    report = events.groupBy(*dims).agg(*measure_aggregates(rules))
    if with_rates:
        report = report.withColumns({
            "win_rate": F.try_divide(F.col("wins"), F.col("bids")),
            "click_rate": F.try_divide(F.col("clicks"), F.col("impressions")),
        })
    return report


def dimension_keys(media_name: Column) -> dict[str, Column]:
    """Group key, as text, of each of the seven reports."""
    return {
        "region": F.concat(F.col("provincename"), F.lit(","), F.col("cityname")),
        "carrier": F.col("ispname"),
        "network": F.col("networkmannername"),
        "device_type": device_type_label(),
        "os": os_label(),
        "media": media_name,
        "channel": F.col("adplatformproviderid").cast("string"),
    }


def all_dimensions_report(events: DataFrame, media_name: Column) -> DataFrame:
    """All seven reports in one aggregation over a single scan of the log.

    Uses grouping sets: each row is expanded once per report inside the scan
    stage, aggregated partially, and shuffled once.  Each output row belongs
    to exactly one grouping set, so ``grouping_id`` names its report and the
    one non-NULL key column is its ``dim_value`` (all NULL for the media
    report's unknown-app group).
    """
    keys = dimension_keys(media_name)
    names = list(keys)
    keyed = events.select(*[c.alias(f"k_{n}") for n, c in keys.items()], *MEASURE_INPUTS)
    key_cols = [f"k_{n}" for n in names]
    grouped = keyed.groupingSets([[k] for k in key_cols], *key_cols)
    top = (1 << len(names)) - 1
    report = reduce(
        lambda acc, i: acc.when(F.col("_gid") == top - (1 << (len(names) - 1 - i)),
                                F.lit(names[i])),
        range(1, len(names)),
        F.when(F.col("_gid") == top - (1 << (len(names) - 1)), F.lit(names[0])))
    return (grouped.agg(*measure_aggregates(STRICT), F.grouping_id().alias("_gid"))
            .select(report.alias("report"),
                    F.coalesce(*[F.col(k) for k in key_cols]).alias("dim_value"),
                    *MEASURES))


def report_totals(all_dimensions: DataFrame) -> DataFrame:
    """Grand totals of the nine measures per report."""
    return all_dimensions.groupBy("report").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
