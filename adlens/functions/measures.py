"""The nine funnel and spend measures of the KPI reports.

Two rule sets exist.  ``strict`` is the rule set of every dimensional report;
``inclusive`` is the rule set of the SQL form of the region report, which
counts any ``processnode >= 1`` as a raw request, any ``>= 2`` as a valid one,
and does not test ``isbid`` for a won bid.

*Billed* below means ``iseffective = 1 AND isbilling = 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = "strict"
INCLUSIVE = "inclusive"

COUNT_MEASURES = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                  "impressions", "clicks"]
AMOUNT_MEASURES = ["win_amount", "payment_amount"]
MEASURES = COUNT_MEASURES + AMOUNT_MEASURES

# Columns of the log that the measures read.
MEASURE_INPUTS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid",
                  "iswin", "adorderid", "winprice", "adpayment"]


def _is(name: str, value: int) -> Column:
    return F.col(name) == value


def count_conditions(rules: str = STRICT) -> dict[str, Column]:
    """One boolean condition per counted measure, in report order."""
    request = _is("requestmode", 1)
    node = F.col("processnode")
    billed = _is("iseffective", 1) & _is("isbilling", 1)
    won = _is("iswin", 1) & (F.col("adorderid") != 0)
    if rules == STRICT:
        raw = request & node.isin(1, 2, 3)
        valid = request & node.isin(2, 3)
        wins = billed & _is("isbid", 1) & won
    elif rules == INCLUSIVE:
        raw = request & (node >= 1)
        valid = request & (node >= 2)
        wins = billed & won
    else:
        raise ValueError(f"unknown rules {rules!r}")
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": request & (node == 3),
        "bids": billed & _is("isbid", 1),
        "wins": wins,
        "impressions": _is("iseffective", 1) & _is("requestmode", 2),
        "clicks": _is("iseffective", 1) & _is("requestmode", 3),
    }


def spend_condition() -> Column:
    """Rows whose prices count towards the two amounts (same in both rule sets)."""
    return _is("iseffective", 1) & _is("isbilling", 1) & _is("iswin", 1)


def spent(price: str) -> Column:
    """The price of a spending row, else 0.0 (NaN prices stay NaN)."""
    return F.when(spend_condition(), F.col(price)).otherwise(F.lit(0.0))


def measure_aggregates(rules: str = STRICT) -> list[Column]:
    """Aggregate expressions for the nine measures, named as in ``MEASURES``.

    Counts are ``count_if`` (bigint).  Amounts are summed first and divided by
    1000 once, so they do not depend on how rows are split across tasks more
    than floating-point addition itself does.
    """
    aggs = [F.count_if(cond).alias(name) for name, cond in count_conditions(rules).items()]
    aggs.append((F.sum(spent("winprice")) / 1000.0).alias("win_amount"))
    aggs.append((F.sum(spent("adpayment")) / 1000.0).alias("payment_amount"))
    return aggs


def per_event_flags(rules: str = STRICT) -> list[Column]:
    """The same measures for one event: 0/1 flags and the two amounts."""
    singular = {"raw_requests": "raw_request", "valid_requests": "valid_request",
                "ad_requests": "ad_request", "bids": "bid", "wins": "win",
                "impressions": "impression", "clicks": "click"}
    cols = [F.when(cond, 1).otherwise(0).alias(singular[name])
            for name, cond in count_conditions(rules).items()]
    cols.append((spent("winprice") / 1000.0).alias("win_amount"))
    cols.append((spent("adpayment") / 1000.0).alias("payment_amount"))
    return cols
