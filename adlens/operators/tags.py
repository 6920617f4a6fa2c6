"""Profile tags of ad events.

Each family is a ``Column`` holding an ``array<struct<tag string, weight
int>>`` computed from one event row, so all families of an event are built
in a single projection and turned into rows with one ``inline``.  Keyword
tags are the only family filtered against a table (the stop list); that is
an anti-join on the keyword token, which Catalyst broadcasts when the stop
list is small.

Families and their tags:

* ad slot: ``LC`` + slot type padded to two digits (types <= 0 give none),
  ``LN`` + slot type name when not empty;
* app: ``APP`` + logged name, else the dictionary name, else ``未知``;
* channel: ``CN`` + ad platform provider id, ``CN未知`` for id 0;
* device: coded operating system, network and carrier tags;
* keywords: ``K`` + each ``|``-separated token of 3 to 8 UTF-16 units that
  is not a stop word (repeats kept);
* region: ``ZP`` + province, ``ZC`` + city (``ZC未知`` for an empty city);
* business area: each cached business-area name of the event's cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.labels import UNKNOWN
from adlens.functions.text import utf16_length
from adlens.operators.geo import area_names, lookup_areas
from adlens.operators.lookups import backfill_app_name

# Device tag codes: operating system by client code, network by exact network
# name, carrier by exact carrier name, each with the code for anything else.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN, KEYWORD_MAX = 3, 8
KEYWORD_FAMILY = "K"
# Families made from an event as logged, and those that need what ``enrich_for_tags`` adds.
LOG_FAMILIES = ("LC", "CN", "D", KEYWORD_FAMILY, "Z")
LOOKUP_FAMILIES = ("APP", "BA")

TAG_TYPE = "array<struct<tag:string,weight:int>>"


def tag(text: Column, weight: int | Column = 1) -> Column:
    return F.struct(text.alias("tag"), F.lit(weight).cast("int").alias("weight")
                    if isinstance(weight, int) else weight.cast("int").alias("weight"))


def tags_of(*maybe: Column) -> Column:
    """An array of the given tag structs, NULL entries left out."""
    return F.array_compact(F.array(*maybe))


def ad_space_tags() -> Column:
    code = F.col("adspacetype")
    name = F.col("adspacetypename")
    return tags_of(
        F.when(code > 0, tag(F.format_string("LC%02d", code))),
        F.when(name != "", tag(F.concat(F.lit("LN"), name))))


def app_tags(app_name: Column) -> Column:
    """``app_name`` is the back-filled name (NULL when the app is unknown)."""
    return tags_of(tag(F.concat(F.lit("APP"), F.coalesce(app_name, F.lit(UNKNOWN)))))


def channel_tags() -> Column:
    pid = F.col("adplatformproviderid")
    text = F.when(pid == 0, F.lit("CN" + UNKNOWN)).otherwise(
        F.concat(F.lit("CN"), pid.cast("string")))
    return tags_of(tag(text))


def _coded(column: Column, codes: dict, other: str) -> Column:
    expr = None
    for value, code in codes.items():
        expr = (F.when(column == value, code) if expr is None
                else expr.when(column == value, code))
    return expr.otherwise(other)


def device_tags() -> Column:
    return tags_of(
        tag(_coded(F.col("client"), OS_CODES, OS_OTHER)),
        tag(_coded(F.col("networkmannername"), NETWORK_CODES, NETWORK_OTHER)),
        tag(_coded(F.col("ispname"), CARRIER_CODES, CARRIER_OTHER)))


def keyword_tokens() -> Column:
    """Tokens of 3 to 8 UTF-16 units of ``keywords`` split at every ``|``."""
    tokens = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    return F.filter(tokens, lambda t: utf16_length(t).between(KEYWORD_MIN, KEYWORD_MAX))


def keyword_tags() -> Column:
    """Keyword tags before stop words are removed (see ``drop_stopword_tags``)."""
    return F.transform(keyword_tokens(), lambda t: tag(F.concat(F.lit(KEYWORD_FAMILY), t)))


def region_tags() -> Column:
    city = F.col("cityname")
    return tags_of(
        tag(F.concat(F.lit("ZP"), F.col("provincename"))),
        tag(F.concat(F.lit("ZC"), F.when(city == "", F.lit(UNKNOWN)).otherwise(city))))


def business_area_tags(areas: Column) -> Column:
    return F.transform(area_names(areas), lambda n: tag(n))


def family_rows(events: DataFrame, family: Column, keep: Sequence[str] = ("sessionid",)
                ) -> DataFrame:
    """One ``(keep..., tag, weight)`` row per tag of one family column."""
    return events.select(*keep, F.inline(family))


def drop_stopword_tags(rows: DataFrame, stopwords: DataFrame,
                       family_col: str = "_family") -> DataFrame:
    """Remove keyword tag rows whose token is a stop word (exact match)."""
    stop = stopwords.select(F.col("word").alias("_stop"))
    probe = F.when(F.col(family_col) == KEYWORD_FAMILY, F.substring(F.col("tag"), 2, 1 << 20))
    return (rows.withColumn("_token", probe)
            .join(stop, F.col("_token") == F.col("_stop"), "left_anti")
            .drop("_token", family_col))


def keyword_tag_rows(events: DataFrame, stopwords: DataFrame,
                     keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    rows = family_rows(events, keyword_tags(), keep).withColumn("_family",
                                                                F.lit(KEYWORD_FAMILY))
    return drop_stopword_tags(rows, stopwords)


def _marked(family: Column, mark: str) -> Column:
    return F.transform(family, lambda t: F.struct(t["tag"].alias("tag"),
                                                  t["weight"].alias("weight"),
                                                  F.lit(mark).alias("_family")))


def enrich_for_tags(events: DataFrame, dictionary: DataFrame, cells: DataFrame) -> DataFrame:
    """Join the two lookups the tags need: app names and cached business areas."""
    return lookup_areas(backfill_app_name(events, dictionary), cells)


def all_tag_families(extra: Sequence[Column] = ()) -> list[tuple[str, Column]]:
    """(family mark, tag array) of the seven built-in families, then ``extra``."""
    families = [("LC", ad_space_tags()), ("APP", app_tags(F.col("app_name"))),
                ("CN", channel_tags()), ("D", device_tags()),
                (KEYWORD_FAMILY, keyword_tags()), ("Z", region_tags()),
                ("BA", business_area_tags(F.col("areas")))]
    families += [(f"X{i}", fam) for i, fam in enumerate(extra)]
    return families


def event_tag_rows(enriched: DataFrame, stopwords: DataFrame,
                   keep: Sequence[str] = ("sessionid",),
                   extra: Sequence[Column] = (), without: Sequence[str] = ()) -> DataFrame:
    """All tags of every event as ``(keep..., tag, weight)`` rows, repeats kept.

    ``enriched`` comes from ``enrich_for_tags``; events as logged will do
    ``without`` the ``LOOKUP_FAMILIES``.  ``extra`` adds user-defined
    families: ``Column`` expressions of type
    ``array<struct<tag string, weight int>>`` over the event row.
    """
    tagged = F.concat(*[_marked(fam, mark) for mark, fam in all_tag_families(extra)
                        if mark not in without])
    rows = enriched.select(*keep, F.inline(tagged))
    if KEYWORD_FAMILY in without:
        return rows.drop("_family")
    return drop_stopword_tags(rows, stopwords)
