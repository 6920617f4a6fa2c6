"""Side inputs of the jobs: the app dictionary and the keyword stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zero-based tab-separated fields of a dictionary line that hold the app
# name and the app id; shorter lines are ignored.
APP_NAME_FIELD = 1
APP_ID_FIELD = 4
MIN_DICT_FIELDS = 5


def parse_app_dict(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` text lines to one ``(appid, appname)`` per app id.

    Lines are split at every tab with empty fields kept; lines with fewer
    than five fields are ignored; for a repeated id the line with the largest
    ``line_no`` wins.  Text is kept exactly (no trimming; '' is a name).
    """
    fields = F.split(F.col("line"), "\t", -1)
    return (lines
            .where(F.size(fields) >= MIN_DICT_FIELDS)
            .select(F.col("line_no"),
                    fields.getItem(APP_ID_FIELD).alias("appid"),
                    fields.getItem(APP_NAME_FIELD).alias("appname"))
            .groupBy("appid")
            .agg(F.max_by("appname", "line_no").alias("appname")))


def load_stopwords(words: DataFrame, distinct: bool = True) -> DataFrame:
    """The stop list as a set of exact words ('' included, nothing trimmed).

    ``distinct=False`` keeps repeated words, which is enough for filtering
    with an anti-join and saves the shuffle of the de-duplication.
    """
    kept = words.select("word").where(F.col("word").isNotNull())
    return kept.distinct() if distinct else kept
