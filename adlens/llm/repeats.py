"""Exact removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes repeats if its suffix has a neighbour in the
corpus-wide suffix order that begins with the same ``length`` bytes.  Sorting
the suffixes of every byte would take many times the corpus, so suffixes are
sorted in three rounds, each on what the one before left open:

1. Every window of ``length`` bytes is served by an anchor: its 64-byte run
   with the smallest hash.  Equal windows have equal anchors.  Only suffixes
   that begin at anchors are sorted, about one in 170, together with a
   fingerprint of the whole stretch of text that the anchor serves.  Equal
   stretches repeat completely; an anchor found once rules out its windows.
2. Stretches that share their anchor but differ, at the edges of repeated
   passages, are cut into blocks of 16 windows and sorted by the text that
   all windows of a block have in common.
3. The few blocks still open are sorted window by window.

In each round sampled splitters deal the suffixes into ranges of their
leading bytes, each range is sorted on its own, leading bytes first and the
rest by its fingerprint within ties, and neighbours are compared, in the last
round also across the ends of ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import if_small, in_small_batches, saved
from adlens.llm.ngrams import span_hashes, text_bytes

GRAM = 64
# Windows that are compared together in the second round.
BLOCK = 16
# Suffixes sorted in one task.
ROWS_PER_RANGE = 1_000_000
ROW = ["row_file", "row_index"]
SUFFIX = ("lead", "core", "stretch", "first", "last", "anchor")


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes, and the windows that each one serves.

    Returns each anchor's place and hash and the starts of its first and last
    window.
    """
    count = len(data) - GRAM + 1
    best = span_hashes(data, np.arange(count), np.arange(GRAM, count + GRAM))
    place = np.arange(count, dtype=np.int32)
    span, reach = 1, length - GRAM + 1
    while span < reach:  # minima over twice the span, until it is the whole window
        step = min(span, reach - span)
        later = best[step:] < best[:-step]
        place = np.where(later, place[step:], place[:-step])
        best = np.where(later, best[step:], best[:-step])
        span += step
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return place[first], best[first], first, last


def leading_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first seven bytes of each suffix as a number that sorts like them."""
    out = np.zeros(len(starts), dtype=np.int64)
    for i in range(7):
        out = (out << 8) | data[starts + i]
    return out


def _suffixes(data: np.ndarray, place: np.ndarray, core: np.ndarray, first: np.ndarray,
              last: np.ndarray, anchor: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Suffixes at ``place`` for the stretches of windows ``first`` to ``last``."""
    stretch = span_hashes(data, first, last + length) + (last - first).astype(np.uint64)
    return {"lead": leading_bytes(data, place), "core": core.view(np.int64),
            "stretch": stretch.view(np.int64), "first": first.astype(np.int32),
            "last": last.astype(np.int32), "anchor": anchor.astype(np.int32)}


def anchored_suffixes(text: str | None, length: int) -> dict[str, np.ndarray]:
    """First round: one suffix for each anchor."""
    data = text_bytes(text)
    if len(data) < length:
        return dict.fromkeys(SUFFIX, [])
    place, gram, first, last = anchors(data, length)
    return _suffixes(data, place, gram, first, last, place, length)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owners and running numbers of ``counts[i]`` elements each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def block_suffixes(text: str, open_: list, length: int) -> dict[str, np.ndarray]:
    """Second round: one suffix for each block of windows of the ``open_`` stretches.

    Blocks are counted from the anchor, so that equal windows fall into equal
    blocks.
    """
    data = text_bytes(text)
    first, last, anchor = (np.array([s[k] for s in open_]) for k in ("first", "last", "anchor"))
    low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
    owner, number = _spread(high - low + 1)
    block = low[owner] + number
    nearest = anchor[owner] - BLOCK * block  # start of the block's last possible window
    core = span_hashes(data, nearest, nearest - BLOCK + 1 + length)
    return _suffixes(data, nearest, core, np.maximum(first[owner], nearest - BLOCK + 1),
                     np.minimum(last[owner], nearest), anchor[owner], length)


def window_suffixes(text: str, open_: list, length: int) -> dict[str, np.ndarray]:
    """Third round: every window of the ``open_`` stretches."""
    data = text_bytes(text)
    first, last = (np.array([s[k] for s in open_]) for k in ("first", "last"))
    owner, number = _spread(last - first + 1)
    start = first[owner] + number
    return {"lead": leading_bytes(data, start),
            "core": span_hashes(data, start, start + length).view(np.int64),
            "first": start.astype(np.int32)}


def _per_text(function, kind: str, *columns: Column) -> Column:
    """``function`` over rows of columns, giving an array of structs of type ``kind``."""
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # one column comes as a series, several as a tuple
            series = (batch,) if isinstance(batch, pd.Series) else batch
            yield pd.DataFrame([function(*row) for row in zip(*series)])
    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, ...]],
                           "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, kind)(*columns)


def _each_suffix(docs: DataFrame, function, length: int, names: tuple[str, ...],
                 *columns: str) -> DataFrame:
    """A row for each suffix that ``function`` takes from a row of ``docs``."""
    kinds = ", ".join(f"{n} array<{'int' if n in ('first', 'last', 'anchor') else 'long'}>"
                      for n in names)
    found = _per_text(lambda *row: function(*row, length), kinds, *map(F.col, columns))
    return (docs.select(*ROW, found.alias("found"))
            .select(*ROW, F.explode(F.arrays_zip(*[F.col(f"found.{n}").alias(n) for n in names])
                                    ).alias("one")).select(*ROW, "one.*"))


def _sorted_ranges(suffixes: DataFrame, rows: int, keys: list[str], compare, schema: str
                   ) -> DataFrame:
    """``compare`` over each range of the suffix order, sorted by ``keys``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            # Ties of the leading key are ordered by the next one, and so on.
            yield compare(pd.concat(parts, ignore_index=True).sort_values(
                keys, ignore_index=True))
    sessions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(sessions, -(-rows // ROWS_PER_RANGE))
    return suffixes.repartitionByRange(ranges, *keys, *ROW).mapInPandas(run, schema)


def _compare_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """Which stretches repeat, and which differ from others with the same core.

    Whatever touches the end of the range is left open, so nothing is missed.
    """
    core, stretch = rows["core"].to_numpy(), rows["stretch"].to_numpy()
    new_core = np.diff(core, prepend=~core[:1]) != 0
    new_stretch = new_core | (np.diff(stretch, prepend=~stretch[:1]) != 0)
    group, run = np.cumsum(new_core) - 1, np.cumsum(new_stretch) - 1
    differ = np.bincount(group, weights=new_stretch) > 1
    differ[[0, -1]] = True
    repeated = np.bincount(run)[run] > 1
    # One of several equal stretches stands for all of them in the next round.
    opened = differ[group] & new_stretch
    rows = rows.assign(repeated=repeated, opened=opened)
    return rows.loc[repeated | opened, [*ROW, "first", "last", "anchor", "repeated", "opened"]]


def _compare_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows that repeat within the range, and one witness of its first and last string."""
    lead, core = rows["lead"].to_numpy(), rows["core"].to_numpy()
    new = (np.diff(lead, prepend=~lead[:1]) != 0) | (np.diff(core, prepend=~core[:1]) != 0)
    run = np.cumsum(new) - 1
    repeated = np.bincount(run)[run] > 1
    edge = new & ((run == 0) | (run == run[-1]))
    return rows.assign(repeated=repeated, edge=edge)[repeated | edge]


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching ``[first, last)`` spans of a row as one."""
    order = Window.partitionBy(*ROW).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("new").over(order)).groupBy(*ROW, "span")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Maximal byte runs of ``docs`` covered by strings of ``length`` bytes that occur twice.

    ``docs`` has ``text`` and the row ids of ``with_row_ids``.  Returns
    ``row_file, row_index, spans`` with ``first`` and ``last`` (exclusive) of
    each run, only for rows that have any.  Strings never cross rows, and
    occurrences in the same row count and may overlap.  NULL and shorter texts
    have no such strings.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings must have {2 * GRAM} bytes at least")
    docs = in_small_batches(docs)

    def round_of(suffixes: DataFrame, name: str) -> DataFrame:
        suffixes = saved(suffixes, name)
        return saved(_sorted_ranges(
            suffixes, suffixes.count(), ["lead", "core", "stretch"], _compare_stretches,
            "row_file long, row_index long, first int, last int, anchor int, repeated boolean, "
            "opened boolean"), f"{name}-compared")

    def left_open(stretches: DataFrame) -> DataFrame:
        """The documents with stretches for the next round, and these stretches."""
        lists = stretches.where("opened").groupBy(*ROW).agg(
            F.collect_list(F.struct("first", "last", "anchor")).alias("open"))
        return docs.select(*ROW, "text").join(if_small(saved(lists, "suffixes-open"), "open"), ROW)

    stretches = round_of(_each_suffix(docs, anchored_suffixes, length, SUFFIX, "text"), "suffixes")
    parts = round_of(_each_suffix(left_open(stretches), block_suffixes, length, SUFFIX,
                                  "text", "open"), "suffix-blocks")
    windows = parts.where("opened").agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    compared = saved(_sorted_ranges(
        _each_suffix(left_open(parts), window_suffixes, length, ("lead", "core", "first"),
                     "text", "open"), windows, ["lead", "core"], _compare_windows,
        "row_file long, row_index long, lead long, core long, first int, repeated boolean, "
        "edge boolean"), "suffix-windows")
    # Strings that end one range and begin another; two rows per range at most.
    across = (compared.where("edge").groupBy("lead", "core").agg(F.count("*").alias("ranges"))
              .where(F.col("ranges") > 1).select("lead", "core"))
    single = compared.where("edge and not repeated").join(if_small(across), ["lead", "core"])

    def covered(found: DataFrame, last: str) -> DataFrame:
        return found.select(*ROW, "first", (F.col(last) + length).alias("last"))

    spans = (covered(stretches.where("repeated"), "last")
             .unionByName(covered(parts.where("repeated"), "last"))
             .unionByName(covered(compared.where("repeated"), "first"))
             .unionByName(covered(single, "first")))
    return _merged(spans).groupBy(*ROW).agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """Bytes of ``text`` outside ``spans``, with the counts of removed bytes.

    A struct of ``n_bytes, n_removed, n_spans, kept_sha256, kept``.  A cut can
    fall inside a character, so ``kept`` is binary.
    """
    def cut(text: str | None, spans: list | None) -> dict:
        data = text_bytes(text).tobytes()
        kept, at = [], 0
        runs = [] if spans is None else [(s["first"], s["last"]) for s in spans]
        for first, last in runs:
            kept.append(data[at:first])
            at = last
        rest = b"".join([*kept, data[at:]])
        return {"n_bytes": len(data), "n_removed": len(data) - len(rest), "n_spans": len(runs),
                "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest}
    return _per_text(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                     "kept binary", text, spans)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and the row ids of ``with_row_ids``.
    """
    spans = if_small(saved(repeated_spans(docs, length), "repeated-spans"), "spans")
    return (docs.select(*ROW, "doc_id", "text").join(spans, ROW, "left")
            .select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("cut"))
            .select("doc_id", "cut.*"))
