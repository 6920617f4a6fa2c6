"""License statements found by diagonal voting.

All rolling word pairs of a text are joined to the word pairs of license
templates.  A match votes for the diagonal "place in the text minus place in
the template": the words of a quoted template all vote for one diagonal, and
a few added or missing words only shift it.  Votes of neighbouring diagonals
are therefore merged, and a span counts when enough of its template is there:
a word pair that the text repeats counts once for each of its template places.

Phrases are short templates that must stand word for word on one diagonal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.words import gram_hash, text_words

# Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of common license notices, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction":
        "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the "
    "license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license as published by the free software foundation": "gpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}

# Diagonals this close belong to one quotation.
NEIGHBOUR_WORDS = 3


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, least_share: float = 0.7) -> DataFrame:
    """License statements in every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, found`` with one row per row of ``docs``.
    ``found`` holds ``label, phrase, start, share``: whether it is a phrase,
    its first word counted from 0, and the part of the template's word pairs
    that is there (1 for phrases; notices count from ``least_share``).
    NULL and empty texts have no words, and repeated rows repeated results.
    Templates of fewer than two words are refused.
    """
    templates = [(text.split(), label, exact)
                 for group, exact in ((PHRASES if phrases is None else phrases, True),
                                      (NOTICES if notices is None else notices, False))
                 for text, label in group.items()]
    if any(len(words) < 2 for words, _, _ in templates):
        raise ValueError("a template needs two words at least")
    # The templates are constants of a few hundred words, so they are broadcast.
    pairs = docs.sparkSession.createDataFrame(
        [(number, label, exact, len(words) - 1, place, words[place], words[place + 1])
         for number, (words, label, exact) in enumerate(templates)
         for place in range(len(words) - 1)],
        "template int, label string, phrase boolean, pairs int, place int, first string, "
        "second string").withColumn("gram", F.xxhash64("first", "second"))

    # Every text also gives one row at place -1, which stands for the text itself.
    placed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         text_words(F.col("text")).alias("words")).select(
        "row", "doc_id", "words", F.size("words").alias("n_words"),
        F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))).alias("at"))
    words, at = F.col("words"), F.col("at")
    hits = (placed.withColumn("gram", F.when(at >= 0, gram_hash(words, at, 2)))
            .join(F.broadcast(pairs), "gram", "left")
            .where((at < 0) | ((F.get(words, at) == F.col("first"))
                               & (F.get(words, at + 1) == F.col("second"))))
            .select("row", "doc_id", "n_words", "template", "label", "phrase", "pairs",
                    "place", (at - F.col("place")).alias("diagonal")))

    text = ["row", "doc_id", "n_words"]
    template = ["template", "label", "phrase", "pairs"]
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along)
             > F.when(F.col("phrase"), 0).otherwise(NEIGHBOUR_WORDS))
    merged = (hits.repartition("row")
              .withColumn("votes", F.count("*").over(
                  Window.partitionBy("row", "template", "diagonal")))
              .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("quotation", F.sum("new").over(along))
              .groupBy(*text, *template, "quotation")
              .agg((F.count_distinct("place") / F.col("pairs")).alias("share"),
                   F.max_by("diagonal", "votes").alias("start")))
    good = F.col("label").isNotNull() & (
        F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(least_share))
    return (merged.groupBy(*text).agg(F.array_sort(F.collect_list(F.when(good, F.struct(
        "label", "phrase", F.greatest("start", F.lit(0)).cast("long").alias("start"),
        "share")))).alias("found")).drop("row"))
