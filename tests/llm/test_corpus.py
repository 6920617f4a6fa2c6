"""Corpus operators against brute force, on small rows that include odd ones.

All texts, addresses, numbers and labels here are made up for the tests.
"""

import collections
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.llm import (decontaminate, licenses, mixing, near_duplicates, neighbours,
                        personal_data, quality, repeats, sharding, toxicity)
from adlens.llm.common import with_row_ids

DOCS = "doc_id long, text string, source string, shard string"
SYLLABLES = ["ka", "lo", "mi", "tu", "re", "sa", "no", "pe", "vi", "du"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(words))


def frame(spark, texts):
    """One row per text, plus a repeated row, a NULL id, a NULL text and an empty text."""
    rows = [(i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None, "x"), (900, None, "s0", None), (901, "", "s1", "x")]
    return spark.createDataFrame(rows, DOCS)


REGEXES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    out = []
    for kind, pattern in REGEXES.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], list(REGEXES).index(s[0])))


def test_anchored_parsers_match_the_patterns():
    rng = random.Random(4)
    pieces = ["a@b.c", "@", ".", "1", "25", "+", "-", " ", "(", ")", "x.y", "4111 1111 1111 1111",
              "10.0.0.1", "+1 (555) 010-2030", "é", "999", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        got = [s for s in personal_data.find_spans(text) if s[0] in REGEXES]
        assert got == plain_spans(text), text


def test_accounts_and_logins():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, then ftp://me:pw@host.example/x and SSN 078-05-1120."
    assert {(k, text[a:b]) for k, a, b in personal_data.find_spans(text)} >= {
        ("account", "GB82 WEST 1234 5698 7654 32"), ("login", "ftp://me:pw@host.example/x"),
        ("account", "078-05-1120")}
    assert personal_data.find_spans(text.replace("GB82", "GB83"))[0][0] != "account"


def test_personal_data_keeps_every_row(spark):
    got = personal_data.find_personal_data(frame(spark, ["me@x.org", "none"])).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in got) == [
        ("0", 1), ("0", 1), ("1", 0), ("900", 0), ("901", 0), ("None", 1)]


@pytest.mark.parametrize("model,mark", [(toxicity, " zorgfoul "), (quality, " %%% ### ")])
def test_classifiers_find_a_planted_signal(spark, model, mark):
    texts = [prose(i, 40) + (mark * 3 if i % 4 == 0 else "") for i in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)], dtype=int)
    fitted = model.train(texts[:300], labels[:300])
    scores = fitted.scores(pd.Series(texts[300:])).to_numpy()
    assert ((scores >= 0.5) == labels[300:]).mean() > 0.97
    odd = frame(spark, [texts[0], "a", "x" * 300_000]).select(fitted.score(F.col("text")).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())
    assert 0 <= model.train([], np.array([])).scores(pd.Series([None, "a"])).max() <= 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]  # many copies
    vectors[[7, 40]] *= 50  # very long vectors, one of them also a query
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [1.0, None] * 6),
           (None, [1.0] * 12), (5004, [1.0, 2.0]), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 20 = 0 and vec_id < 5000")
    for pruning, least in ((neighbours.PRUNING, 1.0), (1.1, 0.9)):
        got = neighbours.nearest(df, queries, 10, pruning).toPandas().groupby("query_id")
        found = 0
        for q in range(0, 1500, 20):
            scores = np.round(vectors @ vectors[q], 9)
            want = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
            assert len(got.get_group(q)) == 10
            found += len(set(want) & set(got.get_group(q).vec_id))
        assert found >= least * 750


def test_repeats_match_brute_force(spark):
    passage, shared = prose(1, 80), prose(2, 60)
    texts = [prose(3, 60) + passage + prose(4, 30), passage + prose(5, 20) + shared,
             shared[7:] + prose(6, 50) + passage[3:400], "ab" * 300, "é" * 250, prose(7, 90), "short"]
    docs = frame(spark, texts)
    length = 150
    data = [(r.text or "").encode() for r in docs.collect()]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        want.append(bytes(np.frombuffer(d, dtype=np.uint8)[~gone]))
    got = repeats.remove_repeats(with_row_ids(docs), length).collect()
    assert sorted(bytes(r.kept) for r in got) == sorted(want)


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)  # so that the group spans blocks
    base = prose(1, 120).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 120, 4)]
    texts += [prose(i, 60) for i in range(50, 60)] + ["!!!", "!!!", "two words", "Two  words."]
    docs = frame(spark, texts)
    sets = [set(near_duplicates.shingles(r.text).tolist()) for r in docs.collect()]
    links = sorted(sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i and a and b)
                   for i, a in enumerate(sets))
    got = near_duplicates.near_duplicates(with_row_ids(docs)).toPandas()
    assert sorted(got.n_links) == links
    classes = got[got.doc_id < 900].groupby("class_id")
    assert len(classes.get_group(0)) == 31 and classes["first"].sum().max() == 1
    assert classes["first"].sum().sum() == classes.ngroups


def test_mix_keeps_targets_and_reruns_agree(spark):
    docs = frame(spark, [prose(i, 5 + i % 40) for i in range(300)])
    sizes = docs.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("source_size"))
    targets = mixing.capped_targets(sizes.withColumn("weight", F.lit(1.0)),
                                    1.2 * sizes.agg(F.sum("source_size")).first()[0], 2.0)
    rows = with_row_ids(docs)
    first, again = (mixing.copies_to_take(rows, targets).toPandas() for _ in range(2))
    assert sorted(zip(first.row_index, first.copies)) == sorted(zip(again.row_index, again.copies))
    assert len(first) == 304 and first.copies.between(0, 2).all()
    for _, source in first.groupby("source", dropna=False):
        assert abs((source.copies * source["size"]).sum() - source.target.iloc[0]) <= 45
    assert mixing.mix(docs, targets).count() == first.copies.sum()


def test_rounding_keeps_sums_and_expected_shares():
    size = np.array([3000, 900, 800] + [40, 50, 60] * 40)
    rows = pd.DataFrame({"size": size, "words": size * 0.3, "doc_id": range(len(size)),
                         "text_hash": 0, "row_index": range(len(size))})
    rounded = np.array([mixing.round_fractions(rows, seed, last=True).sort_index()["words"]
                        for seed in range(1500)])
    assert np.isin(rounded / size, (0, 1)).all()
    assert abs((rounded / size).mean(axis=0) - 0.3).max() < 0.06
    missed = abs(rounded.sum(axis=1) - 0.3 * size.sum())
    assert np.quantile(missed, 0.5) < 60 and missed.max() < 3000


def test_shards_are_exact_and_complete(spark):
    docs = frame(spark, [str(i) for i in range(997)]).repartition(5)
    got = sharding.shuffle_into_shards(docs, 8).toPandas()
    assert list(got.columns) == ["doc_id", "text", "source", "shard", "slot"]
    assert sorted(map(str, got.text)) == sorted(map(str, docs.toPandas().text))
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and len(shard) in (125, 126)
    assert sharding.shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_license_phrases_and_notices(spark):
    notice = next(iter(licenses.NOTICES))
    texts = ["x MIT License, mit license; CC BY", notice.replace("free of charge", "free"),
             "the GNU General\nPublic License v3", "general public license", "mit"]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert [(f.label, f.start) for f in got[0].found] == [("cc-by", 5), ("mit", 1), ("mit", 3)]
    assert [(f.label, f.phrase) for f in got[1].found] == [("mit", False)]
    assert [f.label for f in got[2].found] == ["gpl"]
    assert not got[3].found and not got[4].found and got[900].n_words == 0


def test_repeated_words_are_no_license_notice(spark):
    notice = next(iter(licenses.NOTICES))
    texts = ["the software " * 12, "read the license, accept the license, " * 10,
             "the software " * 12 + notice]
    got = {r.doc_id: r.found for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert not got[0] and not got[1]
    assert [(f.label, f.share) for f in got[2]] == [("mit", 1.0)]


def test_benchmark_items_are_found(spark):
    items = [prose(100 + i, 15 + i) for i in range(30)]
    changed = items[29].split()
    changed[-1] = "changed"
    texts = [prose(i, 50) + " " + items[i].upper().replace(" ", ", ") + " " + prose(i + 40, 9)
             for i in range(29)]
    texts += [" ".join(changed), prose(99, 200), " ".join(items[5].split()[:8])]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (77, None), (None, "a")],
                                      "item_id long, text string")
    got = decontaminate.find_items(with_row_ids(frame(spark, texts)), benchmark).toPandas()
    named = got.dropna()  # the row without an id may come anywhere
    assert set(zip(named.doc_id, named.item_id)) == {(i, i) for i in range(30)}
    assert len(got) == 32 and (got.similarity >= 0.8).all()


def test_benchmark_items_with_other_edges_are_found(spark):
    items = [prose(1000 + i, 104) for i in range(400)]
    # A tenth of the words at one edge is replaced: 90 of 110 shingles are common.
    texts = [prose(5000 + i, 10) + " " + " ".join(item.split()[10:]) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.find_items(with_row_ids(frame(spark, texts)), benchmark).toPandas()
    named = got.dropna()
    assert set(zip(named.doc_id, named.item_id)) == {(i, i) for i in range(400)}
    assert np.allclose(got.similarity, 90 / 110)
