"""The corpus jobs over small tables, against plain Python.

All texts, addresses, numbers and labels here are made up for the tests.  The
tables hold NULLs, repeated rows, empty and very long texts, and columns whose
names the jobs might use themselves.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from adlens.llm import jobs
from adlens.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tests.llm.test_corpus import plain_spans, prose

EXTRA = {"shard": "string", "copies": "string", "_lot": "int", "_copies": "int", "words": "string",
         "row_index": "string", "class_id": "string", "term": "string"}
DOCS = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"{name} {kind}" for name, kind in EXTRA.items())
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
CORPUS_JOBS = [jobs.personal_data_report, jobs.toxicity_scores, jobs.quality_scores,
               jobs.repeated_text_removed, jobs.similar_documents, jobs.mixed_documents,
               jobs.license_statements, jobs.benchmark_matches, jobs.sharded_documents,
               jobs.encoded_documents, jobs.benchmark_search, jobs.coded_vectors,
               jobs.nearest_vectors]


def item_text(i):
    return prose(900 + i, 12 + i) + "."


def texts():
    passage = prose(1, 90)
    rows = [prose(i, 20 + 7 * i) for i in range(40)]
    rows += [f"{prose(i, 30)} {passage} {prose(i + 1, 9)}" for i in range(50, 53)]
    rows += [f"{prose(60 + i, 25)} {item_text(i)} {prose(70 + i, 5)}" for i in range(6)]
    rows += ["", None, " \n", "Write to me@x.example or +1 (555) 010-2030, 4111 1111 1111 1111, "
             "10.0.0.1; MIT License and cc BY. The GNU general public license, Apache License",
             "É é İ K ſ 日本語   x" * 3, "z" * 30_000, "12 " * 9_000, prose(5, 8_000)]
    return rows


def write(spark, folder, docs, items, vectors):
    source = [None, "web", "books", "code", "web", "web"]
    rows = [(i if i != 7 else None, t, "en", source[i % 6], *["x" if k == "string" else 1
                                                              for k in EXTRA.values()])
            for i, t in enumerate(docs)]
    rows += rows[:2]
    tables = {
        "documents": (rows, DOCS),
        "benchmark": (items + items[:1], "item_id long, text string"),
        "labels": ([(i, i % 2, int(i % 5 == 0)) for i in range(len(docs))] + [(None, 1, None)] * (
            len(docs) > 0), "doc_id long, quality int, toxic int"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), [(r[0], r[1], r[3]) for r in rows]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=32).tolist(), i % 3 if i % 7 else None) for i in range(300)]
    vectors += [(500, None, 1), (501, [float("nan")] * 32, 1), (502, [1.0, None] * 16, 1),
                (503, [0.0] * 32, None), (None, [1.0] * 32, 2), (504, vectors[3][1], 2)]
    items = [(i, item_text(i)) for i in range(6)] + [(6, None), (7, "no such"), (8, "")]
    folder, rows = write(spark, tmp_path_factory.mktemp("corpus"), texts(), items, vectors)
    return folder, rows, items, vectors


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), [], [], [])[0]


@pytest.mark.parametrize("job", CORPUS_JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_personal_data_digests(spark, tables):
    want = []
    for doc_id, text, _ in tables[1]:
        spans = plain_spans(text or "")
        kinds = Counter(s[0] for s in spans)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want.append((doc_id, *[kinds[k] for k in ("email", "ip", "card", "phone")],
                     hashlib.sha256(listed.encode()).hexdigest()))
    got = jobs.personal_data_report(spark, tables[0])
    assert rows_of(got, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(
        want, key=str)


@pytest.mark.parametrize("job,folds,fold", [(jobs.toxicity_scores, 5, 0), (jobs.quality_scores, 3, 1)])
def test_scores_cover_all_documents(spark, tables, job, folds, fold):
    got = job(spark, tables[0]).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in tables[1])
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.held_out == (r.doc_id is not None
                              and zlib.crc32(str(r.doc_id).encode()) % folds == fold)


def test_repeated_text_digests(spark, tables):
    data = [(d, (t or "").encode()) for d, t, _ in tables[1]]
    seen = Counter(x[i:i + 400] for _, x in data for i in range(len(x) - 399))
    want = []
    for doc_id, x in data:
        gone = np.zeros(len(x) + 2, dtype=int)
        for i in range(len(x) - 399):
            if seen[x[i:i + 400]] > 1:
                gone[i + 1:i + 401] = 1
        kept = bytes(b for b, g in zip(x, gone[1:]) if not g)
        want.append((doc_id, len(x), int(gone.sum()), int((np.diff(gone) == 1).sum()),
                     hashlib.sha256(kept).hexdigest()))
    got = jobs.repeated_text_removed(spark, tables[0])
    assert rows_of(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(
        want, key=str)


def test_mix_meets_its_targets(spark, tables):
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in tables[1]]
    sources = defaultdict(int)
    for n, (_, _, source) in zip(size, tables[1]):
        sources[source] += n
    weight = dict(zip(sorted(s for s in sources if s) + [None], (3, 1, 2, 3)))
    target, free = {}, set(sources)
    while True:  # sources above their limit get it, the others share the rest
        rest = 1.5 * sum(sources.values()) - sum(2 * sources[s] for s in set(sources) - free)
        target = {s: rest * weight[s] / sum(weight[f] for f in free) if s in free
                  else 2 * sources[s] for s in sources}
        over = {s for s in free if target[s] > 2 * sources[s] + 1e-9}
        if not over:
            break
        free -= over
    got = jobs.mixed_documents(spark, tables[0]).toPandas()
    assert sorted(got["size"]) == sorted(size) and (got.taken <= 2 * got["size"]).all()
    names = {round(n, 6): s for s, n in sources.items()}
    for n, rows in got.groupby("source_size"):
        assert np.allclose(rows.target, target[names[n]])
        # One very long text makes most of a source here, so a part of it may be missed.
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= max(60, 0.05 * rows.target.iloc[0])


def test_license_phrases_are_counted(spark, tables):
    want = []
    for doc_id, text, _ in tables[1]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            "[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        want.append((doc_id, len(words), len(found), min(starts, default=None),
                     max(starts, default=None), ",".join(sorted({label for _, label in found}))))
    got = jobs.license_statements(spark, tables[0])
    assert rows_of(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
                   ) == sorted(want, key=str)


def test_shards_are_even_and_gapless(spark, tables):
    got = jobs.sharded_documents(spark, tables[0]).toPandas()
    data = [(t or "").encode() for _, t, _ in tables[1]]
    assert sorted(zip(got["size"], got.text_crc32)) == sorted(
        (len(x) + 1, zlib.crc32(x)) for x in data)
    counts = got.groupby("shard").size()
    assert counts.max() - counts.min() <= 1 and set(got["law"]) == {"rows"}
    assert got.shard.between(0, 15).all() and got.grown_shard.isna().all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_ids_are_those_of_the_vocabulary(spark, tables, tokenizer_file):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=read_ranks(tokenizer_file))
    want = []
    for doc_id, text, _ in tables[1]:
        ids = plain.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    got = jobs.encoded_documents(spark, tables[0], tokenizer_file)
    assert rows_of(got, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(
        want, key=str)


def ranked(docs, items, k):
    """The best documents of each item by the stated formula, every document scored."""
    def terms(text):
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain))
    counted = [(d, c, sum(c.values())) for d, c in ((d, terms(t)) for d, t in docs) if c]
    n_docs, n_words = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c, n in counted:
            m = 100 - 75 + 75 * n * n_docs // n_words
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if unnamed else doc_id, -score)
                for rank, (score, unnamed, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_ranks_like_scoring_everything(spark, tables):
    got = jobs.benchmark_search(spark, tables[0])
    assert rows_of(got, "item_id", "rank", "doc_id", "score") == ranked(
        [r[:2] for r in tables[1]], tables[2], 10)


def test_codes_match_plain_rounds(spark, tables):
    kept = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int), label)
            for i, v, label in tables[3] if v and all(x is not None and math.isfinite(x) for x in v)]
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, 2)
    by_id = sorted((i, row) for row, (i, _, _) in enumerate(kept) if i is not None)
    books = parts[[row for _, row in by_id[:64]]].transpose(1, 0, 2).copy()

    def distances():
        return ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)

    for _ in range(2):
        nearest = distances().argmin(axis=2)
        for part in range(16):
            for entry in set(nearest[part]):
                books[part, entry] = parts[nearest[part] == entry, part].sum(axis=0) // (
                    nearest[part] == entry).sum()
    away = distances()
    errors, labels = away.min(axis=2).sum(axis=0), defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(i, "".join(f"{c:02x}" for c in codes), error, labels[label], digest)
            for (i, _, label), codes, error in zip(kept, away.argmin(axis=2).T, errors)]
    got = jobs.coded_vectors(spark, tables[0])
    assert rows_of(got, "vec_id", "code", "error", "label_error", "codebooks_sha256") == sorted(
        want, key=str)
