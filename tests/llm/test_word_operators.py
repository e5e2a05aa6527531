"""Ranked search, importance resampling and repeated word windows against plain
Python. Texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mutegate.llm import importance, ranked_search, repeated_windows, textkit

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, row long, rank int, spans string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["", "É", "日本"]) + rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = words(1, 30)
    texts = [words(2, 50) + ", " + shared, shared + "\n" + words(3, 40), shared.upper(), None, "", " \t\n ", "One two-three",
             words(4, 12), words(4, 13), words(4, 13), "x" * 700 + " " + "語" * 300 + " " + words(5, 25), "a " * 60, "a " * 40,
             words(6, 20_000), words(6, 19_000) + " end"]
    rows = [(i * 3, t, 7, 7, "s", 7) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, shared, 7, 7, "s", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def queries(spark):
    texts = [words(1, 12), "Two two x", None, "", "nowhere", words(4, 13) + " ONE", words(4, 13) + " ONE"]
    return spark.createDataFrame([(min(i, 5), t, "q") for i, t in enumerate(texts)], "item_id long, text string, term string")


def terms_of(text):
    return TERM.findall((text or "").translate(FOLD))


def best_documents(docs, queries, depth):
    counts = [(math.inf if r[0] is None else r[0], Counter(terms_of(r[1]))) for r in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    found = []
    for q in queries:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms_of(q.text) if t in c
            )
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:depth], 1):
            found.append((q.item_id, rank, -1 if doc_id == math.inf else doc_id, -score))
    return sorted(found)


@pytest.mark.parametrize("depth", [2, 10])
def test_search(docs, queries, rows, depth):
    found = ranked_search.search(docs, queries, depth).collect()
    found = sorted((r.item_id, r["rank"], -1 if r.doc_id is None else r.doc_id, r.score) for r in found)
    assert found == best_documents(rows, queries.collect(), depth)


def test_search_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD", 40)
    monkeypatch.setattr(ranked_search, "BLOCK", 3)
    docs = spark.createDataFrame([(i, words(i % 250, 30 + i % 7)) for i in range(300)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, words(i, 9)) for i in range(10)], "item_id long, text string")
    found = sorted(tuple(r) for r in ranked_search.search(docs, queries, 5).collect())
    assert found == best_documents(docs.collect(), queries.collect(), 5)


def features(text):
    t = terms_of(text)
    return [zlib.crc32(" ".join(t[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(t) - k + 1)]


def test_resampling(docs, queries, rows):
    ours = Counter(b for r in rows for b in features(r[1]))
    theirs = Counter(b for r in queries.collect() for b in features(r.text))
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    expected = []
    for r in rows:
        found = features(r[1])
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([r[0], len(found), weight, score, None, len(terms_of(r[1])) >= 20])
    fit = sorted((e for e in expected if e[5]), key=lambda e: (-e[3], e[0] is None, e[0]))
    for rank, e in enumerate(fit[: len(fit) * 40 // 100], 1):
        e[4] = rank
    found = importance.resample_towards(docs, queries, percent=40).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(tuple(e[:5])) for e in expected)


def test_repeated_windows(docs, rows):
    def order(r):
        return math.inf if r[0] is None else r[0]

    owner = {}
    for r in rows:
        w = WORD.findall(r[1] or "")
        for i in range(len(w) - 12):
            owner[tuple(w[i : i + 13])] = min(owner.get(tuple(w[i : i + 13]), math.inf), order(r))
    expected = []
    for r in rows:
        w, cut = WORD.findall(r[1] or ""), set()
        for i in range(len(w) - 12):
            if owner[tuple(w[i : i + 13])] < order(r):
                cut.update(range(i, i + 13))
        kept = " ".join(x for i, x in enumerate(w) if i not in cut)
        expected.append((r[0], len(w), len(cut), hashlib.sha256(kept.encode()).hexdigest()))
    found = repeated_windows.remove_repeated_windows(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_empty_tables(spark, docs, queries):
    none, unasked = docs.limit(0), queries.limit(0)
    assert ranked_search.search(none, queries).count() == ranked_search.search(docs, unasked).count() == 0
    assert importance.resample_towards(none, unasked).count() == 0
    assert importance.resample_towards(docs, unasked).count() == docs.count()
    assert repeated_windows.remove_repeated_windows(none).count() == 0


def test_long_texts_come_in_slices(monkeypatch, rows):
    """Slices of 300 bytes give what whole texts give."""
    texts = pa.array([r[1] for r in rows[:13]])
    whole = [Counter(features(t)) for t in texts.to_pylist()]
    for chunk in (300, 1 << 20):
        monkeypatch.setattr(textkit, "CHUNK_BYTES", chunk)
        found = [Counter() for _ in whole]
        for row, _, text, buckets in importance.feature_buckets(texts):
            for i, b in zip(text, buckets):
                found[row + i][int(b)] += 1
        assert found == whole
        windows = [0] * len(whole)
        for slice_ in textkit.word_slices(texts, textkit.word_bytes, 12):
            text, place, *_ = repeated_windows._windows_of(slice_)
            for i, p in zip(text, place):
                assert p == windows[slice_.row + i]
                windows[slice_.row + i] += 1
        assert windows == [max(len(WORD.findall(t or "")) - 12, 0) for t in texts.to_pylist()]


def test_checksums_of_spans():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 2, 255, 256, 257, 512, 513, 3000, 1, 7])
    ends = np.cumsum(sizes + 1) - 1
    data = rng.integers(0, 256, int(ends[-1]) + 1).astype(np.uint8)
    expected = [zlib.crc32(data[e - s : e].tobytes()) for s, e in zip(sizes, ends)]
    assert importance.span_crcs(data, ends - sizes, ends).tolist() == expected
