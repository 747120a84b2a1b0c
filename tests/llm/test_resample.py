"""Importance resampling, against counting the features of each whole text."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from roadflow.llm import queries
from roadflow.llm import resample
from roadflow.llm.resample import resample_towards

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]


def expected(docs, target, percent=25, min_words=20, buckets=10_000, seed=7):
    found = [(i, *features(t, buckets)) for i, t in docs]
    s = Counter(b for _, _, f in found for b in f)
    t = Counter(b for text in target for b in features(text, buckets)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows, able = [], []
    for i, n_words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= min_words:
                able.append((-score, i))
        rows.append((i, len(f), weight, score))
    drawn = sorted(able)[:percent * len(able) // 100]
    rank = {i: r for r, (_, i) in enumerate(drawn, 1)}
    return sorted(((*r, rank.get(r[0])) for r in rows), key=str)


def test_forgetting_lines_changes_nothing(monkeypatch):
    gains = np.arange(50) ** 2 - 900
    texts = ["a b\nc", "a b\na b\n\nc d e", "", "c\na b"] * 3
    want = [resample.Weigher(gains).weigh(t) for t in texts]
    monkeypatch.setattr(resample, "KNOWN_BYTES", 0)
    weigher = resample.Weigher(gains)
    assert [weigher.weigh(t) for t in texts] == want


def test_odd_texts(spark):
    # Made up for the test: blank lines, words at both ends of lines, letters of several bytes, copies, one long line.
    texts = [None, "", "\n", "one\n\n \ntwo\nthree", "\nA b\r\nC", "Ünï cödé\nÉ", "x1 y2-z3\n" * 40, "x1 y2-z3", "w " * 5000,
             "\x1c\x85 a\x7fb", "repeated line\nrepeated line\nother", "one two three", "日本\n日本"]
    rows = [(i if i != 30 else None, texts[i % len(texts)]) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("one two",), (None,), ("x1\ny2 日本",)], "text string")
    got = resample_towards(docs, target, 60, 2, 50, 3)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, ["one two", None, "x1\ny2 日本"], 60, 2, 50, 3)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d")], "doc_id long, text string")
    assert resample_towards(docs.limit(0), docs).count() == 0
    got = resample_towards(docs, docs.limit(0), 100, 1)
    assert sorted(r["rank"] for r in got.collect()) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_documents(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{data}/benchmark.parquet").collect()]
    got = queries.documents_like_benchmark(spark, data)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target)
