"""Top-k search, SimHash groups and benchmark leaks against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import queries
from roadflow.llm.components import connected_components
from roadflow.llm.decontaminate import candidates, contained_items, drop_leaking, item_shingles
from roadflow.llm.simhash import close_fingerprints, fingerprint, keep_one_of_each_group, near_duplicate_groups
from roadflow.llm.topk import top_k_inner_product


def brute_top(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=False)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.integers(-900, 900, 12).tolist() for i in range(700)}
    vectors |= {700 + i: vectors[3] for i in range(300)}  # one vector holds a third of the rows
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    asked = rows.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    got = {}
    for r in top_k_inner_product(rows, asked, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: brute_top(vectors, q, 10) for q in vectors if q % 50 == 0}


def test_top_k_odd_rows(spark):
    schema = "vec_id long, vector array<long>, score string"
    rows = spark.createDataFrame([(1, [1, 2], "x"), (2, [3], "y"), (3, None, ""), (None, [1, 1], ""), (4, [], "")], schema)
    got = top_k_inner_product(rows, rows.withColumnRenamed("vec_id", "query_id"), 10).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in got} == {(1, 2, 3), (1, 4, 0), (2, 1, 3), (2, 4, 0), (4, 1, 0), (4, 2, 0)}
    assert top_k_inner_product(rows.limit(0), rows.withColumnRenamed("vec_id", "query_id")).count() == 0
    assert top_k_inner_product(rows, rows.withColumnRenamed("vec_id", "query_id").limit(0)).count() == 0
    large = spark.createDataFrame([(1, [3_000_000_000]), (2, [3_000_000_001])], "vec_id long, vector array<long>")
    assert [r.score for r in top_k_inner_product(large, large.withColumnRenamed("vec_id", "query_id")).collect()] == [
        9_000_000_003_000_000_000] * 2


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_nearest_embeddings(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data}/embeddings.parquet").collect()
    vectors = {r.vec_id: [int(np.floor(1024 * float(x))) for x in r.embedding] for r in rows
               if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    got = {}
    for r in queries.nearest_embeddings(spark, data).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: brute_top(vectors, q, 10) for q in vectors if q % 100 == 0}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition():
    for text in (None, "", " \n", "One", "One two", "A b c", "a b c d a b c", "É À x y", "w " * 70_000):
        assert fingerprint(text) == plain_fingerprint(text)


def brute_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_connect_all_links(spark, distance):
    rng = np.random.default_rng(distance)
    seeds = [int(x) for x in rng.integers(0, 1 << 62, 20)]
    prints = {0: 0, 1: (1 << 64) - 1}
    for i in range(2, 250):  # chains of copies with one to three flipped bits
        base = prints[int(rng.integers(0, i))] if i % 3 else seeds[i % 20]
        prints[i] = base ^ sum(1 << int(b) for b in rng.choice(64, int(rng.integers(1, 4)), replace=False))
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    distinct = spark.createDataFrame([(p,) for p in set(signed.values())], "fingerprint long")
    found = {r.node: r.component for r in connected_components(close_fingerprints(distinct, distance)).collect()}
    want = brute_components(prints, distance)
    groups = {}
    for i, p in signed.items():
        groups.setdefault(found.get(p, p), set()).add(want[i])
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(want.values()))


def test_odd_distances_keep_groups_whole(spark):
    prints = spark.createDataFrame([(p,) for p in (0b001, 0b011, 0b100, 0b101, 0b11110000)], "fingerprint long")
    links = close_fingerprints(prints, 1).collect()
    assert all((r.a ^ r.b).bit_count() == 1 for r in links)
    assert {frozenset(r) for r in links} == {frozenset(x) for x in ((1, 3), (1, 5), (4, 5))}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5), (None, 3), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 400)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_near_duplicate_documents(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()
    got = queries.near_duplicate_documents(spark, data).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints, 2)


def test_near_duplicates_odd_rows(spark):
    schema = "doc_id long, text string, fingerprint string"
    docs = spark.createDataFrame([(5, "a b c d", ""), (3, "A b\tc d", ""), (3, "A b\tc d", ""), (9, None, None), (8, "", ""),
                                  (None, "a b c d", "")], schema)
    got = sorted(((r.doc_id or 0), r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, 3), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert sorted((r.doc_id or 0) for r in keep_one_of_each_group(docs).collect()) == [0, 3, 3, 8]
    assert keep_one_of_each_group(docs).columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def shingles(text: str, n: int = 5) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_leaked_items_equal_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    grams = {i.item_id: shingles(i.text) for i in items}
    want = {(d.doc_id, i) for d in docs for s in [shingles(d.text or "")] for i, g in grams.items()
            if g and len(g & s) >= 0.8 * len(g)}
    got = queries.leaked_benchmark_items(spark, sf01).collect()
    assert want
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(got) == len(want)


def test_leaks_at_the_threshold_and_odd_rows(spark):
    words = [f"w{i}" for i in range(24)]  # 20 shingles
    long = " ".join(f"z{i}" for i in range(20_000))
    docs = spark.createDataFrame([
        (1, f"{long} {' '.join(words[:20])} {long}", 0), (2, " ".join(words[:19]), 0), (3, "Say: 'Yes, INDEED!'", 0), (4, None, 0),
        (5, "", 0), (None, " ".join(words), 0), (6, " ".join(words), 0), (6, " ".join(words), 0)],
        "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "yes indeed"), (3, None), (4, "!!"), (5, " ".join(words)),
                                   (None, "say")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, round(r.containment, 3)) for r in contained_items(docs, items).collect()}
    assert got == {(1, 1, 0.8), (1, 5, 0.8), (3, 2, 1.0), (6, 1, 1.0), (6, 5, 1.0)}
    left = drop_leaking(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 4, 5]
    assert contained_items(docs, items.limit(0)).count() == 0
    assert contained_items(docs.limit(0), items).count() == 0


def test_pipeline_drops_for_short_items_only_where_they_stand_alone(spark, tmp_path):
    # Made up for the test.
    long = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, "yes"), (2, "The  answer"), (3, long), (4, None), (5, "?")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "He said yes, the answer."), (2, "Is it?\n- Yes!\nGood."), (3, "the\nanswer"), (4, f"x {long} y"),
                                  (5, None), (6, "?"), (None, "yes")], "doc_id long, text string")
    left = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 5, 6]


def test_leaks_of_altered_words(spark):
    words = [f"w{i}" for i in range(60)]
    altered = words[:30] + ["other"] + words[31:]
    docs = spark.createDataFrame([(1, " ".join(altered))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    row = contained_items(docs, items).first()
    assert (row.n_shared, row.n_shingles) == (51, 56)
    assert contained_items(docs, items, threshold=0.95).where(F.lit(True)).count() == 0


def test_phrase_of_many_items_and_documents_makes_few_candidates(spark):
    # Made up for the test: 200 items and 200 documents share a phrase of nine words.
    phrase = "which of the following answers to this question is right"
    own = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(200)]
    items = spark.createDataFrame([(i, f"{w} {phrase}") for i, w in enumerate(own)], "item_id long, text string")
    docs = [(i, f"{i} {phrase} and so on") for i in range(200)] + [(1000, f"so {own[7]} {phrase}")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    known = item_shingles(items)
    assert {r.item_id for r in known.where("signature").select("item_id").collect()} == set(range(200))
    held = item_shingles(docs.withColumnRenamed("doc_id", "item_id")).selectExpr("item_id AS doc_id", "shingle")
    assert [tuple(r) for r in candidates(held, known).collect()] == [(1000, 7)]
    assert [(r.doc_id, r.item_id, r.containment) for r in contained_items(docs, items).collect()] == [(1000, 7, 1.0)]
