"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and the distance to it. Sorted by
this key and cut into blocks, the vectors of a pivot form annuli around it. By
the triangle inequality a query at distance D from a pivot is at least D - outer
and inner - D from every vector of an annulus; together with the largest norm in
the annulus this bounds its scores. A search goes through the annuli from the
best bound down and leaves each query's search where no bound reaches its k-th
best score, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage

#: Vectors that pivots are drawn from and that give each query a first k-th score.
SAMPLE = 2048
PIVOTS = 64
#: Vectors of an annulus, annuli of a task, and queries of a task, at most.
ANNULUS, ANNULI, QUERIES = 1024, 32, 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = np.asarray(column.flatten())
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums are whole numbers below 2**53, else in integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each row: higher score first, then smaller id."""
    order = np.lexsort((ids, -scores, rows))
    place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order], "left")
    return order[place < k]


def _annuli(vectors: DataFrame, width: int, pivots: np.ndarray) -> DataFrame:
    """The index: one row for each annulus, with its bounds, ids and vectors."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                x = _matrix(part.column(1), width)
                far = _distances(x, pivots)
                nearest = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(nearest.astype(np.int32)), pa.array(far[np.arange(len(x)), nearest]),
                     pa.array([row.tobytes() for row in x], pa.binary())], ["vec_id", "pivot", "distance", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = np.asarray(batch.column(1))
            turns = np.flatnonzero(np.diff(pivot)) + 1
            for first, last in zip([0, *turns], [*turns, len(pivot)], strict=True):
                for at in range(first, last, ANNULUS):
                    part = batch.slice(at, min(ANNULUS, last - at))
                    far, vectors = np.asarray(part.column(2)), b"".join(v.as_py() for v in part.column(3))
                    x = np.frombuffer(vectors, np.int64).reshape(-1, width).astype(np.float64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(pivot[at])], pa.int32()), pa.array([far.min()]), pa.array([far.max()]),
                         pa.array([np.sqrt((x * x).sum(1).max())]),
                         pa.array([np.asarray(part.column(0)).tobytes()], pa.binary()), pa.array([vectors], pa.binary())],
                        ["pivot", "inner", "outer", "norm", "ids", "vectors"])

    # The id in the key spreads many equal vectors over several ranges.
    rows = stage(vectors.mapInArrow(keyed, "vec_id long, pivot int, distance double, vector binary"), "vector-keys")
    return rows.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions(
        "pivot", "distance", "vec_id").mapInArrow(
        cut, "pivot int, `inner` double, `outer` double, norm double, ids binary, vectors binary")


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id long, vector array<long>`` and ``queries`` has
    ``query_id long, vector array<long>``. Equal scores go to the smaller
    ``vec_id``; a query never finds the row of its own id. With fewer than ``k``
    others it finds them all. Rows with a null id or vector take no part. Where
    lengths differ, missing components are zeros. A repeated ``vec_id`` is found
    once for each of its rows; of a repeated ``query_id`` the smallest vector is
    searched. Either table may be empty.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    queries = stage(queries.where("query_id IS NOT NULL AND vector IS NOT NULL").groupBy("query_id").agg(
        F.min("vector").alias("vector")), "queries")
    sizes = [t.agg(F.max(F.size("vector")), F.count("*")).first() for t in (vectors, queries)]
    width, n_queries = max(1, *(s[0] or 0 for s in sizes)), sizes[1][1]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows:
        return vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "vec_id AS score").limit(0)
    sample_ids = np.asarray(sample.column("vec_id"))
    sample_vectors = _matrix(sample.column("vector").chunk(0), width)
    pivots = np.unique(sample_vectors[:4 * PIVOTS], axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:PIVOTS]]
    index = stage(_annuli(vectors, width, pivots), "annuli")

    slices = -(-index.count() // ANNULI)
    groups = -(-n_queries // QUERIES) or 1
    annuli = index.withColumn("slice", F.pmod(F.xxhash64("pivot", "inner", "ids"), F.lit(slices))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))

    def search(rings: pa.Table, asked: pa.Table) -> pa.Table:
        ids = np.asarray(asked.column("query_id"))
        found = [np.zeros(0, np.int64)] * 3
        if len(ids) and rings.num_rows:
            found = _search(rings.to_pylist(), ids, _matrix(asked.column("vector").combine_chunks(), width),
                            pivots, sample_ids, sample_vectors, k)
            found[0] = ids[found[0]]
        return pa.table(found, ["query_id", "vec_id", "score"])

    found = annuli.groupBy("slice", "part").cogroup(asked.groupBy("slice", "part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(rings: list[dict], ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, sample_ids: np.ndarray,
            sample: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best of each query in some annuli, as positions of queries, vector ids and scores."""
    first = _scores(queries, sample)
    least = np.full(len(ids), np.iinfo(np.int64).min)
    first[ids[:, None] == sample_ids] = least[0]
    if len(sample_ids) >= k:
        least = np.partition(first, len(sample_ids) - k, axis=1)[:, len(sample_ids) - k]
    far = _distances(queries, pivots)[:, [r["pivot"] for r in rings]]
    inner, outer, norm = (np.array([r[c] for r in rings]) for c in ("inner", "outer", "norm"))
    gap = np.maximum(0, np.maximum(far - outer, inner - far) - 1e-6 * (1 + far + outer))
    squares = (queries.astype(np.float64)**2).sum(1)[:, None] + norm**2
    bounds = (squares - gap**2) / 2 + 1 + 1e-9 * squares
    found = [np.zeros(0, np.int64)] * 3
    for at in np.argsort(-bounds.max(axis=0)):
        open_ = np.flatnonzero(bounds[:, at] >= least)
        if not len(open_):
            continue
        members = np.frombuffer(rings[at]["ids"], np.int64)
        scores = _scores(queries[open_], np.frombuffer(rings[at]["vectors"], np.int64).reshape(len(members), -1))
        row, col = np.nonzero((scores >= least[open_, None]) & (members != ids[open_, None]))
        found = [np.concatenate(x) for x in zip(found, (open_[row], members[col], scores[row, col]), strict=True)]
        keep = _best(*found, k)
        found = [x[keep] for x in found]
        last = np.flatnonzero(np.diff(found[0], append=-1))
        full = last[last >= k - 1]
        full = full[found[0][full - k + 1] == found[0][full]]
        least[found[0][full]] = np.maximum(least[found[0][full]], found[2][full])
    return found
