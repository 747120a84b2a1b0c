"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its letters, words and repetitions and those of its
neighbor lines. The chain labels each line good or bad; forward-backward gives
the probability that a line is good, and a document's score is the mean of
these probabilities weighted by the lengths of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Rolling, blocks, runs

#: Documents that the model is fitted on, at most.
SAMPLE_DOCS = 6000


def _table(letters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(letters.encode())] = True
    return table


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_END = _table(".!?:;\"')")
_PLAIN = _table(" .,'\t\r\n")
_SIGN = ~_PLAIN & ~_UPPER & ~_DIGIT & ~_table("abcdefghijklmnopqrstuvwxyz")
_SIGN[128:] = False
N_FEATURES = 12


class LineFeatures(NamedTuple):
    """Lines of some texts: features (lines x 12), lengths in bytes, and the first line of each text."""

    values: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> LineFeatures:
    """Features of every line of a block of texts; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    # A text that ends with a line break has no further line after it.
    row = np.searchsorted(offsets, breaks, "right") - 1
    closing = breaks[breaks + 1 == offsets[row + 1]]
    if len(closing):
        drop = np.searchsorted(starts, closing + 1, "left")
        starts = np.delete(starts, np.unique(drop))
    firsts = np.searchsorted(starts, offsets[:-1], "left") + _repeats(offsets[:-1])
    nexts = np.append(starts[1:], len(data))
    ends = nexts - ((nexts > starts) & (np.append(data, 0)[np.maximum(nexts - 1, 0)] == 10))
    n, size = len(starts), (ends - starts).astype(np.float64)
    some = np.maximum(size, 1)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (sums[ends] - sums[starts]) / some

    edges = np.append(starts, len(data))
    word_starts, word_ends, _ = runs(~_table(" \t\r\n")[data], offsets)
    hashes, line = Rolling(data).spans(word_starts, word_ends), np.searchsorted(edges, word_starts, "right") - 1
    words = np.bincount(line, minlength=n).astype(np.float64)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((hashes, line))
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    signed = np.zeros(len(hashes), bool)
    if len(hashes):
        signed = _SIGN[data[word_ends - 1]]

    def word_share(which: np.ndarray, at: np.ndarray = line) -> np.ndarray:
        return np.bincount(at, weights=which, minlength=n) / np.maximum(words, 1)

    values = np.stack([
        np.ones(n), np.log1p(size) / 5, share(_UPPER), share(_DIGIT), share(_SIGN), word_share(again),
        word_share(fresh, line[order]), np.minimum(size / np.maximum(words, 1), 30) / 10, word_share(signed),
        np.where(size > 0, _END[np.append(data, 0)[np.maximum(ends - 1, 0)]], False), words == 0,
        np.minimum(words, 8) / 8], axis=1)
    return LineFeatures(values, np.maximum(size, 1), firsts)


def _repeats(offsets: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value of a sorted array."""
    return np.arange(len(offsets)) - np.searchsorted(offsets, offsets, "left")


def _with_neighbors(lines: LineFeatures) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text (zeros at the ends)."""
    x = lines.values
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[lines.firsts] = 0
    after[lines.firsts[1:] - 1] = 0
    return np.hstack([x, before, after])


class Chain(NamedTuple):
    """Weights of the features for a good line, and scores of each pair of neighbor labels (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray


def _marginals(chain: Chain, scores: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected label pairs, by forward-backward over all texts at once."""
    lengths = np.diff(np.append(firsts, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = firsts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), "right")
    local = np.stack([np.zeros_like(scores), scores], axis=1)
    forward, backward = np.zeros_like(local), np.zeros_like(local)
    pair = chain.pairs
    for t in range(steps):
        at = begin[:active[t]] + t
        forward[at] = local[at]
        if t:
            a = forward[at - 1]
            forward[at] += np.logaddexp(a[:, :1] + pair[0], a[:, 1:] + pair[1])
    for t in range(steps - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        b = local[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(b[:, :1] + pair[:, 0], b[:, 1:] + pair[:, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    good = np.exp(both[:, 1] - total)
    inner = np.ones(len(scores), bool)
    inner[firsts] = False
    at = np.flatnonzero(inner)
    joint = (forward[at - 1][:, :, None] + pair + (local[at] + backward[at])[:, None, :] - total[at][:, None, None])
    return good, np.exp(joint).sum(axis=0)


def fit_chain(lines: LineFeatures, labels: np.ndarray, rounds: int = 200, ridge: float = 1e-5) -> Chain:
    """Fit the field by gradient steps (Adam) on texts whose lines all carry the text's label (0 or 1)."""
    x = _with_neighbors(lines)
    lengths = np.diff(np.append(lines.firsts, len(x)))
    y = np.repeat(labels.astype(np.float64), lengths)
    seen = np.zeros((2, 2))
    inner = lengths - 1
    seen[0, 0], seen[1, 1] = inner[labels == 0].sum(), inner[labels == 1].sum()
    theta = np.zeros(x.shape[1] + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        chain = Chain(theta[:-4], theta[-4:].reshape(2, 2))
        good, pairs = _marginals(chain, x @ chain.weights, lines.firsts)
        slope = np.append(x.T @ (good - y), (pairs - seen).ravel()) / max(len(x), 1) + ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta - 0.2 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return Chain(theta[:-4], theta[-4:].reshape(2, 2))


def text_scores(chain: Chain, lines: LineFeatures) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities to be good, for each text."""
    good, _ = _marginals(chain, _with_neighbors(lines) @ chain.weights, lines.firsts)
    sums = np.add.reduceat(good * lines.lengths, lines.firsts)
    return np.clip(sums / np.add.reduceat(lines.lengths, lines.firsts), 0, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Chain:
    """Fit the field on at most ``sample_docs`` labeled documents.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, quality`` (1 good, 0
    bad); rows with a null are left out. The sample is the documents with the
    smallest id hashes, the same for any partitioning. Their texts are turned
    into line features in the tasks; only these reach the place of the fit.
    Without any labeled document the model knows nothing and scores 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_docs))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                lines = line_features(data, offsets)
                ends = np.append(lines.firsts[1:], len(lines.values))
                rows = range(len(lines.firsts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)),
                     pa.array([lines.values[a:b].astype(np.float32).tobytes()
                               for a, b in zip(lines.firsts, ends, strict=True)], pa.binary())], ["quality", "lines"])

    rows = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select(
        F.col("quality").cast("int"), F.col("text").cast("string")).mapInArrow(
        of, "quality int, lines binary").collect()
    if not rows:
        return Chain(np.zeros(3 * N_FEATURES), np.zeros((2, 2)))
    texts = [np.frombuffer(r["lines"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    values = np.concatenate(texts).astype(np.float64)
    firsts = np.cumsum([0, *(len(t) for t in texts[:-1])])
    return fit_chain(LineFeatures(values, np.ones(len(values)), firsts), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the chance, 0 to 1, that its text is good.

    Null and empty texts are scored as one empty line. Repeated rows stay
    repeated and other columns are ignored.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                scores = text_scores(chain, line_features(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, chain: Chain, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``threshold``; every column is kept.

    Rows of a repeated ``doc_id`` stay or go together, by their best text; rows
    without an id can't be looked up and stay.
    """
    scores = score_quality(docs, chain).groupBy("doc_id").agg(F.max("score").alias("score"))
    return docs.join(scores.where(F.col("score") < threshold).select("doc_id"), "doc_id", "left_anti")
