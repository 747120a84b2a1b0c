"""Importance resampling of documents towards a target distribution.

Texts are compared by how often hashed words and word pairs occur in them. A
corpus repeats many of its lines, so counting goes by segments: texts are cut at
line breaks, which no word crosses, the features of each distinct line are
counted once and multiplied by the line's occurrences, and the pairs that join
the last word of a line to the first of the next are added separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage
from roadflow.llm.bpe import text_lists

#: Bytes of texts to bytes of words: digits, letters in lower case and all bytes above 127; the rest parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: The same with line breaks kept.
LINE_BYTES = WORD_BYTES[:10] + b"\n" + WORD_BYTES[11:]
#: Bytes of distinct lines whose sums a task remembers.
KNOWN_BYTES = 64 << 20


def _pairs(left: list[int], right: list[bytes]) -> Iterator[int]:
    """Hashes of word pairs, from the hashes of their first words and the second words."""
    return map(crc32, right, map(crc32, repeat(b" "), left))


def line_features(line: bytes) -> np.ndarray:
    """Hashes of the words and word pairs of one line in ``LINE_BYTES``."""
    words = line.split()
    hashes = list(map(crc32, words))
    return np.fromiter((*hashes, *_pairs(hashes, words[1:])), np.int64, max(0, 2 * len(words) - 1))


def joining_features(lines: list[bytes]) -> np.ndarray:
    """Hashes of the word pairs across the ends of consecutive lines; lines without words are passed over."""
    filled = [line for line in lines if line and not line.isspace()]
    lasts = [crc32(line.rsplit(None, 1)[-1]) for line in filled[:-1]]
    return np.fromiter(_pairs(lasts, [line.split(None, 1)[0] for line in filled[1:]]), np.int64, len(lasts))


def feature_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, n)``: how often the features of all texts fall in each bucket that has any."""

    def summed(counts: np.ndarray) -> pa.RecordBatch:
        filled = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    def in_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            times, at = batch.column(1).to_numpy(), 0
            for part in text_lists(batch.column(0)):
                found = [line_features(line.encode().translate(WORD_BYTES)) % buckets for line in part]
                often = np.repeat(times[at:at + len(part)], list(map(len, found)))
                np.add.at(counts, np.concatenate(found), often)
                at += len(part)
        yield summed(counts)

    def across_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_lists(batch.column(0)):
                for text in part:
                    lines = text.encode().translate(LINE_BYTES).split(b"\n")
                    counts += np.bincount(joining_features(lines) % buckets, minlength=buckets)
        yield summed(counts)

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").count()
    counts = lines.mapInArrow(in_lines, "bucket long, n long").unionByName(
        texts.where("contains(text, '\n')").mapInArrow(across_lines, "bucket long, n long"))
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``docs``, one added to all counts."""
    sides = [feature_counts(df, buckets).withColumnRenamed("n", name) for df, name in ((docs, "s"), (target, "t"))]
    counts = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    for side in sides:
        counts = counts.join(side, "bucket", "left")
    counts = stage(counts.na.fill(0), "buckets")
    all_s, all_t = counts.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1.0) * float(all_s + buckets) / ((F.col("s") + 1.0) * float(all_t + buckets))
    # One number a bucket, so the list is as long as the table of buckets.
    return [r[0] for r in counts.select(F.floor(F.log(ratio) * 1000), "bucket").orderBy("bucket").collect()]


class Weigher:
    """Sums the gains of texts; a line that comes again is looked up."""

    def __init__(self, gains: np.ndarray) -> None:
        self._gains, self._known, self._size = gains, {}, 0

    def _line(self, line: bytes) -> tuple[int, int]:
        found = self._known.get(line)
        if found is None:
            features = line_features(line)
            found = int(self._gains[features % len(self._gains)].sum()), len(features)
            self._size += len(line) + 200
            if self._size > KNOWN_BYTES:
                self._known, self._size = {}, 0
            self._known[line] = found
        return found

    def weigh(self, text: str) -> tuple[int, int, int]:
        """Features, words and the floored mean gain of a text."""
        lines = text.encode().translate(LINE_BYTES).split(b"\n")
        across = joining_features(lines) if len(lines) > 1 else np.zeros(0, np.int64)
        gain, n = int(self._gains[across % len(self._gains)].sum()), len(across)
        for line in lines:
            line_gain, line_n = self._line(line)
            gain, n = gain + line_gain, n + line_n
        return n, (n + 1) // 2, gain // n if n else 0


def _weights(docs: DataFrame, gains: list[int]) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigher = Weigher(np.array(gains, np.int64))
        for batch in batches:
            rows = [weigher.weigh(text) for part in text_lists(batch.column(1)) for text in part]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_features", "n_words", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, n_features long, n_words long, weight long")


def _noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn from ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((drawn + 0.5) / 4294967296.0)) * -1000)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw documents so that their words are distributed like those of ``target``.

    Takes ``docs (doc_id, text)`` and ``target (text)``. A document's ``weight`` is the
    mean gain of its features (see ``bucket_gains``). Adding Gumbel noise to it and
    taking the highest sums draws without replacement by importance. Returns
    ``(doc_id, n_features, weight, score, rank)`` for every row: ``rank`` counts from 1 in
    falling order of ``score``, ties to the smaller ``doc_id``, and is null if the row isn't
    among the highest ``percent`` of those with ``min_words`` words.

    A null text counts as empty and has weight 0. Repeated rows take part one by
    one. A row without ``doc_id`` counts for the statistics, but has no score and is never drawn.
    """
    weighed = _weights(docs, bucket_gains(docs, target, buckets))
    scored = stage(weighed.withColumn("score", F.col("weight") + _noise(seed)), "scores")
    open_to_draw = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole thousandths within a fixed range, so this table stays small however many rows there are.
    levels = scored.where(open_to_draw).groupBy("score").count()
    higher = levels.select(
        "score", (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("higher"),
        F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("wanted")).where("higher < wanted")
    levelled = scored.join(F.broadcast(higher), "score", "left")
    drawn = open_to_draw & F.col("wanted").isNotNull()
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = levelled.where(drawn).withColumn("place", place)
    rest = levelled.where(~drawn | F.isnull(drawn)).withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(
        "doc_id", "n_features", "weight", "score", F.expr("if(place <= wanted, place, NULL)").alias("rank"))
