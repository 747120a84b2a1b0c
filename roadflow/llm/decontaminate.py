"""Find benchmark items inside long documents by containment of word shingles.

An item counts as leaked when at least ``threshold`` of its distinct shingles
stand in a document. Items are partitioned by size. In each size class an item
is known by its MinHash signature: its shingles with the smallest hashes, as
many as the threshold needs so that any document that contains the item holds
at least one of them. Shingles that fewer items have come first, so a phrase
that many items share doesn't make each of them a match of every document with
that phrase. Documents of any length are looked up in the signatures, so a short
item in a long text can't be missed, and only these matches are verified by the
exact share of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.blocks import Rolling, blocks, hash_filter, in_filter, mix, runs, stage

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shingles(texts: pa.Array, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray,
                                                                  np.ndarray]]:
    """Yield (rows, hashes, byte starts, byte ends, bytes) for each block and shingle size.

    Words are runs of letters and digits in lower case. All but ASCII
    punctuation and white space counts as part of a word.
    """
    for first, data, offsets in blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
        starts, ends, rows = runs(_WORD[data], offsets)
        words = Rolling(data).spans(starts, ends)
        for size in sizes:
            n = len(words) - size + 1
            if n <= 0:
                continue
            hashes = np.zeros(n, np.uint64)
            for i in range(size):
                hashes = hashes * _STEP + words[i:i + n]
            whole = np.flatnonzero(rows[:n] == rows[size - 1:])
            yield rows[whole] + first, mix(hashes[whole]), starts[whole], ends[whole + size - 1], data


def _text_of(data: np.ndarray, start: int, end: int) -> str:
    """A shingle's words, joined by one space."""
    part = data[start:end]
    return " ".join(np.where(_WORD[part], part, 32).astype(np.uint8).tobytes().decode().split())


def item_shingles(items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(item_id, shingle, hash, size, n_shingles, signature)`` with one row per distinct shingle.

    An item of fewer words than a shingle is one shingle of all its words; an
    item without words has none. ``signature`` marks the shingles that belong
    to the item's MinHash signature.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = batch.column(0), np.zeros(batch.num_rows, np.int64)
            for rows, *_ in _shingles(batch.column(1), [1]):
                np.add.at(counts, rows, 1)
            for size in range(1, shingle_words + 1):
                fits = counts >= size if size == shingle_words else counts == size
                for rows, hashes, starts, ends, data in _shingles(batch.column(1), [size]):
                    at = np.flatnonzero(fits[rows])
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows[at])),
                         pa.array([_text_of(data, starts[i], ends[i]) for i in at], pa.string()),
                         pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), size, np.int32))],
                        ["item_id", "shingle", "hash", "size"])

    shingles = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "item_id long, shingle string, hash long, size int").where("item_id IS NOT NULL").distinct()
    items_with = shingles.groupBy("shingle", "size").agg(F.count("*").alias("n_items"))
    item = Window.partitionBy("item_id")
    # A size class holds the items of up to twice as many shingles; the missing
    # shares of its largest possible item set the length of its signatures.
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    needed = F.floor(largest * F.lit(1 - threshold) + F.lit(1e-9)) + 1
    return (shingles.join(items_with, ["shingle", "size"]).withColumn("n_shingles", F.count("*").over(item))
            .withColumn("place", F.row_number().over(item.orderBy("n_items", "hash", "shingle")))
            .withColumn("signature", F.col("place") <= needed)
            .select("item_id", "shingle", "hash", "size", "n_shingles", "signature"))


def candidates(held: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``(doc_id, item_id)`` where a document holds a shingle of the item's signature.

    ``held`` has the documents' shingles as ``doc_id, shingle``, ``known`` is from ``item_shingles``.
    """
    return held.join(known.where("signature").select("item_id", "shingle"), "shingle").select("doc_id", "item_id").distinct()


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs ``(doc_id, item_id, n_shared, n_shingles, containment)`` of leaked items.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; further
    columns are ignored. Null and empty texts match nothing. Items with an
    equal text are each reported. Repeated rows of one id count as one document
    or item whose shingles are the union of theirs. Rows without an id take no
    part.
    """
    spark = docs.sparkSession
    known = stage(item_shingles(items, shingle_words, threshold), "item-shingles")
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())
    filters = spark.sparkContext.broadcast((hash_filter(known.where("signature")), hash_filter(known)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, every = filters.value
        for batch in batches:
            marked, found = np.zeros(batch.num_rows, bool), []
            for rows, hashes, starts, ends, data in _shingles(batch.column(1), sizes):
                marked[rows[in_filter(signatures, hashes)]] = True
                at = np.flatnonzero(in_filter(every, hashes) & marked[rows])
                found.append((rows[at], [_text_of(data, starts[i], ends[i]) for i in at]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate([r for r, _ in found]))),
                     pa.array([s for _, part in found for s in part], pa.string())], ["doc_id", "shingle"])

    held = stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(hits, "doc_id long, shingle string").distinct(), "held-shingles")
    shared = (candidates(held, known).join(known.select("item_id", "shingle", "n_shingles"), "item_id")
              .join(held, ["doc_id", "shingle"]).groupBy("doc_id", "item_id").agg(
                  F.count("*").alias("n_shared"), F.first("n_shingles").alias("n_shingles")))
    return shared.withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= threshold)


def _words(text: str) -> Column:
    """A text's words in lower case, joined by one space, as shingles have them."""
    return F.trim(F.regexp_replace(F.lower(F.col(text).cast("string")), r"[\x00-/:-`{-\x7f]+", " "))


def drop_leaking(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                 short_items_alone: bool = False) -> DataFrame:
    """The rows of ``docs`` that contain no item; every column is kept.

    With ``short_items_alone`` an item of fewer words than a shingle counts only
    where it is a whole line or the whole text, since prose has words like "yes"
    everywhere.
    """
    if not short_items_alone:
        leaking = contained_items(docs, items, shingle_words, threshold).select("doc_id")
        return docs.join(leaking.distinct(), "doc_id", "left_anti")
    short = F.coalesce(F.size(F.split(_words("text"), " ")) < shingle_words, F.lit(False))
    leaking = contained_items(docs, items.where(~short), shingle_words, threshold).select("doc_id")
    alone = items.where(short & F.col("item_id").isNotNull()).select(_words("text").alias("words")).where("words != ''").distinct()
    if not alone.isEmpty():
        text = F.col("text").cast("string")
        lines = docs.where("text IS NOT NULL").select("doc_id", F.explode(F.concat(F.array(text), F.split(text, "\n"))).alias("line"))
        leaking = leaking.unionByName(
            lines.select(F.col("doc_id").cast("long"), _words("line").alias("words")).join(alone, "words").select("doc_id"))
    return docs.join(leaking.distinct(), "doc_id", "left_anti")
