"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by multi-index hashing. A
fingerprint has two segments of 32 bits. Every distinct fingerprint is entered
in a table under itself and under the members of a small Hamming ball within
its segments; two fingerprints within the maximum distance then share an entry,
and their complete distance is verified. An entry is keyed by both segments, so
it holds few distinct fingerprints (65 at a distance of 2) however many near
copies a corpus has, and no bucket needs all its pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage
from roadflow.llm.components import connected_components


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle counts as one shingle; one without
    words (empty, null or white space only) has fingerprint 0. A bit is set if
    it is set in over half of the shingles' XXH64 values (seed 42), repeated
    shingles counting each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    grams = [joined[a:b] for a, b in zip(starts, ends, strict=False)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, len(grams))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every row of ``docs (doc_id, text)``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance``.

    ``prints (fingerprint long)`` holds distinct values. Not every close pair is
    listed: the members of an entry are linked in a chain, which keeps them
    connected with one link each. At odd distances two members at the rim of an
    entry can be too far apart, so all are linked to one that is nearer to it.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4")
    ball = [sum(1 << i for i in flips) for r in range((max_distance + 1) // 2 + 1)
            for flips in combinations(range(64), r)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in ball))
    entries = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("entry"),
        *([(F.bit_count("mask") <= max_distance // 2).alias("near")] if max_distance % 2 else []))
    if max_distance % 2:
        nearest = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("entry"))
        return entries.select(F.col("fingerprint").alias("a"), nearest.alias("b")).where("a <> b").distinct()
    entry = Window.partitionBy("entry").orderBy("fingerprint")
    pairs = entries.select(F.col("fingerprint").alias("a"), F.lag("fingerprint").over(entry).alias("b"))
    return pairs.where(F.col("b").isNotNull()
                       & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by small bit distances.

    Returns ``(doc_id, fingerprint long, component_id)`` with one row per input
    row; the component is the smallest ``doc_id`` reachable over links. Rows
    with a null text count as empty and those share fingerprint 0. Repeated
    rows stay repeated. A row without ``doc_id`` gets the component of its group,
    or null if no row of the group has an id. Other columns are ignored.
    """
    prints = stage(simhash_fingerprints(docs, shingle_words), "simhash")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = close_fingerprints(distinct.select("fingerprint"), max_distance)
    linked = stage(connected_components(links).withColumnRenamed("node", "fingerprint"), "linked")
    members = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group.

    Every column is kept. Rows without ``doc_id`` can't be told apart and stay;
    repeated rows of a kept ``doc_id`` stay with it.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
