"""Passages that repeat across documents, found by suffix order and removed byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. The corpus is cut into shards so that every such
string has one shard of its own: the smallest hash of a short substring (its
minimizer) names it. Consecutive strings with one minimizer travel as one piece,
also where the minimizer comes again and again, as in a line of dashes.

1. Minimizers that stand in one document only can't belong to a repeat. Their
   hashes are compared first, so that only pieces with a shared one travel.
2. A line that very many documents share has different text around it in each,
   and all these pieces have a minimizer in the line. Where one has too many, its
   strings are named anew by longer minimizers, which take in the text around the
   line and so spread over the shards.
3. Each shard sorts the suffixes of its pieces (``suffixes``). Equal strings are
   then neighbors, and the smallest id among them tells whose copies go.

Both exchanges combine what equal strings of a task have in common before the
shuffle, so a passage that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import Rolling, blocks, hash_filter, in_filter, mix, stage
from roadflow.llm.suffixes import equal_prefixes, leading_words, suffix_order

#: Bytes of the substrings whose hashes name the shards, and bytes of these hashes that travel.
ANCHOR, HASH_BYTES = 16, 5
#: Bytes of text for each shard, of texts whose equal pieces are combined, and of pieces that are sorted at a time.
SHARD_BYTES, COMBINED_BYTES, SORT_BYTES = 16 << 20, 4 << 20, 1 << 19
#: Bytes of text that are cut at a time: few enough for the arrays to stay in a processor's cache.
_CUT_BYTES = 1 << 17
#: Different pieces from which on a minimizer is split, and bytes that a string has beyond its longer minimizer:
#: two bytes can't differ in enough ways to make a longer minimizer heavy too, however large the corpus.
HEAVY_PIECES, _LOOSE_BYTES = 1 << 14, 2
#: Strings in one piece at most.
_MOST_STRINGS = 1 << 12
#: Stands for a missing document id, which counts as the largest.
_NO_ID = np.iinfo(np.int64).max
_HIGH = np.uint64(0xFFFFFFFF00000000)
#: Places in a text carry a tag of the text above this bit, which tells rows of one id apart.
_TAG_BIT = 40


class Pieces(NamedTuple):
    """Stretches of text whose strings share a minimizer.

    Row, start and end in the block, the minimizer's hash, and one of the whole piece.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    wholes: np.ndarray


def cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int = ANCHOR) -> Pieces:
    """Cut a block of texts at the strings where the minimizer, of ``anchor`` bytes, changes."""
    found, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CUT_BYTES, "right")) - 1)
        base = offsets[first]
        part = _cut(data[base:offsets[last]], offsets[first:last + 1] - base, length, anchor)
        found.append(Pieces(part.rows + first, part.starts + base, part.ends + base, *part[3:]))
        first = last
    return Pieces(*(np.concatenate(x) for x in zip(*found, strict=True)))


def split_heavy(data: np.ndarray, pieces: Pieces, heavy: np.ndarray, length: int) -> Pieces:
    """Cut the pieces marked ``heavy`` again, by longer minimizers."""
    if not heavy.any():
        return pieces
    rows, starts, ends = (x[heavy] for x in pieces[:3])
    offsets = np.cumsum(np.append(0, ends - starts))
    moved = starts - offsets[:-1]
    finer = cut_pieces(data[np.arange(offsets[-1]) + np.repeat(moved, ends - starts)], offsets, length,
                       max(ANCHOR, length - _LOOSE_BYTES))
    finer = finer._replace(rows=rows[finer.rows], starts=finer.starts + moved[finer.rows], ends=finer.ends + moved[finer.rows])
    return Pieces(*(np.append(a[~heavy], b) for a, b in zip(pieces, finer, strict=True)))


def _cut(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> Pieces:
    n = len(data) - length + 1
    if n <= 0:
        return Pieces(*(np.zeros(0, np.int64),) * 3, *(np.zeros(0, np.uint64),) * 2)
    rolling = Rolling(data)
    anchors = rolling.windows(anchor)
    # The upper half of the hash decides, then the place; the lower half carries the place.
    least = (anchors & _HIGH) | np.arange(len(anchors), dtype=np.uint64)
    width, span = length - anchor + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    place = (least & ~_HIGH).astype(np.int64)
    # Strings that would cross into the next text don't count.
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(crossing, offsets[1:], -1)
    whole = np.cumsum(crossing)[:n] == 0
    least = anchors[place]
    turns = least[1:] != least[:-1]
    starts = np.flatnonzero(whole & np.append(True, turns | ~whole[:-1]))
    ends = np.flatnonzero(whole & np.append(turns | ~whole[1:], True)) + length
    parts = -(-(ends - starts - length + 1) // _MOST_STRINGS)
    if (parts > 1).any():
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * _MOST_STRINGS, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + _MOST_STRINGS - 1 + length)
    hashes = mix(anchors[place[starts]]) & np.uint64((1 << 8 * HASH_BYTES) - 1)
    return Pieces(np.searchsorted(offsets, starts, "right") - 1, starts, ends, hashes,
                  rolling.spans(starts, ends) ^ mix((ends - starts).astype(np.uint64)))


def _pack(numbers: np.ndarray, width: int = 8) -> bytes:
    """The low bytes of 64-bit numbers, all lowest ones first: equal bytes stand together and compress well."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: list[bytes], width: int = 8) -> np.ndarray:
    parts = [np.zeros(0, np.int64)]
    for blob in packed:
        octets = np.zeros((len(blob) // width, 8), np.uint8)
        octets[:, :width] = np.frombuffer(blob, np.uint8).reshape(width, -1).T
        parts.append(octets.view(np.int64).ravel())
    return np.concatenate(parts)


def _by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the positions that have it."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(keys[part[0]]), part


def _ids(column: pa.Array) -> np.ndarray:
    return np.asarray(column.fill_null(_NO_ID)).astype(np.int64)


def _first_of(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions with the smallest id of each key, and the smallest id of each position's key."""
    order = np.lexsort((ids, keys))
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)]
    least = np.empty(len(ids), np.int64)
    least[order] = ids[order][fresh][np.cumsum(fresh) - 1]
    return order[fresh], least


def _runs_by_id(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, bytes]]:
    """Each id with its stretches as pairs of start and end; those that touch become one."""
    if not len(ids):
        return []
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > ends[:-1])))
    runs = np.stack([starts[first], np.maximum.reduceat(ends, first)], axis=1)
    return [(i, runs[p].tobytes()) for i, p in _by_key(ids[first])]


def _shared_minimizers(docs: DataFrame, length: int, shards: int, heavy_pieces: int) -> DataFrame:
    """``(id, hashes, heavy)``: minimizers of each document that another document has too, in several rows.

    Rows with ``heavy`` list minimizers of at least ``heavy_pieces`` different pieces instead.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, owners, hashes, wholes = _ids(batch.column(0)), [], [], []
            for first, data, offsets in blocks(batch.column(1)):
                pieces = cut_pieces(data, offsets, length)
                owners.append(ids[pieces.rows + first])
                hashes.append(pieces.hashes)
                wholes.append(pieces.wholes)
            if not hashes:
                continue
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            chosen, least = _first_of(hashes, owners)
            # Of a minimizer that documents of this batch share, one goes on to
            # the shard, marked; the others are known already.
            later, chosen = np.flatnonzero(owners != least), np.sort(chosen)
            shared = np.isin(hashes[chosen], hashes[later])
            different = np.sort(hashes[np.unique(np.concatenate(wholes), return_index=True)[1]])
            counts = np.minimum(np.searchsorted(different, hashes[chosen], "right")
                                - np.searchsorted(different, hashes[chosen]), (1 << 16) - 1)
            rows = [(shard, _pack(hashes[chosen[p]], HASH_BYTES), _pack(owners[chosen[p]]), shared[p].tobytes(),
                     _pack(counts[p], 2))
                    for shard, p in _by_key((hashes[chosen] % np.uint64(shards)).astype(np.int64))]
            if len(later):
                rows.append((int(owners[later[0]] % shards), _pack(hashes[later], HASH_BYTES), _pack(owners[later]), None, None))
            yield _table(rows, ["shard", "hashes", "ids", "shared", "counts"], [pa.int64(), *[pa.binary()] * 4])

    def compared(found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        known, new = ([r for r in rows if (r["shared"] is None) == k] for k in (True, False))
        hashes, ids = _unpack([r["hashes"] for r in new], HASH_BYTES), _unpack([r["ids"] for r in new])
        shared = np.frombuffer(b"".join(r["shared"] for r in new), bool)
        _, least = _first_of(hashes, ids)
        common = np.isin(hashes, hashes[shared | (ids != least)])
        kinds, nth = np.unique(hashes[common], return_inverse=True)
        counts = np.bincount(nth, _unpack([r["counts"] for r in new], 2)[common], len(kinds))
        hashes = np.append(hashes[common], _unpack([r["hashes"] for r in known], HASH_BYTES))
        ids = np.append(ids[common], _unpack([r["ids"] for r in known]))
        rows = [(i, _pack(hashes[p], HASH_BYTES), None) for i, p in _by_key(ids)]
        rows.append((None, None, kinds[counts >= heavy_pieces].tolist()))
        return pa.Table.from_batches([_table(rows, ["id", "hashes", "heavy"], [pa.int64(), pa.binary(), pa.list_(pa.int64())])])

    return docs.mapInArrow(local, "shard long, hashes binary, ids binary, shared binary, counts binary").groupBy(
        "shard").applyInArrow(compared, "id long, hashes binary, heavy array<long>")


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _repeated_runs(docs: DataFrame, length: int, shards: int, heavy: np.ndarray) -> DataFrame:
    """``(id, runs)``: stretches to remove, as pairs of start and end, in several rows for each document.

    ``docs`` has ``id, text, tag, hashes``, the last an array of the document's shared minimizers.
    ``heavy`` is the filter of minimizers to split.
    """
    heavy = docs.sparkSession.sparkContext.broadcast(heavy)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch.column(0))
            tags = np.asarray(batch.column(2))
            known = [_unpack(x.as_py(), HASH_BYTES).view(np.uint64) for x in batch.column(3)]
            for first, data, offsets in blocks(batch.column(1), COMBINED_BYTES):
                pieces = cut_pieces(data, offsets, length)
                rows = np.arange(first, first + len(offsets) - 1)
                wanted = np.concatenate([known[r] ^ mix(np.array([r], np.uint64)) for r in rows])
                held = np.isin(pieces.hashes ^ mix((pieces.rows + first).astype(np.uint64)), wanted)
                pieces = Pieces(*(x[held] for x in pieces))
                pieces = split_heavy(data, pieces, in_filter(heavy.value, pieces.hashes), length)
                if not len(pieces.rows):
                    continue
                rows, sizes = pieces.rows + first, pieces.ends - pieces.starts
                owners, places = ids[rows], pieces.starts - offsets[pieces.rows] + tags[rows]
                # Of equal pieces those of the smallest id go on; in the documents
                # after it every byte of the piece is a repeat.
                _, least = _first_of(pieces.wholes, owners)
                chosen, later = np.flatnonzero(owners == least), np.flatnonzero(owners != least)
                out = [(i % shards, None, None, None, np.int64(i).tobytes(), runs)
                       for i, runs in _runs_by_id(owners[later], places[later], (places + sizes)[later])]
                for shard, p in _by_key((pieces.hashes[chosen] % np.uint64(shards)).astype(np.int64)):
                    p = chosen[p]
                    text = b"".join(data[a:b].tobytes() for a, b in zip(pieces.starts[p], pieces.ends[p], strict=True))
                    out.append((shard, _pack(pieces.hashes[p], HASH_BYTES), _pack(sizes[p], 4),
                                pa.compress(text, "zstd", asbytes=True), _pack(owners[p]), _pack(places[p])))
                yield _table(out, ["shard", "hashes", "sizes", "text", "ids", "starts"], [pa.int64(), *[pa.binary()] * 5])

    def compared(found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        out = [(int(np.frombuffer(r["ids"], np.int64)[0]), r["starts"]) for r in rows if r["text"] is None]
        rows = [r for r in rows if r["text"] is not None]
        hashes, sizes, ids, starts = (_unpack([r[c] for r in rows], width) for c, width in (
            ("hashes", HASH_BYTES), ("sizes", 4), ("ids", 8), ("starts", 8)))
        joined = b"".join(
            pa.decompress(r["text"], int(_unpack([r["sizes"]], 4).sum()), "zstd", asbytes=True) for r in rows)
        text, ends = np.frombuffer(joined, np.uint8), np.cumsum(sizes)
        begins = ends - sizes
        # As before the exchange, equal pieces need no sorting.
        wholes = np.fromiter((hash(joined[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)),
                             np.int64, len(sizes))
        _, least = _first_of(wholes, ids)
        later, kept = np.flatnonzero(ids != least), np.flatnonzero(ids == least)
        out += _runs_by_id(ids[later], starts[later], (starts + sizes)[later])
        # Pieces with different minimizers have no string in common, so they may be sorted apart.
        order = kept[np.argsort(hashes[kept], kind="stable")]
        part, total = [], 0
        for group in np.split(order, np.flatnonzero(np.diff(hashes[order])) + 1) if len(order) else ():
            if len(group) > 1:
                part.append(group)
                total += int(sizes[group].sum())
            if total >= SORT_BYTES:
                out += _later_copies(text, np.concatenate(part), begins, sizes, ids, starts, length)
                part, total = [], 0
        if part:
            out += _later_copies(text, np.concatenate(part), begins, sizes, ids, starts, length)
        return pa.Table.from_batches([_table(out, ["id", "runs"], [pa.int64(), pa.binary()])])

    return docs.mapInArrow(
        local, "shard long, hashes binary, sizes binary, text binary, ids binary, starts binary").groupBy(
        "shard").applyInArrow(compared, "id long, runs binary")


def _later_copies(text: np.ndarray, part: np.ndarray, begins: np.ndarray, sizes: np.ndarray, ids: np.ndarray,
                  starts: np.ndarray, length: int) -> list[tuple[int, bytes]]:
    """Stretches of some pieces whose strings also stand in a piece of a smaller id."""
    sizes, ids = sizes[part], ids[part]
    # UTF-8 leaves room for a separator: no byte is above 0xF4.
    at = np.cumsum(np.append(0, sizes + 1))
    piece = np.repeat(np.arange(len(part)), sizes + 1)
    inner = np.arange(at[-1]) - at[piece]
    joined = np.where(inner < sizes[piece], text[np.minimum(begins[part][piece] + inner, len(text) - 1)] + 2, 1).astype(np.uint8)
    words = leading_words(joined, length)
    order = suffix_order(joined, words, length)
    order = order[(inner + length <= sizes[piece])[order]]
    same = equal_prefixes(words, order, length)
    first = np.flatnonzero(~same)
    owner = ids[piece[order]]
    least = np.minimum.reduceat(owner, first)[np.cumsum(~same) - 1]
    covered = np.sort(order[least < owner])
    if not len(covered):
        return []
    turn = np.append(True, (np.diff(covered) > 1) | (piece[covered][1:] != piece[covered][:-1]))
    ends = covered[np.append(np.flatnonzero(turn)[1:] - 1, len(covered) - 1)]
    of = piece[covered[turn]]
    moved = starts[part][of] - at[of]
    return _runs_by_id(ids[of], covered[turn] + moved, ends + length + moved)


def remove_repeats(docs: DataFrame, length: int = 50, heavy_pieces: int = HEAVY_PIECES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs (doc_id, text)``.

    Texts are UTF-8 bytes. A byte is removed if it lies in a string of
    ``length`` bytes that also starts in a document with a smaller ``doc_id``;
    strings are compared as they stand in the input and never cross documents.
    ``n_spans`` counts the maximal removed runs, ``kept`` has the remaining bytes.

    A null text counts as empty. A missing ``doc_id`` counts as the largest, and
    rows of one id never remove each other's text. Other columns are ignored.
    ``length`` must be at least 16. A minimizer of ``heavy_pieces`` different
    pieces or more is split; the number changes the work, never the result.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("tag", F.call_function("shiftleft", F.pmod(F.xxhash64("text"), F.lit(1 << 20)), F.lit(_TAG_BIT)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(48, -(-size // SHARD_BYTES))
    found = stage(_shared_minimizers(docs, length, shards, heavy_pieces), "shared-minimizers")
    heavy = hash_filter(found.select(F.explode("heavy").alias("hash")))
    shared = found.where("heavy IS NULL").groupBy("id").agg(F.collect_list("hashes").alias("hashes"))
    runs = _repeated_runs(docs.join(shared, "id").select("id", "text", "tag", "hashes"), length, shards, heavy).groupBy(
        "id").agg(F.collect_list("runs").alias("runs"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, tags = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for doc, text, tag, found in zip(ids, batch.column(1), tags, batch.column(3), strict=True):
                text, found = text.as_py().encode(), np.frombuffer(b"".join(found.as_py() or ()), np.int64).reshape(-1, 2)
                found = found[found[:, 0] >> _TAG_BIT == tag >> _TAG_BIT] - tag
                found = found[np.argsort(found[:, 0], kind="stable")]
                kept, at, spans = [], 0, 0
                reach = np.maximum.accumulate(found[:, 1]) if len(found) else found[:, 1]
                for start, end in zip(found[:, 0].tolist(), reach.tolist(), strict=True):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((None if doc == _NO_ID else doc, len(text), len(text) - len(kept), spans, kept))
            yield _table(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [*[pa.int64()] * 4, pa.binary()])

    return docs.join(runs, "id", "left").select("id", "text", "tag", "runs").mapInArrow(
        cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
