"""Fill-in-the-middle transformation of training texts by displacement scatter.

A text is cut twice and its middle moved to the end, with a marker before each
part. In a block of texts every part moves by one distance, its displacement.
The changes of displacement are entered where parts begin, their running sum
gives every byte its place in the output, and one scatter writes the block. The
inverse finds the markers, computes the same displacements and gathers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import blocks

FORMS = ("plain", "psm", "spm")
#: Parts of a text (0 prefix, 1 middle, 2 suffix) in the order in which each form writes them.
_ORDER = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
#: The markers before prefix, middle and suffix.
_MARKERS = np.frombuffer(b"<P><M><S>", np.uint8).reshape(3, 3)
_WIDTH = 3


def _is_letter(data: np.ndarray) -> np.ndarray:
    return ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))


def _marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the markers in a block; none crosses a row."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], _MARKERS[:, 1])]
    return at[offsets[np.searchsorted(offsets, at, "right")] >= at + _WIDTH]


def _places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Output position of every byte, when parts that begin at ``starts`` move to ``targets``."""
    shifts = np.zeros(size + 1, np.int64)
    changes = targets - starts
    np.add.at(shifts, starts, np.diff(changes, prepend=0))
    return np.cumsum(shifts[:size]) + np.arange(size)


def _scatter(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write each text, cut at the four ``bounds`` of its row, in its form."""
    sizes = np.diff(bounds, axis=1)
    lead = np.where(form > 0, _WIDTH, 0)[:, None]
    order = _ORDER[form]
    written = np.take_along_axis(sizes, order, 1) + lead
    offsets = np.concatenate([[0], np.cumsum(written.sum(axis=1))])
    begins = np.empty_like(written)
    np.put_along_axis(begins, order, offsets[:-1, None] + np.cumsum(written, axis=1) - written, 1)
    out = np.empty(offsets[-1], np.uint8)
    out[_places(bounds[:, :3].ravel(), (begins + lead).ravel(), len(data))] = data
    moved = np.flatnonzero(form)
    out[begins[moved][:, :, None] + np.arange(_WIDTH)] = _MARKERS
    return out, offsets


def _gather(out: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that ``_scatter`` wrote, from its output and the forms alone."""
    moved = np.flatnonzero(form)
    marks = _marks(out, offsets)
    marks = marks[form[np.searchsorted(offsets, marks, "right") - 1] > 0].reshape(len(moved), 3)
    begins = np.repeat(offsets[:-1, None], 3, axis=1)
    ends = np.repeat(offsets[1:, None], 3, axis=1)
    ends[form == 0, :2] = begins[form == 0, :2]
    order = _ORDER[form[moved]]
    part_begins, part_ends = np.empty_like(marks), np.empty_like(marks)
    np.put_along_axis(part_begins, order, marks + _WIDTH, 1)
    np.put_along_axis(part_ends, order, np.concatenate([marks[:, 1:], offsets[moved + 1][:, None]], axis=1), 1)
    begins[moved], ends[moved] = part_begins, part_ends
    sizes = (ends - begins).ravel()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = out[_places(starts[:-1], begins.ravel(), int(starts[-1]))]
    return text, starts[::3]


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers a row, from the SHA-256 of ``seed:doc_id``."""
    digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids.to_pylist())
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _transform(data: np.ndarray, offsets: np.ndarray, ids: pa.Array, seed: int, plain_percent: int,
               spm_percent: int) -> list[pa.Array]:
    rows = len(offsets) - 1
    begins_letter = (data & 0xC0) != 0x80
    letters = np.concatenate([[0], np.cumsum(begins_letter)])
    letter = _is_letter(data)
    unit = begins_letter.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.append(np.flatnonzero(unit), len(data))
    first = np.searchsorted(at, offsets)
    n = np.diff(first)

    draws = _draws(ids, seed)
    form = np.where(draws[:, 3] % 100 < spm_percent, 2, 1)
    marked = np.searchsorted(offsets, _marks(data, offsets), "right") - 1
    form[(n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent) | np.asarray(ids.is_null())] = 0
    form[marked] = 0
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    cuts[form == 0] = 0
    bounds = np.column_stack([offsets[:-1], at[first[:-1, None] + cuts], offsets[1:]])
    # A text without units has no unit to look up; it begins and ends at one place.
    bounds[n == 0] = offsets[:-1][n == 0][:, None]
    out, ends = _scatter(data, bounds, form)
    chars = np.diff(letters[bounds], axis=1)
    plain = form == 0
    return [pa.array(n), pa.array(np.array(FORMS, object)[form], pa.string()), pa.array(chars[:, 0], mask=plain),
            pa.array(chars[:, 1], mask=plain), _texts(out, ends)] if rows else []


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs (doc_id, text, ...)`` with each text rearranged so that its middle comes last.

    A unit is a run of ASCII letters or any other single letter. Both cuts fall
    between units, at places drawn from ``seed`` and ``doc_id``, so equal ids get
    equal draws wherever they stand. Adds ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output`` in place of columns with these names:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``spm_percent`` of the rest
    * ``plain``: the text as it is, for ``plain_percent`` of the documents and
      for every text that is empty or null, holds a marker or has no ``doc_id``

    The lengths of the parts are null for plain texts. Repeated rows stay repeated.
    """
    docs = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    ids, texts = docs.columns.index("doc_id"), docs.columns.index("text")
    names = [*docs.columns, "n", "form", "prefix_chars", "middle_chars", "output"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(texts)):
                rows = batch.slice(first, len(offsets) - 1)
                added = _transform(data, offsets, rows.column(ids), seed, plain_percent, spm_percent)
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names)

    none = F.lit(None).cast("long")
    schema = docs.select("*", none.alias("n"), none.cast("string").alias("form"), none.alias("prefix_chars"),
                         none.alias("middle_chars"), none.cast("string").alias("output")).schema
    return docs.mapInArrow(of, schema)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """``arranged (form, output, ...)`` with ``restored``: the text before ``fill_in_middle``.

    An empty or null output gives an empty text, and a null form counts as plain. Other columns stay as they are.
    """
    arranged = arranged.drop("restored")
    forms, outputs = arranged.columns.index("form"), arranged.columns.index("output")
    names = [*arranged.columns, "restored"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(outputs)):
                rows = batch.slice(first, len(offsets) - 1)
                form = np.array([FORMS.index(f or "plain") for f in rows.column(forms).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, _texts(*_gather(data, offsets, form))], names)

    return arranged.mapInArrow(of, arranged.withColumn("restored", F.lit(None).cast("string")).schema)
