"""Texts as flat byte arrays, rolling hashes over them, and staged tables.

The operators that look at every byte of a corpus work on blocks: the UTF-8
bytes of some consecutive rows in one array, with the offset of each row.
A block holds about ``BLOCK_BYTES`` (one row may be longer), which bounds the
memory of a task whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import run_folder

BLOCK_BYTES = 1 << 20
#: Size of a lookup filter that tasks get, in bits (2 MB); it doesn't grow with what is looked up.
FILTER_BITS = 1 << 24
#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then share one computation, and a lost executor costs a read
    of the table instead of the steps before it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unstage(df: DataFrame) -> None:
    """Remove the folder of a table that ``stage`` returned in this run."""
    spark: SparkSession = df.sparkSession
    folder = df.inputFiles()
    if folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder[0]).getParent()
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) over a string column; null reads as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    at = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        last = min(last, n)
        yield first, flat[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the maximal true runs; no run crosses a row."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Rolling:
    """Hashes of any substrings of a block from one pass over its bytes.

    Equal byte strings get equal hashes wherever they stand, in any block.
    """

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(max(BLOCK_BYTES, 1 << len(data).bit_length()))
        self._down = self._down[:len(data) + 1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """A hash of every substring of ``width`` bytes, by its start; only its upper bits are well spread."""
        n = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:n]) * self._down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits of the numbers in column ``hash``; at most FILTER_BITS / 64 rows reach the driver."""
    bit = F.col("hash").bitwiseAND(63).cast("int")
    word = F.shiftrightunsigned("hash", 6).bitwiseAND(FILTER_BITS // 64 - 1)
    rows = hashes.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    return bits.view(np.uint64)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a filter: all that are, and a few that aren't."""
    words = bits[((hashes >> np.uint64(6)) & np.uint64(len(bits) - 1)).astype(np.int64)]
    return (words >> (hashes & np.uint64(63))) & np.uint64(1) == 1
