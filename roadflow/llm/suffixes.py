"""Suffix order of a shard of text by induced sorting.

A suffix that begins a rising run of bytes after a falling one is a sample. Only
the samples, about a third of all suffixes, are compared byte by byte. The rest
is induced: going through the suffixes in order, the one that begins a byte
earlier joins the queue of its first byte, and the queues together act as a
priority queue, since each is filled in the right order. Queues are handled in
blocks, so NumPy does the work.
"""

from __future__ import annotations

import numpy as np


def leading_words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on, as numbers that compare like the bytes; zeros follow the text."""
    padded = np.append(text, np.zeros(depth + 8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(text) + depth, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(words)]
    return words


def _sorted_samples(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their first ``depth`` bytes, comparing further only where bytes are equal so far."""
    word = words[at]
    order = np.argsort(word, kind="stable")
    word = word[order]
    fresh = np.append(True, word[1:] != word[:-1])
    for skip in range(8, depth, 8):
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        group, word = np.cumsum(fresh)[tied], words[at[order[tied]] + skip]
        within = np.lexsort((word, group))
        order[tied] = order[tied][within]
        word = word[within]
        fresh[tied[1:]] |= word[1:] != word[:-1]
    return at[order]


class _Queues:
    """One first-in, first-out queue of suffixes for each first byte."""

    def __init__(self) -> None:
        self._blocks: list[list[np.ndarray]] = [[] for _ in range(256)]

    def push(self, suffixes: np.ndarray, first: np.ndarray) -> None:
        if not len(suffixes):
            return
        order = np.argsort(first, kind="stable")
        suffixes, first = suffixes[order], first[order]
        cuts = np.flatnonzero(np.diff(first.astype(np.int16))) + 1
        for block, symbol in zip(np.split(suffixes, cuts), first[np.append(0, cuts)], strict=True):
            self._blocks[symbol].append(block)

    def pop(self, symbol: int) -> np.ndarray:
        blocks, self._blocks[symbol] = self._blocks[symbol], []
        return np.concatenate(blocks) if blocks else np.zeros(0, np.int64)


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (bytes 1 to 255), sorted by at least their first ``depth`` bytes.

    ``words`` are the text's ``leading_words``.
    """
    n = len(text)
    rises = np.append(text[:-1] < text[1:], False)
    differs = np.append(text[:-1] != text[1:], True)
    # A run of equal bytes rises or falls with the byte after it.
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    small = rises[following]
    samples = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    samples = _sorted_samples(words, samples, depth) if len(samples) else samples

    def spread(block: np.ndarray, wanted: bool, symbol: int, queues: _Queues) -> np.ndarray:
        """Queue the suffixes one byte before those of a block; return those of the same first byte."""
        before = block[block > 0] - 1
        before = before[small[before] == wanted]
        first = text[before]
        queues.push(before[first != symbol], first[first != symbol])
        return before[first == symbol]

    falling, rising = _Queues(), _Queues()
    seeds = _Queues()
    seeds.push(samples, text[samples])
    large: list[np.ndarray] = []
    # The last suffix is followed by the end of the text, which is smaller than any byte.
    falling.push(np.array([n - 1]), text[n - 1:])
    for symbol in range(256):
        found, block = [], falling.pop(symbol)
        while len(block):
            found.append(block)
            block = spread(block, False, symbol, falling)
        large.append(np.concatenate(found) if found else block)
        spread(seeds.pop(symbol), False, symbol, falling)
    ordered: list[np.ndarray] = []
    for symbol in range(255, -1, -1):
        found, block = [], rising.pop(symbol)
        while len(block):
            found.append(block)
            block = spread(block, True, symbol, rising)
        spread(large[symbol][::-1], True, symbol, rising)
        ordered += [*found, large[symbol][::-1]]
    return np.concatenate(ordered)[::-1]


def equal_prefixes(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix shares at least ``depth`` (8 or more) bytes with the one before it in ``order``."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for skip in [*range(0, depth - 8, 8), depth - 8]:
        at = np.flatnonzero(same)
        same[at] = words[order[at] + skip] == words[order[at + 1] + skip]
    return np.append(False, same)[:len(order)]
