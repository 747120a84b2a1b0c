"""Exact token counts by prefix dynamic programming.

The merge rules give the last token of every prefix of a word from those of
shorter prefixes. One more than the count of the prefix before the last token
is then the count of the prefix itself, so a single pass over a word yields its
count at every prefix, and a token budget is answered without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.bpe import CACHE, SPACE, MergeRules, letters, merge_rules, read_rules, text_lists

_NOT_SPACE = SPACE.replace("[", "[^", 1)
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?" + _NOT_SPACE[:-1] + r"\p{L}\p{N}]+|"
    + f"{SPACE}+(?!{_NOT_SPACE})|{SPACE}+")
_ONLY_LETTERS = regex.compile(r" ?\p{L}+")
_SPACE_RUN = re.compile(r"\s\s")


class PrefixCounts:
    """Token counts at every prefix of words; words met in sorted order share the work on common prefixes."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules, self._word, self._last, self._counts = rules, "", [], [0]

    def of(self, word: str) -> list[int]:
        """Tokens of each prefix of a word in the vocabulary's letters, from the empty one on."""
        shared = 0
        for a, b in zip(self._word, word, strict=False):
            if a != b:
                break
            shared += 1
        last, counts, rules = self._last, self._counts, self._rules
        del last[shared:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            token = rules.last_token(word, end, last)
            last.append(token)
            counts.append(counts[end - rules.length[token]] + 1)
        self._word = word
        return counts


class TokenCounter:
    """Counts the tokens of texts under a byte-level vocabulary."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._prefixes = PrefixCounts(rules)
        self._known: dict[str, int] = {}

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text whose tokens don't depend on each other; special tokens by themselves."""
        specials = self._rules.pattern_of_specials
        if specials and specials.search(text):
            return [x for i, part in enumerate(specials.split(text))
                    for x in ([part] if i % 2 else self._chunks(part))]
        if _SPACE_RUN.search(text) or "\0" in text:
            return _PIECES.findall(text)
        # Without runs of white space, each space begins the word after it and
        # each line break stands alone.
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def measure(self, texts: list[str], limit: int) -> tuple[list[int], list[int]]:
        """Tokens of each whole text, and letters of its longest prefix within ``limit`` tokens.

        A string of a special token counts as one. White space, numbers and
        signs are never cut inside a piece; a cut never splits a letter.
        """
        if len(self._known) > CACHE:
            self._known = {}
        known, specials = self._known, self._rules.specials
        chunks = [self._chunks(t) for t in texts]
        new = {c: list(map(letters, _PIECES.findall(c))) for c in {c for part in chunks for c in part if c not in known}}
        counts = {p: self._prefixes.of(p)[-1] for p in sorted({p for pieces in new.values() for p in pieces})}
        known.update((c, 1 if c in specials else sum(map(counts.__getitem__, pieces))) for c, pieces in new.items())
        totals = [sum(map(known.__getitem__, part)) for part in chunks]
        return totals, [len(t) if n <= limit else self._fitting(part, limit)
                        for t, n, part in zip(texts, totals, chunks, strict=True)]

    def _fitting(self, chunks: list[str], limit: int) -> int:
        at = used = 0
        for chunk in chunks:
            n = self._known[chunk]
            if used + n > limit:
                break
            used, at = used + n, at + len(chunk)
        for piece in () if chunk in self._rules.specials else _PIECES.findall(chunk):
            counts = self._prefixes.of(letters(piece))
            if used + counts[-1] > limit:
                if _ONLY_LETTERS.fullmatch(piece):
                    ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
                    at += max(k for k, end in enumerate(ends) if used + counts[end] <= limit)
                break
            used, at = used + counts[-1], at + len(piece)
        return at


def count_tokens(docs: DataFrame, rules_path: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit, fitting_chars)`` for every row of ``docs``.

    ``n_tokens`` counts the whole text under the byte-level vocabulary at
    ``rules_path``, which is read where the job starts. ``fitting_chars`` is the
    length of the longest prefix within ``limit`` tokens, in code points. A null
    or empty text has 0 of each. Repeated rows stay repeated and other columns
    are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_rules(rules_path))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(merge_rules(spec.value))
        for batch in batches:
            tokens, fits = [], []
            for texts in text_lists(batch.column(2)):
                for out, found in zip((tokens, fits), counter.measure(texts, limit), strict=True):
                    out += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fits, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(
        of, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
