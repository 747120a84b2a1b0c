"""Byte-pair encoding with merge rules, by propagating last tokens over prefixes.

The encoding of a string is the encoding of some prefix of it plus one last
token, and exactly one vocabulary token fits: the one that the merge rules keep
apart from the last token of the prefix before it. So one pass over a string
gives the last token, and with it the whole encoding, of every prefix.

``encode`` inserts the distinct words of a batch into a trie and walks it depth
first: words with a common prefix share its last-token states, which are
computed once. A walk over the sorted words visits the trie in that order, so
only the path to the current word is held.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the tokenizers' patterns see it: unlike str.split(), without the ASCII separators 0x1C to 0x1F.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_ODD_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACES = re.compile(SPACE + "+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NEVER = 1 << 60
#: Entries of the caches that a Python worker keeps.
CACHE = 600_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


_LETTERS = _byte_letters()


def letters(word: str) -> str:
    """A word in the letters of byte-level vocabularies."""
    return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(_LETTERS)


class MergeRules:
    """Vocabulary and merges of a tokenizer file (the JSON text of the tokenizers library)."""

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.specials.items()}
        self.pattern_of_specials = (
            re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None)
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[a], self.ids[b]
            self._merges[pair] = rank
            self._parts.setdefault(self.ids[a + b], (*pair, rank))
        self.length = {i: len(t.removesuffix(self.suffix)) if self.suffix else len(t) for t, i in self.ids.items()}
        inner: dict[str, set[int]] = {}
        final: dict[str, set[int]] = {}
        for token, i in self.ids.items():
            if self.suffix and token.endswith(self.suffix) and self.length[i]:
                final.setdefault(token[self.length[i] - 1], set()).add(self.length[i])
            else:
                inner.setdefault(token[-1], set()).add(len(token))
        self._inner = {c: sorted(n) for c, n in inner.items()}
        self._final = {c: sorted(n) for c, n in final.items()}
        self._apart: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two adjoining tokens."""
        pair = left, right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= CACHE:
                self._apart.clear()
            known = self._apart[pair] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # While the two tokens are built, shorter tokens meet at the boundary,
        # each until it is merged away itself. The boundary goes if a merge of
        # two that meet comes first. Equal pairs merge from the left.
        merges, parts = self._merges, self._parts
        x, x_until = left, _NEVER
        while True:
            y, y_until = right, _NEVER
            while True:
                rank = merges.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
                if y not in parts:
                    break
                y, _, y_until = parts[y]
            if x not in parts:
                return True
            _, x, x_until = parts[x]

    def last_token(self, word: str, end: int, last: list[int], final: bool = False) -> int:
        """The last token of the encoding of ``word[:end]``.

        ``last`` has the last tokens of all shorter prefixes. ``final`` marks
        the end of the word, where a word-end suffix belongs to the last letter.
        """
        ids, mark = self.ids, self.suffix if final else ""
        for n in (self._final if mark else self._inner).get(word[end - 1], ()):
            if n > end:
                break
            token = ids.get(word[end - n:end] + mark)
            if token is not None and (n == end or self.apart(last[end - n - 1], token)):
                return token
        raise ValueError(f"the vocabulary lacks the letter {word[end - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each distinct word, over a trie of all of them."""
        encoded: dict[str, tuple[int, ...]] = {}
        path, last = "", []
        length, extend = self.length, self.last_token
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word, strict=False):
                if a != b:
                    break
                shared += 1
            n = len(word)
            del last[min(shared, n - 1):]
            for end in range(len(last) + 1, n):
                last.append(extend(word, end, last))
            token = extend(word, n, last, final=True)
            ids, at = [token], n - length[token]
            while at:
                token = last[at - 1]
                ids.append(token)
                at -= length[token]
            encoded[word] = tuple(reversed(ids))
            path = word
        return encoded


@lru_cache(maxsize=2)
def merge_rules(spec: str) -> MergeRules:
    """The rules of a tokenizer file's text, built once for each Python worker."""
    return MergeRules(spec)


class WordEncoder:
    """Encodes texts with a vocabulary of lower-case words that ignores white space."""

    def __init__(self, rules: MergeRules) -> None:
        self.rules = rules
        self._known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """Parts between white space, and special tokens by themselves."""
        specials = self.rules.pattern_of_specials
        if specials and specials.search(text):
            return [x for i, part in enumerate(specials.split(text))
                    for x in ([part] if i % 2 else self._pieces(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [x for x in _SPACES.split(text) if x] if _ODD_SPACE.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        specials = self.rules.specials
        split = [self._pieces(t) for t in texts]
        if len(self._known) > CACHE:
            self._known = {}
        known = self._known
        new = {piece: () if piece in specials else tuple(map(letters, _WORDS.findall(piece)))
               for piece in {p for pieces in split for p in pieces if p not in known}}
        ids = self.rules.encode_words({w for words in new.values() for w in words})
        for piece, words in new.items():
            found = [specials[piece]] if piece in specials else [i for w in words for i in ids[w]]
            known[piece] = np.array(found, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces: what these vocabularies decode to."""
        return " ".join(map(self.rules.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def text_lists(texts: pa.Array, most: int = 4 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` letters; null reads as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_rules(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, rules_path: str) -> DataFrame:
    """``docs`` with ``token_ids``: 32-bit little-endian ids of the whole text.

    The file at ``rules_path`` is read where the job starts and its text is sent
    to the tasks. White space and case are dropped, as the vocabulary demands;
    strings of special tokens become those tokens. A null or empty text has no
    tokens. All columns are kept; a column ``token_ids`` of the input is
    replaced.
    """
    docs = docs.drop("token_ids")
    spec = docs.sparkSession.sparkContext.broadcast(read_rules(rules_path))
    where = docs.columns.index("text")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(merge_rules(spec.value))
        for batch in batches:
            at = 0
            for part in text_lists(batch.column(where).cast(pa.string())):
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(encoder.encode(part), pa.binary())], [*batch.schema.names, "token_ids"])

    schema = docs.withColumn("token_ids", F.lit(b"")).schema
    return docs.mapInArrow(of, schema)


def decode_documents(encoded: DataFrame, rules_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that its ``token_ids`` stand for; null reads as no ids."""
    encoded = encoded.drop("decoded")
    spec = encoded.sparkSession.sparkContext.broadcast(read_rules(rules_path))
    where = encoded.columns.index("token_ids")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(merge_rules(spec.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([encoder.decode(x.as_py() or b"") for x in rows.column(where)], pa.string())],
                    [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(of, encoded.withColumn("decoded", F.lit("")).schema)
