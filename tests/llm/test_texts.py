"""Token codecs, personal data, licences and line quality."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadflow.llm import queries
from roadflow.llm.bpe import encode_documents
from roadflow.llm.licenses import find_licenses
from roadflow.llm.license_texts import ANY, MIT, full_text, license_texts
from roadflow.llm.pii import find_pii, mask_pii
from roadflow.llm.quality import keep_good, score_quality, train_quality_model
from roadflow.llm.token_counts import TokenCounter, count_tokens
from roadflow.llm.bpe import merge_rules, read_rules

# Made up for the tests: unusual letters, spaces and tokens.
ODD_TEXTS = [None, "", " ", "\n", "a ", "  a  b\n\n\nc ", "x\ty", "<|endoftext|>Hello  WORLD <|startoftext|>x", "don't I'LL 'twas",
             "a\x1cb \x1f c", "Σίσυφος ΑΣ", "日本語🎉🎉 é é", "12345 67,8??!", "İstanbul ß", "a\0b c", "x" * 3000,
             " " * 300 + "a", "　a\xa0b  c", "Ą̀"]


def texts_of(spark, data: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_encoded_documents_equal_the_library(spark, folder, request):
    data = request.getfixturevalue(folder)
    texts, plain = texts_of(spark, data), Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    want = {}
    for i, t in texts.items():
        ids = plain.encode(t, add_special_tokens=False).ids
        want[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                   hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest())
    got = queries.encoded_documents(spark, data).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_encoding_odd_texts(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "token_ids long, text string").selectExpr("token_ids AS n", "*")
    for r in encode_documents(docs, path).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode(ODD_TEXTS[r.n] or "", add_special_tokens=False).ids
    assert encode_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_token_counts_equal_the_library(spark, folder, request):
    data = request.getfixturevalue(folder)
    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = texts_of(spark, data)
    for r in queries.document_token_counts(spark, data).collect():
        n = len(plain.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)
        assert len(plain.encode(texts[r.doc_id][:r.fitting_chars], add_special_tokens=False).ids) <= 512


def test_token_counts_of_odd_texts(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in count_tokens(docs, path, 3).collect():
        assert r.n_tokens == len(plain.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids), r
    counter = TokenCounter(merge_rules(read_rules(path)))
    text = "Reading internationalization<|endoftext|> fast"
    for limit in range(8):
        fits = [n for n in range(len(text) + 1) if len(plain.encode(text[:n], add_special_tokens=False).ids) <= limit
                and not 28 < n < 41]
        assert counter.measure([text], limit)[1][0] == max(fits)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_personal_data_equals_plain_search(spark, folder, request):
    data = request.getfixturevalue(folder)
    texts = texts_of(spark, data)
    want = {i: plain_spans(t) for i, t in texts.items()}
    assert any(want.values())
    for r in queries.personal_data(spark, data).collect():
        spans = want[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in BASE]
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()


# Made up for the tests: none of these belongs to anybody.
PII_TEXTS = ["a@b.c_d@x.yy.zz a@b a@@b.c .@-.-", "1.2.3.4.5.6.7.8 0255.1.1.01 256.1.1.1 9.9.9", "é😀 x@y.z 1.1.1.1😀2.2.2.2",
             "4111 1111 1111 1111 x 4111-1111-1111-1112 y 5 4111111111111111 1  4111111111111111", "4111111111111111" * 3,
             "+1 (202) 555-0101. +12 +1234567 +1234567890123456 +1.......2222222 +44 20 7946 0958)", "a" * 40_000, "1" * 40_000,
             "1 " * 30_000, "a@" * 9_000, "a@b.c " * 3_000, "+1" * 9_000, "1.1" * 9_000, "x@" + "a." * 9_000, "a.b%c@" + "d" * 9_000 + ".e"]


def test_personal_data_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(PII_TEXTS)), "doc_id long, text string")
    for r in find_pii(docs).collect():
        got = [(s.kind, s.start, s.end) for s in r.pii if s.kind in BASE]
        assert got == plain_spans(PII_TEXTS[r.doc_id]), PII_TEXTS[r.doc_id][:60]


def test_checksums_context_and_masks(spark):
    # Made up for the test: published example numbers.
    docs = spark.createDataFrame([
        (1, "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32", 5), (2, "ssn: 123-45-6789", 5),
        (3, "part 123-45-6789", 5), (4, None, None), (5, "", 0), (6, "x +4111111111111111 a@b.cc", 5)],
        "pii long, text string, n_chars int")
    spans = [[(s.kind, s.value) for s in r.pii] for r in find_pii(docs.withColumnRenamed("pii", "id")).orderBy("id").collect()]
    assert spans == [[("iban", "GB82 WEST 1234 5698 7654 32")], [("ssn", "123-45-6789")], [], [], [],
                     [("email", "a@b.cc"), ("card", "4111111111111111")]]
    masked = mask_pii(docs.withColumn("id", docs.pii)).orderBy("id").collect()
    assert [r.text for r in masked][1:] == ["ssn: <SSN>", "part 123-45-6789", None, "", "x +<CARD> <EMAIL>"]
    assert [r.n_chars for r in masked][1:] == [10, 5, None, 0, 17]
    assert mask_pii(docs.limit(0)).count() == 0


def test_licenses(spark):
    docs = spark.createDataFrame([
        (1, "Some prose.\nReleased under the MIT License.", 1), (2, "Copyright (c) 2020 A. Person\n" + MIT.upper(), 1),
        (3, "This work is licensed under the GNU General Public Licence, version 3", 1), (4, None, 1), (5, "", 1), (6, "...", 1),
        (7, "We never licensed under the MIT License anything.", 1), (8, "Licensed under CC BY-NC 4.0.\nLicensed under cc by-nc 4", 1)],
        "doc_id long, text string, license int")
    got = {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in find_licenses(docs).collect()}
    assert got == {(1, "MIT", False, 1), (2, "MIT", True, 0), (3, "GPL-3.0-only", True, 1), (8, "CC-BY-NC-4.0", False, 2)}
    own = spark.createDataFrame([("house", "Some prose")], "license string, text string")
    assert find_licenses(docs, own).where("license = 'house'").count() == 1


def test_full_licenses_alone_and_inside_documents(spark):
    # Made up for the test: the prose and the holders' names.
    docs, want = [], set()
    for known in license_texts():
        text = known.text.replace(ANY, " Some Body ")
        for width in (50, 72, 79, 1000):
            wrapped = "\n".join(f" * {x}" for x in textwrap.wrap(text, width, break_long_words=False, break_on_hyphens=False))
            want |= {(len(docs), known.license, True), (len(docs) + 1, known.license, False)}
            docs += [wrapped, f"Some prose.\n{wrapped}\nMore prose."]
    for license, name in (("GPL-2.0-only", "GPL-2"), ("Apache-2.0", "Apache-2.0"), ("LGPL-3.0-only", "LGPL-3"), ("CC0-1.0", "CC0-1.0")):
        want.add((len(docs), license, True))
        docs.append(full_text(name))
    want |= {(len(docs), "MIT", True), (len(docs) + 1, "GPL-3.0-only", False)}
    docs += ["The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + MIT.partition("\n")[2],
             "Prose.\nThis program is licensed under the GNU General\nPublic License, version 3.\nMore prose."]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = find_licenses(rows).collect()
    assert {(r.doc_id, r.license, r.whole_text) for r in got} == want
    assert [r.n_lines for r in got if r.doc_id == len(docs) - 1] == [1]


def test_license_lines_of_documents(spark, sf01):
    notice = re.compile(r"^(?:Released|Licensed|This work is licensed) under (?:the )?(?:MIT|Apache|GNU|CC)", re.M)
    want = {i for i, t in texts_of(spark, sf01).items() if notice.search(t)}
    got = {r.doc_id for r in queries.document_licenses(spark, sf01).collect()}
    assert want
    assert got == want


def test_quality_on_held_out_labels(spark, request):
    data = os.path.join(os.path.dirname(request.getfixturevalue("sf01")), "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    rows = queries.document_quality(spark, data).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good = [p for p, label in held if label == 1]
    bad = [p for p, label in held if label == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.05 * len(bad)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (2, "a\n", 0.1), (None, "\n\n", 0.1), (3, "A b c. " * 40_000, 0.1)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1), (2, 0), (9, None), (None, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert scores[3] > 0.5 > scores[2]
    assert score_quality(docs, model).count() == 5
    assert keep_good(docs, model).columns == docs.columns
    unknown = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unknown).collect()} == {0.5}
    assert score_quality(docs.limit(0), unknown).count() == 0


def test_personal_data_in_long_lists(spark):
    """Made-up texts with so many addresses that they are placed in several groups."""
    sparse = "".join(f"line {i} é mail: user{i}@example{i % 7}.org, 10.0.{i % 300}.1\n" for i in range(700))
    dense = " ".join(f"a{i}@b.cc" for i in range(60_000))
    docs = spark.createDataFrame([(1, sparse, 7), (2, dense, 8), (3, "none", 9)], "doc_id long, text string, pii int")
    for r in find_pii(docs).collect():
        text = {1: sparse, 2: dense, 3: "none"}[r.doc_id]
        want = [("email", m.start(), m.end(), m.group()) for m in re.finditer(r"[a-z0-9]+@[a-z0-9]+\.[a-z]+", text)]
        want += [("ip", m.start(), m.end(), m.group()) for m in re.finditer(r"10\.0\.(\d+)\.1", text) if int(m.group(1)) < 256]
        assert [(s.kind, s.start, s.end, s.value) for s in r.pii] == want
        assert {s.score for s in r.pii if s.kind == "email"} <= ({1.0} if r.doc_id == 1 else {0.9})
    masked = {r.doc_id: (r.text, r.pii) for r in mask_pii(docs).collect()}
    assert masked[2] == (" ".join(["<EMAIL>"] * 60_000), 8) and masked[3] == ("none", 9)
    assert masked[1][0] == re.sub(r"10\.0\.(\d|\d\d|1\d\d|2[0-4]\d|25[0-5])\.1\b", "<IP>", re.sub(r"user\S+org", "<EMAIL>", sparse))
