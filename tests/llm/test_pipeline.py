"""The chained stages as a whole, and the marginals behind the first of them."""

from __future__ import annotations

from itertools import product

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import queries
from roadflow.llm.quality import Chain, _marginals


def test_marginals_equal_summing_over_all_labels():
    rng = np.random.default_rng(3)
    firsts, ends = np.array([0, 1, 6, 8]), [1, 6, 8, 12]
    scores, pairs = rng.normal(size=12) * 2, rng.normal(size=(2, 2))
    good, expected = np.zeros(12), np.zeros((2, 2))
    for a, b in zip(firsts, ends):
        labels = np.array(list(product((0, 1), repeat=b - a)))
        weight = np.exp(labels @ scores[a:b] + pairs[labels[:, :-1], labels[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        good[a:b] = weight @ labels
        for i in range(b - a - 1):
            np.add.at(expected, (labels[:, i], labels[:, i + 1]), weight)
    got = _marginals(Chain(np.zeros(0), pairs), scores, firsts)
    assert np.allclose(got[0], good) and np.allclose(got[1], expected)


def test_all_stages(spark, sf001):
    """What comes out is what each stage keeps of the documents, as token ids of the masked texts."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    texts = {r.doc_id: r.text for r in docs.collect()}
    plain = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in corpus_pipeline.run(spark, sf001).collect()}
    assert 0 < len(texts) < spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert got == {i: plain.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_empty_tables(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
