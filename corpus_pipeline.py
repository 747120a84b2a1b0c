"""From raw documents to training tokens, one stage after another.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``; all
but the last return the columns of ``documents``. Every stage works on what the
one before it kept, read back from a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm import queries
from roadflow.llm.blocks import stage
from roadflow.llm.bpe import encode_documents
from roadflow.llm.decontaminate import drop_leaking
from roadflow.llm.pii import mask_pii
from roadflow.llm.quality import keep_good, train_quality_model
from roadflow.llm.simhash import keep_one_of_each_group


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = queries.table(spark, data_dir, "labels").where(~queries.held_out())
    return keep_good(docs, train_quality_model(docs, labels), queries.QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_leaking(docs, queries.table(spark, data_dir, "benchmark"), short_items_alone=True)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_pii(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    encoded = encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return encoded.selectExpr("doc_id", "lang", "source", "CAST(octet_length(token_ids) / 4 AS long) AS n_tokens",
                              "token_ids")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's table."""
    docs = queries.table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"corpus-{name}")
    return docs
