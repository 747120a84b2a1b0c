"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the operators to whole tables.

A data folder holds ``documents``, ``embeddings``, ``benchmark``, ``labels`` and
``pages`` as ``<table>.parquet``. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.bpe import decode_documents, encode_documents
from roadflow.llm.decontaminate import contained_items
from roadflow.llm.exact_copies import ascii_lower, exact_copies
from roadflow.llm.fill_in_middle import fill_in_middle, restore_texts
from roadflow.llm.html_text import extract_main_text
from roadflow.llm.licenses import find_licenses
from roadflow.llm.pii import find_pii
from roadflow.llm.quality import score_quality, train_quality_model
from roadflow.llm.repeats import remove_repeats
from roadflow.llm.resample import resample_towards
from roadflow.llm.simhash import near_duplicate_groups
from roadflow.llm.token_counts import count_tokens
from roadflow.llm.topk import top_k_inner_product

#: Documents with a lower score are rejected.
QUALITY_THRESHOLD = 0.3
#: Kinds of personal data that are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Rows by ``doc_id`` whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 other embeddings with the highest inner product for every hundredth one.

    Components are counted in steps of 1/1024. An embedding that is null or has
    a null or non-finite component takes no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    asked = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k_inner_product(vectors, asked, 10)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the share of their shingles found there."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of what they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    path = tokenizer_file("word_bpe_49k.json")
    ids = encode_documents(docs, path).select("doc_id", "token_ids")
    return decode_documents(ids, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits 512 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50-byte strings of earlier ones, and a digest of what is left."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"), 50)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or carry as a notice."""
    return find_licenses(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the base kinds, and all spans as kind:start:end."""
    found = find_pii(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "pii")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("pii", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed("pii").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that learned from labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    chain = train_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, which document of each stays, and a digest of every text in lower case."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    return exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three with its middle moved last, and a digest of the text rebuilt from that."""
    arranged = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return restore_texts(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that their words are distributed like the benchmark's."""
    return resample_towards(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
