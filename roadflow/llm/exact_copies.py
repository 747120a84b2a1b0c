"""Documents with equal texts, found by progressive refinement.

Rows are grouped by the length of their text, those of shared lengths by a hash
of how the text begins, and only what is left is read in full and grouped by a
complete digest. Which groups have company is kept as one bit per slot of a
table of fixed size, so it can be sent to every task however large the corpus
is. Two groups in one slot only let a text through to the next step, where it is
told apart; texts themselves are never shuffled. SQL functions only.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage

#: Letters of a text that the second step looks at.
BEGINNING = 64
#: Bits of the table of groups that have company (2 MB).
SLOTS = 1 << 24
#: Bound on the number of groups that are looked up without shuffling their rows.
LARGEST = 1000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def _slot(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def _in_company(rows: DataFrame, seen: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``shared``: whether two rows of ``seen`` or more have this slot of ``keys``."""
    slots = seen.groupBy(_slot(*keys).alias("slot")).count().where("count > 1")
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    slot = _slot(*keys)
    return (rows.withColumn("word", F.floor(slot / 64)).join(F.broadcast(words), "word", "left")
            .withColumn("shared", F.coalesce(F.getbit("bits", (slot % 64).cast("int")) == 1, F.lit(False)))
            .drop("word", "bits"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which rows of ``docs (doc_id, text, ...)`` have equal texts, and which of them stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty. Returns the columns of ``docs`` without ``text``, and ``keep_id``, the
    largest ``doc_id`` with this text, ``group_size``, the number of rows with it,
    and ``kept``. These replace columns of the same name. Repeated rows count
    separately and stay or go together. Rows without ``doc_id`` count too, but can't
    be told apart and stay; ``keep_id`` is null if no row of the group has an id.
    """
    rest = [F.col(c) for c in docs.columns if c not in ("text", "keep_id", "group_size", "kept")]
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        F.struct(*rest).alias("row"), text.alias("text"), F.octet_length(text).alias("size"),
        F.xxhash64(ascii_lower(F.substring(text, 1, BEGINNING))).alias("beginning"))
    outline = stage(read.select("size", "beginning"), "outline")
    same_length = _in_company(outline, outline, "size").where("shared").drop("shared")
    same_beginning = _in_company(read, same_length, "size", "beginning")
    digest = F.when(F.col("shared"), F.unhex(F.sha2(ascii_lower(F.col("text")), 256)))
    hashed = stage(same_beginning.select("row", "size", digest.alias("digest")), "digests")

    doc_id = F.col("row.doc_id")
    alone = hashed.where("digest IS NULL").select("row", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    compared = hashed.where("digest IS NOT NULL")
    key = ["size", "digest"]
    groups = compared.groupBy(key).agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
    # At most LARGEST groups hold more than their share of the rows. These are sent to
    # the rows, so that no task receives all rows of a large group.
    large = F.broadcast(groups.where(F.col("group_size") > compared.count() / LARGEST))
    found = compared.join(large, key).unionByName(compared.join(large, key, "left_anti").join(groups, key))
    return found.select("row", "keep_id", "group_size").unionByName(alone).select("row.*", "keep_id", "group_size",
                        F.coalesce(doc_id == F.col("keep_id"), F.lit(True)).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    copies = exact_copies(docs.select("doc_id", "text")).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
