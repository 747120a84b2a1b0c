"""Recognize licences by their canonical texts, with Spark SQL functions only.

Texts are brought to one form: case, punctuation, line breaks, copyright lines
and equivalent spellings go. Licence texts of many words are found wherever they
stand in a document. Short notices like "Released under the MIT License." only
count where they are all of a document or of some lines, since prose may quote
them; their digests are looked up by a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.license_texts import ANY, NAMES, license_texts

#: Spellings that mean the same, applied in this order to lower-case text.
EQUIVALENTS = (
    (r"licence", "license"),
    (r"https?://(?:www\.)?", ""),
    (r"\b(?:version|v\.?)[\s*#/]*([0-9])", "$1"),
    (r"\b([0-9]+)\.0\b", "$1"),
    (r"\bcreative[\s*#/]+commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon-?commercial\b", "nc"),
    (r"\bshare-?alike\b", "sa"),
)
_SUBJECT = r"this (?:work|software|file|program|document|text)\b"
_GRANT = r"(?:licensed|released|distributed|published|available)\b"
_NOTICE = rf"^(?:{_SUBJECT} is )?{_GRANT} under (?:the )?(?:terms of )?(?:the )?"
#: Lines that tell who holds the rights. Words that follow "copyright" within licences don't make one.
_COPYRIGHT = (
    r"(?m)^[\s*#/]*(?:copyright\b(?!\W*$|\W*(?:holder|notice|line|disclaimer|owner|interest|law|licen|resulting|treat"
    r"|statement|permission|patent|doctrine|like|(?:also|and|are|if|of|on|or|those|the (?:software|library|program))\b))"
    r"|\(c\)(?!\s*$|\s+(?:you|the|under|representations)\b)|©).*$|^\s*all rights reserved\W*$")
#: Postal addresses of the Free Software Foundation, which differ between copies of its licences.
_ADDRESS = r" (?:51 franklin|59 temple|675 mass) .{0,60}?\busa\b"
#: From so many words on a text is found inside of lines too.
LONG_WORDS = 12


def _plain(text: Column) -> Column:
    form = F.regexp_replace(F.lower(text), _COPYRIGHT, "")
    for pattern, instead in EQUIVALENTS:
        form = F.regexp_replace(form, pattern, instead)
    return F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))


def _notice(form: Column) -> Column:
    return F.regexp_replace(form, _NOTICE, "under ")


def canonical(text: Column) -> Column:
    """The form in which equal licences are equal strings."""
    return _notice(_plain(text))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license, text, around)`` of the built-in licences: entire texts and one-line notices.

    ``around`` has what may stand before and after a text without being more than the licence.
    """
    notices = [(license, f"Licensed under the {name}", "") for license, name in NAMES]
    return spark.createDataFrame([*license_texts(), *notices], "license string, text string, around string")


def _held(form: Column, license: str, text: str, around: list[str]) -> Column:
    """``(key, whole)`` if the padded canonical ``form`` has a long text in it, else null."""
    first, *others = (part.strip() for part in text.split(ANY.strip()))
    held = F.contains(form, F.lit(f" {first} "))
    if others:
        pattern = r"(?: \S+){0,12}? ".join([f" {first}", *others]) + "(?= )"
        held &= form.rlike(pattern)
        rest = F.regexp_replace(form, pattern, "|")
    else:
        rest = F.replace(form, F.lit(f" {first} "), F.lit(" | "))
    allowed = F.lit(" | ".join(around))
    whole = F.forall(F.split(F.regexp_replace(rest, _ADDRESS, ""), r"\|"), lambda part: F.contains(allowed, F.trim(part)))
    return F.when(held, F.struct(F.lit(license).alias("key"), whole.alias("whole")))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, license, whole_text, n_lines)`` of the licences in each document.

    ``whole_text`` tells that the document is nothing but the licence. ``n_lines``
    counts the short notices that have lines of their own; one that is wrapped
    over up to three lines counts once, and a long text inside a document adds
    none. ``known (license, text)`` adds to the built-in licences; it is a list
    that fits the driver. A null or empty text, or one that is empty in canonical
    form, has none. Repeated rows of a document are counted together; other
    columns are ignored.
    """
    licenses = known_licenses(docs.sparkSession)
    if known is not None:
        licenses = licenses.unionByName(known.select("license", "text", F.lit("").alias("around")))
    around = F.transform(F.split("around", r"\|"), lambda x: F.regexp_replace(_plain(x), _ADDRESS, ""))
    rows = licenses.select("license", _plain(F.col("text")).alias("form"), around.alias("around")).where(
        F.length("form") > 0).distinct().collect()
    long = [r for r in rows if len(r["form"].split()) >= LONG_WORDS]
    digests = docs.sparkSession.createDataFrame(
        [(r["license"], r["form"]) for r in rows], "license string, form string").select(
        "license", F.sha2(_notice(F.col("form")), 256).alias("key"))
    names = docs.sparkSession.createDataFrame([(f"{i}", r["license"]) for i, r in enumerate(long)], "key string, license string")
    keys = digests.unionByName(names).distinct()

    text = F.col("text").cast("string")
    lines = docs.where("text IS NOT NULL").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), F.filter(F.split(text, "\n"), lambda x: F.length(x) > 0).alias("lines"))
    # A notice may be wrapped: where one starts, the next lines are read with it.
    opens = F.transform("lines", lambda x, i: F.when(x.rlike(rf"(?i)^\W*(?:{_SUBJECT}|{_GRANT})"), i))
    wrapped = F.flatten(F.transform(F.filter(opens, lambda i: i.isNotNull()), lambda i: F.transform(
        F.array(F.lit(2), F.lit(3)), lambda n: F.struct(
            i.alias("line"), F.array_join(F.slice("lines", i + 1, n), "\n").alias("text")))))
    # The outer form of explode has no check that would compute the array twice; it is never empty.
    parts = lines.select("doc_id", "row", F.explode_outer(F.concat(
        F.array(F.struct(F.lit(-1).alias("line"), F.col("text").alias("text"))),
        F.transform("lines", lambda x, i: F.struct(i.alias("line"), x.alias("text"))), wrapped)).alias("part"))
    forms = parts.select("doc_id", "row", "part.line", _plain(F.col("part.text")).alias("form"))
    entire = F.struct(F.sha2(_notice(F.col("form")), 256).alias("key"), (F.col("line") < 0).alias("whole"))
    padded = F.concat(F.lit(" "), "form", F.lit(" "))
    held = [_held(F.col("padded"), f"{i}", r["form"], r["around"]) for i, r in enumerate(long)]
    found = forms.select("doc_id", "row", "line", "form", F.when(F.col("line") < 0, padded).alias("padded")).select(
        "doc_id", "row", "line", F.explode_outer(F.when(F.col("line") < 0, F.array_compact(F.array(entire, *held))).otherwise(
            F.array(entire))).alias("found")).select("doc_id", "row", "line", "found.key", "found.whole")
    return found.join(F.broadcast(keys), "key").groupBy("doc_id", "license").agg(
        F.bool_or("whole").alias("whole_text"),
        F.count_distinct(F.when(F.col("line") >= 0, F.struct("row", "line"))).alias("n_lines"))
