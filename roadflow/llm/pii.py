"""Find and mask personal data with Spark SQL functions only.

Regular expressions propose spans, checksums and value rules confirm them, and
context words nearby adjust the score of a span. Positions come from the texts
between matches, so whole texts are scanned without leaving the JVM.

The patterns use possessive quantifiers and look-behinds where these give the
same matches as plain ones: Java then neither recurses for each repetition nor
starts again at every letter of a long run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """A kind of personal data. ``score`` is what a confirmed span has without context words."""

    name: str
    hint: str
    pattern: str
    context: str
    score: float


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "mail|contact|write", 0.9),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|address|host|server|login", 0.6),
    Kind("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
         "card|credit|debit|visa|payment", 0.8),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|tel|call|mobile|fax", 0.7),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         "iban|account|bank|transfer", 0.9),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "ssn|social security|taxpayer", 0.3),
)
#: Letters before and after a span in which context words count, and what they add to its score.
NEARBY, BONUS = 40, 0.3
#: Matches that are placed at a time. Spark copies an array or a text for each part that
#: joins it, so long ones are put together from groups.
GROUP = 256


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        code = F.regexp_replace(value, " ", "")
        turned = F.concat(F.substring(code, 5, 34), F.substring(code, 1, 4))
        letters = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.substr(turned, i, F.lit(1)))
        rest = F.aggregate(letters, F.lit(0), lambda acc, c: F.when(
            c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97))
        return F.length(code).between(15, 34) & (rest == 1)
    if kind == "ssn":
        return ~value.rlike("^(?:000|666|9)") & ~value.rlike("-00-|-0000$")
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _groups(items: Column) -> Column:
    """``items`` as an array of arrays with ``GROUP`` of them each."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / GROUP).cast("int")),
                       lambda i: F.slice(items, i * GROUP + 1, GROUP))


def _located(text: Column, kind: Kind, matches: Column) -> Column:
    """Confirmed spans with start, end (exclusive, code points), value and score; there must be a match."""
    between = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def length(group: Column) -> Column:
        return F.aggregate(group, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["match"]))

    def begun(groups: Column) -> Column:
        """The groups with their place in the text and the text around them."""
        begins = F.aggregate(
            groups, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
            lambda acc, g: F.struct((acc["at"] + length(g)).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all")),
            lambda acc: acc["all"])
        return F.transform(F.arrays_zip(groups.alias("group"), begins.alias("at")), lambda g: _bound(
            F.greatest(g["at"] - NEARBY, F.lit(0)), lambda first: F.struct(
                g["group"].alias("group"), g["at"].alias("at"), first.alias("first"),
                F.substr(text, first + 1, g["at"] - first + length(g["group"]) + NEARBY).alias("around"))))

    def placed(g: Column) -> Column:
        return F.aggregate(
            g["group"], F.struct(g["at"].alias("at"), none.alias("found")),
            lambda acc, x: F.struct(
                (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
                F.when(_confirmed(kind.name, x["match"]), F.concat(acc["found"], F.array(F.struct(
                    (acc["at"] + F.length(x["gap"])).alias("start"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                    x["match"].alias("value"))))).otherwise(acc["found"]).alias("found")),
            lambda acc: acc["found"])

    def scored(span: Column, g: Column) -> Column:
        first = F.greatest(span["start"] - NEARBY, F.lit(0))
        around = F.concat_ws(" ", F.substr(g["around"], first - g["first"] + 1, span["start"] - first),
                             F.substr(g["around"], span["end"] - g["first"] + 1, F.lit(NEARBY)))
        bonus = F.when(around.rlike(rf"(?i)\b(?:{kind.context})"), F.lit(BONUS)).otherwise(F.lit(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"), F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"))

    groups = _bound(pairs, lambda p: _bound(_groups(p), begun))
    return F.flatten(F.transform(groups, lambda g: F.transform(placed(g), lambda span: scored(span, g))))


def find_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``pii``: an array of ``kind, start, end, value, score`` for each text.

    Spans stand in the order of ``KINDS``, then by start; those of one kind never
    overlap, those of different kinds may. Spans with a score under
    ``threshold`` are left out: a social security number needs a context word,
    the other kinds don't. A null or empty text has an empty array. All columns
    are kept; a column ``pii`` of the input is replaced. Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")
    docs = docs.drop("pii")
    keep = docs.columns
    matched = docs.select("*", *(
        F.when(text.contains(k.hint) if k.hint else F.lit(True),
               F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).alias(f"_{k.name}_matches") for k in KINDS))
    spans = (F.when(F.size(F.col(f"_{k.name}_matches")) > 0, _located(text, k, F.col(f"_{k.name}_matches")))
             .otherwise(none) for k in KINDS)
    return matched.select(*keep, F.filter(F.concat(*spans), lambda s: s["score"] >= threshold).alias("pii"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with its spans, of which there is at least one, replaced by their kinds."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replaced(done: Column, group: Column) -> Column:
        """What is done so far with one more group of spans, cut from the stretch of text that they lie in."""
        end = F.aggregate(group, done["at"], lambda at, s: F.greatest(at, s["end"]))
        stretch = F.substr(text, done["at"] + 1, end - done["at"])
        return _bound(stretch, lambda part: F.aggregate(
            group, F.struct(done["at"].alias("at"), F.lit("").alias("out")),
            lambda acc, s: F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] >= acc["at"], F.concat(
                    acc["out"], F.substr(part, acc["at"] - done["at"] + 1, s["start"] - acc["at"]), F.lit("<"),
                    F.upper(s["kind"]), F.lit(">"))).otherwise(acc["out"]).alias("out")),
            lambda acc: F.struct(acc["at"].alias("at"), F.concat(done["out"], acc["out"]).alias("out"))))

    return F.aggregate(
        _bound(ordered, _groups), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replaced,
        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text))))


def mask_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, like ``<EMAIL>``.

    Where spans overlap, the first stands for both. All rows, repeated ones included, and
    all other columns stay as they are; ``n_chars``, if there is one, follows the new
    text. A null text stays null.
    """
    found = find_pii(docs.select(F.struct("*").alias("row"), "text"), threshold)
    text, any_found = F.col("text"), F.size("pii") > 0
    masked = found.select("row", any_found.alias("changed"), F.when(any_found, _masked(text, F.col("pii"))).otherwise(text).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return masked.select(*(
        (new[c].cast(docs.schema[c].dataType) if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns))
