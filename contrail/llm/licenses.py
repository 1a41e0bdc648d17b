"""Find licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright statement. The canonical form drops all of these, so one digest stands
for every copy, and a hash join against the digests of known texts finds them.
Only column expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.license_texts import EQUIVALENT_WORDS, LICENSES

#: What starts a licence text, and what else can follow a copyright holder's name.
OPENING = ("everyone is permitted|permission is (?:hereby )?granted|permission to use|redistribution and use|"
           "this software is provided|licensed under the apache|gnomovision comes|"
           "this (?:program|library) (?:is free|comes)").replace(" ", r"\s+")
AFTER_NAME = OPENING + ("|all rights reserved|(?:released|licensed|distributed) under|spdx|"
                        "this (?:program|library|work|file|software)").replace(" ", r"\s+")
#: A copyright mark with a year, ``(c)`` or placeholder, up to the end of the holder's name. The name ends before
#: such words, also where it is wrapped ahead of a licence text; else with its sentence or line.
STATEMENT = (
    r"(?:copyright\s*(?:\(c\)|©)|copyright(?=[\s:]*(?:\d{4}|[<\[{]|yyyy))|(?:\(c\)|©)(?=\s*(?:copyright|\d{4}|[<\[{])))"
    rf"(?:[^\n]{{0,200}}?(?=[^\p{{L}}\p{{N}}]*\b(?:{AFTER_NAME})\b)"
    rf"|[^\n]{{0,200}}(?:\n[^\n]{{1,200}}?){{1,5}}?(?=[^\p{{L}}\p{{N}}]*\b(?:{OPENING})\b)"
    r"|[^\n]*?(?=(?<=[\p{L}\p{N}]{3})(?<!\b(?:inc|ltd|llc|corp))\.\s|\n|$))"
    r"(?:[^\p{L}\p{N}]*all\s+rights\s+reserved)?")


def plain_text(text: Column) -> Column:
    """Lower case, without copyright statements; all but letters, digits and line breaks as single spaces."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), STATEMENT, " "), r"[^\p{L}\p{M}\p{N}\n]+", " ")


def _alike(plain: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT_WORDS.items(), plain)


def canonical_text(plain: Column) -> Column:
    """The canonical form of a whole ``plain_text``, whatever its line breaks: equivalent spellings alike."""
    return F.trim(_alike(F.regexp_replace(plain, r"\s+", " ")))


def canonical_lines(plain: Column) -> Column:
    """The canonical form of each line of a ``plain_text``, without empty lines."""
    return F.filter(F.transform(F.split(_alike(plain), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_digests(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """``(digest, license)`` of each known text; as many rows as ``texts`` has."""
    rows = [(name, text) for name, forms in texts.items() for text in forms]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.select(F.sha2(canonical_text(plain_text(F.col("text"))), 256).alias("digest"), "license")


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 texts: dict[str, list[str]] = LICENSES) -> DataFrame:
    """Licences of every document: ``doc_id, text_digest, license, notices``.

    ``license`` names the known text that the document is as a whole, else
    null. ``notices`` lists the licences that single lines of it state, sorted.
    The known texts are broadcast; they are an argument and never grow with
    ``docs``.

    Defined cases: a null or empty text, or one of copyright statements only, has
    the digest of the empty text and no licence; rows that repeat an id count
    as one document, with the least of their digests; an empty table gives no
    rows; other columns are not read.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), plain_text(F.coalesce(F.col(text_col), F.lit(""))).alias("plain"))
    units = plain.select("doc_id", F.posexplode(F.concat(
        F.array(canonical_text(F.col("plain"))), F.array_distinct(canonical_lines(F.col("plain"))))).alias("unit", "text"))
    found = (units.select("doc_id", "unit", F.sha2("text", 256).alias("digest"))
             .join(F.broadcast(known_digests(docs.sparkSession, texts)), "digest", "left"))
    whole = F.col("unit") == 0
    return found.groupBy("doc_id").agg(
        F.min(F.when(whole, F.col("digest"))).alias("text_digest"),
        F.min(F.when(whole, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~whole, F.col("license")))).alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document and the licence notices among its lines."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
