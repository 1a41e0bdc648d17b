"""Quality rules for documents, from their own words and from lines they share.

Lines that many of a source's documents carry (navigation, notices, slogans)
say nothing about any one of them. They are found by counting, for
every source, the distinct documents that hold a normalised line; documents
that are mostly made of such lines are rejected. Only column expressions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.scratch import Scratch

SEPARATORS = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"

#: A line is boilerplate when so many distinct documents of a source hold it,
#: however large the source is.
LINE_DOCUMENTS = 10
#: A document is depleted when more than this percentage of its characters go.
DEPLETED_PERCENT = 50


def normalised_line(line: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(line), "[^\\p{L}\\p{M}\\p{N}]+", " "))


def text_facts(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """One narrow row per document: its counts, and the hash and length of each of its lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.struct(F.col(source_col).alias("source")).alias("host"), text.alias("text"),
        F.filter(F.split(text, SEPARATORS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"))
    hashed = split.select(
        "doc_id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("line_hashes"),
        F.transform("lines", lambda line: F.struct(
            F.xxhash64(normalised_line(line)).alias("line"), F.length(line).alias("chars"))).alias("lines"))
    words = F.col("word_hashes")
    size = F.size(words)
    windowed = hashed.withColumn("windows", F.when(size >= 3, F.transform(
        F.slice(F.arrays_zip(words, F.slice(words, 2, size), F.slice(words, 3, size)), 1, F.greatest(size - 2, F.lit(1))),
        lambda w: F.xxhash64(w["word_hashes"], w["1"], w["2"]))).otherwise(F.array().cast("array<bigint>")))
    placed = windowed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))))
    rows = F.size("placed")
    pairs = F.zip_with(F.slice("placed", 1, rows - 1), F.slice("placed", 2, rows - 1), lambda a, b: F.when(
        a["window"] == b["window"],
        F.array(a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2)))
    covered = F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    return placed.select(
        "doc_id", "host", "text_hash", "n_words", "word_chars", "n_symbols", "lines",
        (F.size("line_hashes") - F.size(F.array_distinct("line_hashes"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNotNull(), covered).otherwise(0).cast("long").alias("n_repeat_words"))


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               min_words: int = 50, max_repeat_percent: int = 50, line_documents: int = LINE_DOCUMENTS,
               depleted_percent: int = DEPLETED_PERCENT) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_chars, removed_lines, kept``, one row
    per row of ``docs``. ``removed_lines`` holds the hashes that
    ``without_lines`` takes out of the text.

    Copies of a text within a source count as one document, so a text that was
    stored a thousand times does not make its own lines boilerplate.

    Defined cases: a null or empty text has no words and fails the base rules;
    a null source is a source of its own; rows that repeat an id, null ids
    included, are judged each by its own text; an empty table gives no rows;
    columns other than the three named ones are not read.
    """
    scratch = Scratch(docs.sparkSession, "line-rules")
    facts = scratch.save(text_facts(docs, id_col, text_col, source_col))
    texts = facts.groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    frequent = (texts.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("host", "line").count().where(F.col("count") >= line_documents)
                .select("host", "line"))
    removed = (texts.select("text_hash", "host", F.explode("lines").alias("l"))
               .select("text_hash", "host", "l.line", "l.chars").join(frequent, ["host", "line"])
               .groupBy("host", "text_hash").agg(F.sum("chars").alias("removed_chars"),
                                                 F.collect_set("line").alias("removed_lines")))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, n: total + n)
    depleted = 100 * F.coalesce("removed_chars", F.lit(0)) > depleted_percent * chars
    return facts.join(removed, ["host", "text_hash"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
        (~base_failed & ~depleted).alias("kept"))


def without_lines(text: Column, removed_lines: Column) -> Column:
    """``text`` without the lines whose normalised hashes are in ``removed_lines``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        removed_lines, F.xxhash64(normalised_line(line)))), "\n")


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return line_rules(docs).drop("removed_lines")
