"""Text-mining operators: tokens, n-grams, stop words, vocabulary match, tf-idf."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import has_digit, ngram_structs, word_tokens


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = (),
             token_col: str = "token", position_col: str | None = "position") -> DataFrame:
    """One row per token occurrence of ``text_col``, carrying the ``keep`` columns.

    Tokenising happens per row inside the JVM (no shuffle); null or empty text
    gives no rows.
    """
    toks = word_tokens(text_col)
    if position_col:
        return df.select(*keep, F.posexplode(toks).alias(position_col, token_col)) \
                 .withColumn(position_col, F.col(position_col) + 1)
    return df.select(*keep, F.explode(toks).alias(token_col))


def ngrams(df: DataFrame, text_col: str, n: int, keep: Sequence[str] = (),
           term_col: str = "ngram", position_col: str | None = "position") -> DataFrame:
    """One row per sliding window of ``n`` consecutive tokens within each row.

    Windows never cross rows; stop words and digit tokens are kept.
    """
    # Tokens become a column first: inside the window lambda a token expression
    # would be re-evaluated once per window.
    toks = df.select(*keep, word_tokens(text_col).alias("_toks"))
    out = toks.select(*keep, F.inline(ngram_structs("_toks", n)))
    out = out.withColumnRenamed("ngram", term_col) if term_col != "ngram" else out
    if position_col is None:
        return out.drop("position")
    return out.withColumnRenamed("position", position_col) if position_col != "position" else out


def remove_stop_words(df: DataFrame, stop_words: DataFrame, term_col: str = "term",
                      word_col: str = "word") -> DataFrame:
    """Drops rows whose term equals a stop word (an anti-join on the lexicon)."""
    lexicon = stop_words.select(F.col(word_col).alias("_stop")).where(F.col("_stop").isNotNull())
    lexicon = lexicon.distinct()
    return df.join(lexicon, df[term_col] == lexicon["_stop"], "left_anti")


def drop_digit_terms(df: DataFrame, term_col: str = "term") -> DataFrame:
    """Drops terms that contain any Unicode decimal digit."""
    return df.filter(~has_digit(term_col))


def term_counts(df: DataFrame, group: Sequence[str], term_col: str = "term",
                n_col: str = "n") -> DataFrame:
    """Occurrences per (group..., term); partial counts combine before the shuffle."""
    return df.groupBy(*group, term_col).agg(F.count(F.lit(1)).alias(n_col))


def containing_any(words: Sequence[str]) -> Callable[[str], Column]:
    """For a column of token arrays, whether each token has one of ``words`` as a literal substring."""
    known = frozenset(w for w in words if w)
    lengths = sorted({len(w) for w in known})

    @F.arrow_udf("array<boolean>")
    def marks(tokens: pa.Array) -> pa.Array:
        flat = tokens.flatten().dictionary_encode()  # each distinct token of a batch is looked up once
        found = [any(t[i:i + size] in known for size in lengths for i in range(len(t) - size + 1)) for t in flat.dictionary.to_pylist()]
        ends = pc.subtract(tokens.offsets, tokens.offsets[0])
        return pa.ListArray.from_arrays(ends, pa.array(found, pa.bool_()).take(flat.indices))

    return marks


def phrases_with(df: DataFrame, text_col: str, n: int, vocabulary: DataFrame, keep: Sequence[str] = (),
                 term_col: str = "term") -> DataFrame:
    """One row per ``n``-word window in which some term of ``vocabulary`` occurs as a literal substring.

    Terms have no spaces, so one occurs in a window exactly when it occurs in one
    of its tokens. Tokens are tested before windows form, so that no other phrase
    is ever counted or shuffled. The vocabulary goes to every task and should be
    the top of a ranking. An empty one matches nothing.
    """
    marks = containing_any([r[0] for r in vocabulary.select("term").where(F.col("term").isNotNull()).distinct().collect()])
    tokens = df.select(*keep, word_tokens(text_col).alias("_toks")).where(F.size("_toks") >= n)
    marked = tokens.withColumn("_hits", marks("_toks"))
    starts = F.filter(F.sequence(F.lit(1), F.size("_toks") - F.lit(n - 1)), lambda i: F.exists(F.slice("_hits", i, n), lambda hit: hit))
    return marked.select(*keep, F.explode(F.transform(starts, lambda i: F.array_join(F.slice("_toks", i, n), " "))).alias(term_col))


def class_term_counts(df: DataFrame, group: str, classes: Sequence[str], term_col: str = "term", n_col: str = "n") -> DataFrame:
    """(group, term, n, n_classes): occurrences per class, and in how many of ``classes`` the term occurs.

    A term's counts for all classes share a row until they are complete, so
    terms are shuffled once.
    """
    per_term = df.groupBy(term_col).agg(*[F.count_if(F.col(group) == c).alias(f"_n{i}") for i, c in enumerate(classes)])
    found = F.filter(F.array(*[F.struct(F.lit(c).alias(group), F.col(f"_n{i}").alias(n_col)) for i, c in enumerate(classes)]),
                     lambda cell: cell[n_col] > 0)
    return per_term.select(term_col, F.size(found).alias("n_classes"), F.inline(found)).select(group, term_col, n_col, "n_classes")


def class_tf_idf(counts: DataFrame, group: str, term_col: str = "term",
                 n_col: str = "n", classes_col: str | None = None) -> DataFrame:
    """Adds ``tf``, ``idf`` and ``tf_idf`` where each group is one document.

    ``tf = n / total n of the group``; ``idf = ln(groups present / groups with
    the term)``. Rows with a null group are left out before counting groups.
    Group totals are a small table (one row per group) joined back; the
    per-term document frequency is ``classes_col``, or else a window over the term.
    """
    counts = counts.filter(F.col(group).isNotNull())
    totals = counts.groupBy(group).agg(F.sum(n_col).alias("_total"))
    totals = totals.withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy()))
    frequency = F.col(classes_col) if classes_col else F.count(F.lit(1)).over(Window.partitionBy(term_col))
    with_df = counts.withColumn("_df", frequency)
    out = with_df.join(totals, group)
    out = (out.withColumn("tf", F.col(n_col) / F.col("_total"))
              .withColumn("idf", F.ln(F.col("_groups") / F.col("_df")))
              .withColumn("tf_idf", F.col("tf") * F.col("idf")))
    return out.drop("_total", "_groups", "_df")
