"""Reference SQL (DuckDB dialect) for the text-mining jobs.

Each constant states, over tables registered as views under their own names
(``reviews``, ``stop_words``), what the job of the same name returns. The
tests compare the Spark jobs with these statements on small tables.
"""

from contrail.functions.text import TOKEN_PATTERN_RE2

# The token rule as a SQL string literal body (quotes doubled).
_TOKEN = TOKEN_PATTERN_RE2.replace("'", "''")

_LABELLED = """
labelled AS (
  SELECT review_id, review_text,
         CASE WHEN rating < 7 THEN 'negative' ELSE 'positive' END AS sentiment
  FROM reviews WHERE rating IS NOT NULL
)"""

_TOKENS = f"""
toks AS (
  SELECT review_id, sentiment,
         unnest(regexp_extract_all(lower(review_text), '{_TOKEN}')) AS term
  FROM labelled WHERE review_text IS NOT NULL
)"""

_WORD_COUNTS = """
word_counts AS (
  SELECT sentiment, term, count(*) AS n FROM toks
  WHERE term NOT IN (SELECT word FROM stop_words) AND NOT regexp_matches(term, '\\p{Nd}')
  GROUP BY sentiment, term
)"""

_VOCABS = """
pos_vocab AS (
  SELECT term, n FROM (
    SELECT term, n, rank() OVER (ORDER BY n DESC) AS r FROM word_counts WHERE sentiment = 'positive'
  ) WHERE r <= 800
),
neg_vocab AS (
  SELECT term, n, r AS rank FROM (
    SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS r
    FROM word_counts WHERE sentiment = 'negative'
  ) WHERE r <= 4000
),
vocab AS (SELECT term FROM pos_vocab UNION SELECT term FROM neg_vocab)"""


def _ngram_rows(n: int, source: str = "labelled") -> str:
    return f"""
tok_arr AS (
  SELECT review_id, sentiment,
         regexp_extract_all(lower(review_text), '{_TOKEN}') AS t
  FROM {source} WHERE review_text IS NOT NULL
),
grams AS (
  SELECT sentiment, array_to_string(t[i:i + {n - 1}], ' ') AS term
  FROM tok_arr, range(1, len(t) - {n - 2}) AS r(i)
  WHERE len(t) >= {n}
)"""


def _tf_idf(counts: str, group: str = "sentiment") -> str:
    return f"""
totals AS (SELECT {group}, sum(n) AS total FROM {counts} GROUP BY {group}),
ngroups AS (SELECT count(*) AS g FROM totals),
dfs AS (SELECT term, count(*) AS df FROM {counts} GROUP BY term),
scored AS (
  SELECT c.{group}, c.term, c.n, c.n / t.total AS tf, ln(ngroups.g / d.df) AS idf,
         (c.n / t.total) * ln(ngroups.g / d.df) AS tf_idf
  FROM {counts} c JOIN totals t USING ({group}) JOIN dfs d USING (term), ngroups
)"""


def _distinctive_ngrams(n: int, drop_digits: bool) -> str:
    digit = "AND NOT regexp_matches(term, '\\p{Nd}')" if drop_digits else ""
    return f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS}, {_ngram_rows(n)},
phrase_counts AS (
  SELECT sentiment, term, count(*) AS n FROM grams
  WHERE EXISTS (SELECT 1 FROM vocab v WHERE contains(grams.term, v.term)) {digit}
  GROUP BY sentiment, term
), {_tf_idf('phrase_counts')}
SELECT sentiment, term, n, tf, idf, tf_idf FROM (
  SELECT *, rank() OVER (PARTITION BY sentiment ORDER BY tf_idf DESC) AS r FROM scored
) WHERE r <= 15"""


REVIEW_TOKENS_SQL = f"""
SELECT review_id, CAST(pos AS INTEGER) AS position, token FROM (
  SELECT review_id, unnest(t) AS token, unnest(range(1, len(t) + 1)) AS pos FROM (
    SELECT review_id, regexp_extract_all(lower(review_text), '{_TOKEN}') AS t
    FROM reviews WHERE review_text IS NOT NULL))
"""

REVIEW_NGRAMS_SQL = f"""
WITH tok_arr AS (
  SELECT review_id, regexp_extract_all(lower(review_text), '{_TOKEN}') AS t
  FROM reviews WHERE review_text IS NOT NULL
)
SELECT review_id, CAST(n AS INTEGER) AS n, CAST(i AS INTEGER) AS position,
       array_to_string(t[i:i + n - 1], ' ') AS ngram
FROM tok_arr, (VALUES (2), (3), (4)) AS ns(n), range(1, len(t) - n + 2) AS r(i)
WHERE len(t) >= n
"""

CLASS_BALANCE_SQL = """
SELECT sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN rating < 7 THEN 'negative' WHEN rating >= 7 THEN 'positive' END AS sentiment
  FROM reviews) GROUP BY sentiment
"""

TERM_FREQUENCY_BY_CLASS_SQL = f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}
SELECT sentiment, term, n,
       CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) AS INTEGER) AS rank
FROM word_counts
"""

DISTINCTIVE_WORDS_SQL = f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_tf_idf('word_counts')}
SELECT sentiment, term, n, tf, idf, tf_idf FROM (
  SELECT *, rank() OVER (PARTITION BY sentiment ORDER BY tf_idf DESC) AS r FROM scored
) WHERE r <= 20
"""

DISTINCTIVE_BIGRAMS_SQL = _distinctive_ngrams(2, True)
DISTINCTIVE_TRIGRAMS_SQL = _distinctive_ngrams(3, True)
DISTINCTIVE_FOURGRAMS_SQL = _distinctive_ngrams(4, False)

POSITIVE_VOCABULARY_SQL = f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS}
SELECT term, n FROM pos_vocab
"""

NEGATIVE_VOCABULARY_SQL = f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS}
SELECT term, n, CAST(rank AS INTEGER) AS rank FROM neg_vocab
"""

VOCABULARY_UNION_SQL = f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS}
SELECT term, term IN (SELECT term FROM pos_vocab) AS in_positive,
       term IN (SELECT term FROM neg_vocab) AS in_negative
FROM vocab
"""


def _class_phrase_counts(cls: str, vocab: str) -> str:
    return f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS},
cls AS (SELECT * FROM labelled WHERE sentiment = '{cls}'), {_ngram_rows(2, 'cls')},
phrase_counts AS (
  SELECT term, count(*) AS n FROM grams
  WHERE EXISTS (SELECT 1 FROM {vocab} v WHERE contains(grams.term, v.term))
  GROUP BY term
)"""


POSITIVE_PHRASE_COUNTS_SQL = _class_phrase_counts("positive", "pos_vocab") + """
SELECT term, n FROM phrase_counts WHERE n > 50
"""

NEGATIVE_PHRASE_COUNTS_SQL = _class_phrase_counts("negative", "neg_vocab") + """
SELECT term, n FROM phrase_counts WHERE n >= 70
"""

PHRASE_FREQUENCY_HISTOGRAM_SQL = _class_phrase_counts("positive", "pos_vocab") + """,
vals AS (SELECT CAST(n AS DOUBLE) AS x FROM phrase_counts WHERE n < 200),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 29 AS w FROM vals)
SELECT CAST(CASE WHEN w > 0 THEN ceil((x - lo) / w - 0.5) ELSE 0 END AS INTEGER) AS bin,
       lo + CAST(CASE WHEN w > 0 THEN ceil((x - lo) / w - 0.5) ELSE 0 END AS INTEGER) * w AS center,
       count(*) AS count
FROM vals, b GROUP BY ALL
"""

KEYWORD_CLASS_COUNTS_SQL = """
SELECT kw AS keyword,
       CASE WHEN rating < 7 THEN 'negative' WHEN rating >= 7 THEN 'positive' END AS sentiment,
       count(*) AS n
FROM reviews, (VALUES ('business class'), ('website')) AS k(kw)
WHERE contains(lower(review_text), kw)
GROUP BY ALL
"""


def _keyword_drilldown(keyword: str, k: int) -> str:
    return f"""WITH {_LABELLED}, {_TOKENS}, {_WORD_COUNTS}, {_VOCABS},
sub AS (SELECT * FROM labelled WHERE contains(lower(review_text), '{keyword}')),
{_ngram_rows(2, 'sub')},
phrase_counts AS (
  SELECT sentiment, term, count(*) AS n FROM grams
  WHERE EXISTS (SELECT 1 FROM vocab v WHERE contains(grams.term, v.term))
    AND NOT regexp_matches(term, '\\p{{Nd}}')
  GROUP BY sentiment, term
), {_tf_idf('phrase_counts')}
SELECT sentiment, term, n, tf, idf, tf_idf, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY tf_idf DESC, n DESC, term) AS r
  FROM scored WHERE tf_idf <> 0
) WHERE r <= {k}
"""


KEYWORD_DRILLDOWN_BUSINESS_CLASS_SQL = _keyword_drilldown("business class", 25)
KEYWORD_DRILLDOWN_WEBSITE_SQL = _keyword_drilldown("website", 30)

DISTINCTIVE_WORDS_BY_STATUS_SQL = f"""WITH
toks AS (
  SELECT status, unnest(regexp_extract_all(lower(review_text), '{_TOKEN}')) AS term
  FROM reviews WHERE status IS NOT NULL AND review_text IS NOT NULL
),
word_counts AS (
  SELECT status, term, count(*) AS n FROM toks
  WHERE term NOT IN (SELECT word FROM stop_words) AND NOT regexp_matches(term, '\\p{{Nd}}')
  GROUP BY status, term
), {_tf_idf('word_counts', 'status')}
SELECT status, term, n, tf, idf, tf_idf FROM (
  SELECT *, rank() OVER (PARTITION BY status ORDER BY tf_idf DESC) AS r FROM scored
) WHERE r <= 20
"""
