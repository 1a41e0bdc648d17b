"""DuckDB SQL stating what the jobs on terms and ratings return, over tables registered as views."""

from contrail.functions.text import TOKEN_PATTERN_RE2

_TOKEN = TOKEN_PATTERN_RE2.replace("'", "''")

TERM_RATING_EFFECT_SQL = f"""
WITH rated AS (SELECT row_number() OVER () AS id, rating,
                      regexp_extract_all(lower(coalesce(review_text, '')), '{_TOKEN}') AS t
               FROM reviews WHERE rating IS NOT NULL),
     overall AS (SELECT avg(rating) AS m, stddev_pop(rating) AS s FROM rated),
     word AS (SELECT id, rating, 1 AS n_words, t[i] AS term, t[i] AS first, t[i] AS last
              FROM rated, range(1, len(t) + 1) AS r(i)),
     phrase AS (SELECT id, rating, 2 AS n_words, t[i] || ' ' || t[i + 1] AS term, t[i] AS first, t[i + 1] AS last
                FROM rated, range(1, len(t)) AS r(i)),
     term AS (SELECT DISTINCT * FROM (SELECT * FROM word UNION ALL SELECT * FROM phrase)
              WHERE first NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
                AND last NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
                AND NOT regexp_matches(term, '\\p{{Nd}}')),
     counts AS (SELECT n_words, term, count(*) AS n_reviews, sum(rating) / count(*) AS mean_rating
                FROM term GROUP BY n_words, term),
     scored AS (SELECT *, (mean_rating - m) * sqrt(n_reviews) / s AS z FROM counts, overall WHERE s > 0),
     sided AS (SELECT *, CASE WHEN z < 0 THEN 'low' ELSE 'high' END AS side FROM scored WHERE z <> 0),
     ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY n_words, side ORDER BY abs(z) DESC) AS INTEGER) AS rank FROM sided)
SELECT n_words, side, term, n_reviews, mean_rating, z, rank FROM ranked WHERE rank <= 25
"""
