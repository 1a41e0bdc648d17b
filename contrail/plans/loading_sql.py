"""DuckDB SQL stating what the loaders return, over tables registered as views."""

# Distinct valid booking rows: an id and a 0/1 outcome.
CLEAN_BOOKINGS_SQL = """
SELECT DISTINCT *
FROM bookings
WHERE booking_id IS NOT NULL AND booking_complete IN (0, 1)
"""

# Reviews with a unique, non-null id, labelled by rating; in the text form a
# string 'NA' reads back as a missing value.
LABELLED_REVIEWS_SQL = """
WITH once AS (
    SELECT review_id FROM reviews WHERE review_id IS NOT NULL
    GROUP BY review_id HAVING count(*) = 1
)
SELECT r.review_id, r.date,
       NULLIF(r.review_type, 'NA') AS review_type,
       NULLIF(r.header, 'NA') AS header,
       r.rating,
       NULLIF(r.status, 'NA') AS status,
       NULLIF(r.review_text, 'NA') AS review_text,
       CASE WHEN r.rating < 7 THEN 'negative' WHEN r.rating >= 7 THEN 'positive' END AS sentiment
FROM reviews r JOIN once USING (review_id)
"""
