"""Reference SQL (DuckDB dialect) for the conversion jobs that need no fitted model.

The split and folds order rows by ``md5('<seed>:<id>')`` within each outcome
class, which both engines compute identically.
"""

_DISTINCT = "d AS (SELECT DISTINCT * FROM bookings)"

_SPLIT = f"""{_DISTINCT},
s AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY booking_complete
                                         ORDER BY md5('122:' || booking_id), booking_id)
                      <= floor(0.75 * count(*) OVER (PARTITION BY booking_complete))
                 THEN 'train' ELSE 'test' END AS split
  FROM d),
train AS (SELECT * EXCLUDE (split) FROM s WHERE split = 'train')"""

STRATIFIED_SPLIT_SQL = f"""WITH {_SPLIT}
SELECT booking_id, booking_complete, split FROM s
"""

STRATIFIED_FOLDS_SQL = f"""WITH {_SPLIT}
SELECT booking_id, booking_complete,
       CAST((row_number() OVER (PARTITION BY booking_complete
                                ORDER BY md5('125:' || booking_id), booking_id) - 1) % 10
            AS INTEGER) AS fold
FROM train
"""

DUMMY_LEVELS_SQL = f"""WITH {_SPLIT},
long AS (
  SELECT 'sales_channel' AS "column", sales_channel AS level FROM train
  UNION ALL SELECT 'trip_type', trip_type FROM train
  UNION ALL SELECT 'flight_day', flight_day FROM train),
c AS (SELECT "column", level, count(*) AS n_train FROM long WHERE level IS NOT NULL GROUP BY ALL)
SELECT "column", level, level = min(level) OVER (PARTITION BY "column") AS is_base,
       CASE WHEN level <> min(level) OVER (PARTITION BY "column") THEN "column" || '_' || level END
         AS feature,
       n_train
FROM c
"""


def _ind(col: str, level: str) -> str:
    return (f"CAST(CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '{level}' THEN 1 ELSE 0 END "
            f"AS INTEGER) AS {col}_{level}")


def _log(col: str) -> str:
    return (f"CASE WHEN {col} + 0.5 > 0 THEN ln({col} + 0.5) WHEN {col} + 0.5 = 0 "
            f"THEN '-inf'::DOUBLE WHEN {col} IS NOT NULL THEN 'nan'::DOUBLE END AS {col}")


_DAYS = ("Mon", "Sat", "Sun", "Thu", "Tue", "Wed")


def _features(log: bool, trimmed: bool) -> str:
    lead = _log("purchase_lead") if log else "CAST(purchase_lead AS DOUBLE) AS purchase_lead"
    stay = _log("length_of_stay") if log else "CAST(length_of_stay AS DOUBLE) AS length_of_stay"
    cols = ["booking_id", "booking_complete"]
    if not trimmed:
        cols.append("num_passengers")
    cols += [lead, stay]
    if not trimmed:
        cols.append("flight_hour")
    cols += ["wants_extra_baggage", "wants_preferred_seat", "wants_in_flight_meals",
             "flight_duration", _ind("sales_channel", "Mobile")]
    if not trimmed:
        cols.append(_ind("trip_type", "OneWay"))
    cols.append(_ind("trip_type", "RoundTrip"))
    if not trimmed:
        cols += [_ind("flight_day", d) for d in _DAYS]
    return f"WITH {_SPLIT}\nSELECT " + ",\n       ".join(cols) + "\nFROM train\n"


BOOKING_FEATURES_BASIC_SQL = _features(False, False)
BOOKING_FEATURES_LOG_SQL = _features(True, False)
BOOKING_FEATURES_TRIMMED_SQL = _features(True, True)

_SCORES = f"""{_DISTINCT},
z AS (
  SELECT *, 1 / (1 + exp(-(-1.5 + CASE WHEN trip_type = 'RoundTrip' THEN 0.9 ELSE 0 END
                           - CASE WHEN sales_channel = 'Mobile' THEN 0.6 ELSE 0 END
                           - 0.28 * ln(length_of_stay + 0.5) + 0.4 * wants_extra_baggage))) AS p
  FROM d WHERE length_of_stay >= 0),
g AS (SELECT sales_channel AS "group", * FROM z WHERE p IS NOT NULL
      UNION ALL SELECT 'all' AS "group", * FROM z WHERE p IS NOT NULL)"""

SENSITIVITY_SPECIFICITY_SQL = f"""WITH {_SCORES},
c AS (
  SELECT "group",
         count(*) FILTER (WHERE booking_complete = 0 AND p < 0.5) AS tn,
         count(*) FILTER (WHERE booking_complete = 0 AND p >= 0.5) AS fp,
         count(*) FILTER (WHERE booking_complete = 1 AND p < 0.5) AS fn,
         count(*) FILTER (WHERE booking_complete = 1 AND p >= 0.5) AS tp
  FROM g GROUP BY "group")
SELECT "group", tn, fp, fn, tp,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS sensitivity,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS specificity
FROM c
"""

ROC_AUC_SQL = f"""WITH {_SCORES},
pos AS (SELECT "group", p FROM g WHERE booking_complete = 1),
neg AS (SELECT "group", p FROM g WHERE booking_complete = 0),
n AS (SELECT "group", count(*) FILTER (WHERE booking_complete = 1) AS n_pos,
             count(*) FILTER (WHERE booking_complete = 0) AS n_neg FROM g GROUP BY "group"),
ranked AS (
  SELECT "group", booking_complete, rank() OVER (PARTITION BY "group" ORDER BY p) AS r,
         count(*) OVER (PARTITION BY "group", p) AS ties
  FROM g),
u AS (
  SELECT "group", sum(r + (ties - 1) / 2.0) FILTER (WHERE booking_complete = 1) AS rank_sum
  FROM ranked GROUP BY "group")
SELECT "group", n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM n JOIN u USING ("group")
"""

REGULAR_GRIDS_SQL = """
WITH en AS (
  SELECT 'elastic_net' AS grid,
         CAST(row_number() OVER (ORDER BY pi, mi) AS INTEGER) AS candidate, pen, mix
  FROM (VALUES (1, 1e-10), (2, 1e-5), (3, 1.0)) AS p(pi, pen),
       (VALUES (1, 0.0), (2, 0.5), (3, 1.0)) AS m(mi, mix)),
rg AS (SELECT 'ridge' AS grid, CAST(i + 1 AS INTEGER) AS candidate, -1 + 3 * i / 7.0 AS pen,
              0.0 AS mix FROM range(0, 8) AS r(i)),
ncol AS (SELECT count(*) - 1 AS n FROM (DESCRIBE bookings)),
mt AS (SELECT mi, CAST(round_even(1 + (n - 1) * mi / 2.0, 0) AS DOUBLE) AS mtry
       FROM ncol, range(0, 3) AS k(mi)),
fr AS (
  SELECT 'forest' AS grid, CAST(row_number() OVER (ORDER BY ni, mi) AS INTEGER) AS candidate,
         CAST(min_n AS DOUBLE) AS min_n, mtry
  FROM (VALUES (1, 2), (2, 21), (3, 40)) AS q(ni, min_n), mt)
SELECT grid, candidate, 'penalty' AS parameter, pen AS value FROM en
UNION ALL SELECT grid, candidate, 'mixture', mix FROM en
UNION ALL SELECT grid, candidate, 'penalty', pen FROM rg
UNION ALL SELECT grid, candidate, 'mixture', mix FROM rg
UNION ALL SELECT grid, candidate, 'min_n', min_n FROM fr
UNION ALL SELECT grid, candidate, 'mtry', mtry FROM fr
"""
