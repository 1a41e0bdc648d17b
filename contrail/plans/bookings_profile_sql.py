"""Reference SQL (DuckDB dialect) for the booking profile jobs, over a ``bookings`` view."""

_DISCRETE = ("sales_channel", "trip_type", "flight_day", "route", "booking_origin",
             "wants_extra_baggage", "wants_preferred_seat", "wants_in_flight_meals",
             "booking_complete")

_ALL = ("booking_id", "num_passengers", "sales_channel", "trip_type", "purchase_lead",
        "length_of_stay", "flight_hour", "flight_day", "route", "booking_origin",
        "wants_extra_baggage", "wants_preferred_seat", "wants_in_flight_meals",
        "flight_duration", "booking_complete")

_FLOATING = ("flight_duration",)

BOOKING_VALUE_COUNTS_SQL = "WITH long AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM bookings" for c in _DISCRETE
) + """
)
SELECT "column", value, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count(*), value NULLS FIRST)
            AS INTEGER) AS rank
FROM long GROUP BY "column", value
"""

_MISSING_TERMS = [
    (c, f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if c in _FLOATING
     else f"count(*) FILTER (WHERE {c} IS NULL)") for c in _ALL]

BOOKING_MISSING_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {e} AS n_missing FROM bookings" for c, e in _MISSING_TERMS
) + "\nUNION ALL SELECT '(all)', " + " + ".join(e for _, e in _MISSING_TERMS) + " FROM bookings"

LEAD_TIME_HISTOGRAM_SQL = """
WITH v AS (SELECT booking_complete, CAST(purchase_lead AS DOUBLE) AS x FROM bookings
           WHERE purchase_lead IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 29 AS w FROM v),
binned AS (
  SELECT booking_complete,
         CAST(CASE WHEN w > 0 THEN ceil((x - lo) / w - 0.5) ELSE 0 END AS INTEGER) AS bin, lo, w
  FROM v, b)
SELECT booking_complete, bin, lo + bin * w AS center, count(*) AS count
FROM binned GROUP BY booking_complete, bin, lo, w
"""


def _density(value_expr: str, finite: str) -> str:
    return f"""
WITH v AS (SELECT booking_complete AS g, {value_expr} AS x FROM bookings WHERE {finite}),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 511 AS step FROM v),
s AS (
  SELECT g, count(*) AS m, stddev_samp(x) AS sd,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM v GROUP BY g),
h AS (
  SELECT g, m, CASE WHEN 0.9 * least(sd, iqr / 1.34) * pow(m, -0.2) > 0
                    THEN 0.9 * least(sd, iqr / 1.34) * pow(m, -0.2)
                    WHEN sd > 0 THEN sd
                    ELSE 1.0 END AS h
  FROM s),
grid AS (SELECT h.g, h.m, h.h, CAST(p.point AS INTEGER) AS point, r.lo + p.point * r.step AS gx
         FROM h, r, range(0, 512) AS p(point))
SELECT grid.g AS booking_complete, point, gx AS x,
       coalesce(sum(exp(-((gx - v.x) / grid.h) * ((gx - v.x) / grid.h) / 2)), 0)
         / (grid.m * grid.h * sqrt(2 * pi())) AS density
FROM grid LEFT JOIN v ON v.g = grid.g
GROUP BY grid.g, point, gx, grid.m, grid.h
"""


LEAD_TIME_DENSITY_SQL = _density("ln(purchase_lead + 1)", "purchase_lead + 1 > 0")
FLIGHT_DURATION_DENSITY_SQL = _density("ln(flight_duration)",
                                       "flight_duration > 0 AND NOT isnan(flight_duration) "
                                       "AND NOT isinf(flight_duration)")


def _log(c: str) -> str:
    return (f"CASE WHEN {c} + 0.5 > 0 THEN ln({c} + 0.5) WHEN {c} + 0.5 = 0 THEN '-inf'::DOUBLE "
            f"WHEN {c} IS NOT NULL THEN 'nan'::DOUBLE END")


NONFINITE_ROWS_SQL = f"""
SELECT booking_id, length_of_stay, purchase_lead,
       {_log('length_of_stay')} AS log_length_of_stay,
       {_log('purchase_lead')} AS log_purchase_lead
FROM (SELECT DISTINCT * FROM bookings)
WHERE isnan({_log('length_of_stay')}) OR isinf({_log('length_of_stay')})
   OR isnan({_log('purchase_lead')}) OR isinf({_log('purchase_lead')})
"""

ROUTE_CONVERSION_RATES_SQL = """
WITH clean AS (SELECT DISTINCT * FROM bookings WHERE booking_complete IN (0, 1)),
     market AS (SELECT route, booking_origin, count(*) AS n_bookings,
                       count(*) FILTER (WHERE booking_complete = 1) AS n_complete
                FROM clean GROUP BY route, booking_origin)
SELECT route, booking_origin, n_bookings, n_complete, n_complete / n_bookings AS completion_rate,
       CAST(rank() OVER (ORDER BY n_complete / n_bookings DESC) AS INTEGER) AS rank
FROM market
"""
