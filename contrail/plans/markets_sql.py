"""DuckDB SQL stating what the jobs on markets return, over tables registered as views."""

_DRIVERS = {
    "wants_extra_baggage": "wants_extra_baggage",
    "wants_preferred_seat": "wants_preferred_seat",
    "wants_in_flight_meals": "wants_in_flight_meals",
    "sales_channel_Mobile": "CAST(sales_channel = 'Mobile' AS INTEGER)",
    "trip_type_RoundTrip": "CAST(trip_type = 'RoundTrip' AS INTEGER)",
}
_LONG = " UNION ALL ".join(
    f"SELECT '{name}' AS driver, {value} AS x, booking_complete AS y, route, booking_origin FROM clean"
    for name, value in _DRIVERS.items())

MARKET_ADJUSTED_DRIVERS_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM bookings WHERE booking_id IS NOT NULL AND booking_complete IN (0, 1)),
     long AS ({_LONG}),
     market AS (SELECT driver, CAST(count(*) FILTER (WHERE x = 1 AND y = 1) AS DOUBLE) AS a,
                       CAST(count(*) FILTER (WHERE x = 1 AND y = 0) AS DOUBLE) AS b,
                       CAST(count(*) FILTER (WHERE x = 0 AND y = 1) AS DOUBLE) AS c,
                       CAST(count(*) FILTER (WHERE x = 0 AND y = 0) AS DOUBLE) AS d
                FROM long GROUP BY driver, route, booking_origin),
     crude AS (SELECT driver, CAST(sum(a + b + c + d) AS BIGINT) AS n_bookings,
                      sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio
               FROM market GROUP BY driver),
     telling AS (SELECT *, a + b + c + d AS n FROM market
                 WHERE a + b > 0 AND c + d > 0 AND a + c > 0 AND b + d > 0),
     pooled AS (SELECT driver, count(*) AS n_markets,
                       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio,
                       sum(a - (a + b) * (a + c) / n)
                       / sqrt(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)))) AS z
                FROM telling GROUP BY driver)
SELECT driver, n_bookings, coalesce(n_markets, 0) AS n_markets, crude_odds_ratio, adjusted_odds_ratio, z
FROM crude LEFT JOIN pooled USING (driver)
"""
