"""What drives completion within a market: the same route, booked from the same country.

Routes and countries have too many values for indicator columns, yet they sway
both the choices of customers and the outcome. Here bookings are only compared
with others of their own market, by the Mantel-Haenszel method: every market
gives one small table of driver against outcome, and the tables are pooled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.bookings_profile import OUTCOME
from contrail.plans.loading import load_bookings

MARKET = ("route", "booking_origin")
#: Each driver and the SQL expression that gives its 1 or 0.
DRIVERS = {
    "wants_extra_baggage": "wants_extra_baggage",
    "wants_preferred_seat": "wants_preferred_seat",
    "wants_in_flight_meals": "wants_in_flight_meals",
    "sales_channel_Mobile": "int(sales_channel = 'Mobile')",
    "trip_type_RoundTrip": "int(trip_type = 'RoundTrip')",
}


def _cells(name: str, driver: Column) -> Column:
    """Bookings of a market by driver (1: a, b; 0: c, d) and outcome (1: a, c; 0: b, d)."""
    def n(value: int, outcome: int) -> Column:
        return F.count_if((driver == value) & (F.col(OUTCOME) == outcome)).cast("double")
    return F.struct(F.lit(name).alias("driver"), n(1, 1).alias("a"), n(1, 0).alias("b"), n(0, 1).alias("c"), n(0, 0).alias("d"))


def market_effects(bookings: DataFrame, drivers: Mapping[str, str]) -> DataFrame:
    """The odds ratio of completion for each driver, over all bookings and within markets.

    A driver is 1 or 0; bookings where it is neither don't count for it. One
    aggregate counts the cells of every driver, so bookings are shuffled once
    and as partial counts. Markets in which a driver or the outcome never varies
    say nothing about it and are left out of the adjusted figures. ``z`` has the
    sign of the effect. Figures whose denominator is 0 are null, and a table
    without bookings gives no rows.
    """
    markets = bookings.groupBy(*MARKET).agg(F.array(*[_cells(name, F.expr(value)) for name, value in drivers.items()]).alias("cells"))
    a, b, c, d = (F.col(x) for x in "abcd")
    n = a + b + c + d
    telling = (a + b > 0) & (c + d > 0) & (a + c > 0) & (b + d > 0)

    def within(value: Column) -> Column:
        return F.sum(F.when(telling, value))

    expected = (a + b) * (a + c) / n
    variance = (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))
    return markets.select(F.inline("cells")).groupBy("driver").agg(
        F.sum(n).cast("long").alias("n_bookings"), F.count_if(telling).alias("n_markets"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        F.try_divide(within(a * d / n), within(b * c / n)).alias("adjusted_odds_ratio"),
        F.try_divide(within(a - expected), F.sqrt(within(variance))).alias("z"))


def market_adjusted_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives booking completion among bookings of the same route and origin."""
    return market_effects(load_bookings(spark, data_dir), DRIVERS)
