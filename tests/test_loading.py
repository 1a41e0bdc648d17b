"""Loaders: quarantine, exact text round trip, and reruns that change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from contrail.plans import loading as ld
from contrail.sources.tables import BOOKINGS_SCHEMA, REVIEWS_SCHEMA


def _reviews(spark):
    # Made-up review rows for the test, with awkward texts on purpose.
    rows = [
        (1, dt.date(2020, 1, 2), "t", "Fine", 8.0, "Trip Verified", "line one\nline two"),
        (2, dt.date(2020, 1, 3), "t", 'He said "no"', 6.999, "Not Verified", "  spaced  "),
        (3, None, "t", "", None, "", ""),
        (4, dt.date(2020, 1, 4), "t", "comma, inside", 7.0, "NA", "ends with a quote\""),
        (5, dt.date(2020, 1, 5), "t", "repeated id", 1.0, "x", "a"),
        (5, dt.date(2020, 1, 6), "t", "repeated id again", 2.0, "x", "b"),
        (None, dt.date(2020, 1, 7), "t", "no id", 9.0, "x", "c"),
        (6, dt.date(2020, 1, 8), "t", "back\\slash", 10.0, "x", "tab\tand\r\nwindows line"),
    ]
    return spark.createDataFrame(rows, REVIEWS_SCHEMA)


def test_review_export_round_trip(spark, scratch_dir):
    raw = _reviews(spark)
    out = ld.load_review_rows(raw, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    got = {r["review_id"]: r.asDict() for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 4, 6]
    assert got[1]["review_text"] == "line one\nline two"
    assert got[2]["header"] == 'He said "no"' and got[2]["review_text"] == "  spaced  "
    assert got[2]["sentiment"] == "negative"
    assert got[3]["header"] == "" and got[3]["review_text"] == "" and got[3]["rating"] is None
    assert got[3]["sentiment"] is None and got[3]["date"] is None
    assert got[4]["status"] is None and got[4]["sentiment"] == "positive"
    assert got[4]["review_text"] == 'ends with a quote"'
    assert got[6]["header"] == "back\\slash" and got[6]["review_text"] == "tab\tand\r\nwindows line"


def test_review_quarantine(spark):
    valid, bad = ld.split_reviews(_reviews(spark))
    assert sorted(r[0] for r in valid.select("review_id").collect()) == [1, 2, 3, 4, 6]
    bad_ids = sorted((r[0] is None, r[0] or 0) for r in bad.select("review_id").collect())
    assert bad_ids == [(False, 5), (False, 5), (True, 0)]


def _bookings(spark):
    # Made-up booking rows for the test: copies, a null id, invalid outcomes.
    base = (1, 2, "Internet", "RoundTrip", 10, 5, 7, "Mon", "AKLDEL", "(not set)", 1, 0, 1, 5.5, 1)
    rows = [
        base, base, base,
        (2, 1, "Mobile", "OneWay", -3, 0, 0, "Tue", "AKLDEL", None, 0, 0, 0, None, 0),
        (None, 1, "Mobile", "OneWay", 1, 1, 1, "Tue", "AKLDEL", "X", 0, 0, 0, 1.0, 1),
        (3, 1, "Mobile", "OneWay", 1, 1, 1, "Tue", "AKLDEL", "X", 0, 0, 0, 1.0, 2),
        (4, 1, "Mobile", "OneWay", 1, 1, 1, "Tue", "AKLDEL", "X", 0, 0, 0, 1.0, None),
    ]
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA).withColumn("extra", F.lit("kept"))


def test_booking_loader(spark, scratch_dir):
    table, quarantine = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "bq")
    first = ld.load_booking_rows(_bookings(spark), table, quarantine)
    assert first.columns == BOOKINGS_SCHEMA.names + ["extra"]
    got = sorted(first.collect(), key=lambda r: r["booking_id"])
    assert [r["booking_id"] for r in got] == [1, 2]
    assert got[1]["purchase_lead"] == -3 and got[1]["booking_origin"] is None
    assert got[0]["booking_origin"] == "(not set)" and got[0]["extra"] == "kept"
    bad = ld.split_bookings(_bookings(spark))[1]
    assert bad.count() == 3
    again = ld.load_booking_rows(_bookings(spark), table, quarantine)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
