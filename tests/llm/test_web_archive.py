"""Archives read back exactly, and histories in order. All pages are made up."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

ROWS = [
    (5, "http://b.example/x", "<p>one</p>", 3), (2, "http://a.example/", "<p>one</p>", 2),
    (3, "https://a.example/", "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:uuid:1#9>\r\n\r\nline\r\n\r\n", 1),
    (4, "http://www.a.example/\nWARC-Type: x", "é \x00 end\r\n\r\n\r\n", 1), (6, None, None, None), (7, "http://a.example/", "", 9),
    (None, "http://a.example/", "<p>one</p>", 4), (None, "x", "alone", 4), (8, "http://a.example/", "long " * 200_000, 5),
]


def pages(spark):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, u, h, t and day + dt.timedelta(days=t), "x") for i, u, h, t in ROWS],
                                 "page_id long, url string, html string, seen timestamp, head string")


def test_archive_round_trip(spark, scratch_dir):
    from contrail.llm.web_archive import read_archive, write_archive

    back = read_archive(spark, write_archive(pages(spark).repartition(4), scratch_dir, time_col="seen")).collect()
    assert len(back) == len(ROWS)
    found = {(r.page_id, r.url): r for r in back}
    first = {}
    for i, _, h, _ in sorted((r for r in ROWS if r[0]), key=lambda r: r[0]):
        first.setdefault(h or "", i)
    for i, u, h, _ in ROWS:
        text = h or ""
        r = found[i, u and u.replace("\n", "%0A")]
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        again = first.get(text, i) != i
        assert (r.record_type, r.refers_to) == (("revisit", first[text]) if again else ("response", None))
        assert r.html == (None if again else text)
    assert read_archive(spark, write_archive(pages(spark).limit(0), scratch_dir)).count() == 0


def test_history_is_the_sorted_table(spark):
    from contrail.llm.web_archive import CAPTURE, capture_history

    rng = random.Random(3)
    rows = [(rng.choice(["", "a)/", "b)/", "b)/x"]), rng.choice([None, dt.datetime(2024, 1, rng.randint(1, 9))]), i or None,
             "u", 1, "d", "response", None) for i in range(700)]
    table = spark.createDataFrame(rows + rows[:50], "url_key string, captured_at timestamp, page_id long, url string, "
                                  "payload_bytes long, payload_digest string, record_type string, refers_to long")
    found = [tuple(r) for r in capture_history(table.repartition(7), 100).orderBy("place").select(*CAPTURE).collect()]
    assert found == sorted(rows + rows[:50], key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or 0))
    assert capture_history(table.limit(0)).count() == 0


def test_url_keys(spark):
    from contrail.llm.web_archive import url_key

    urls = spark.createDataFrame([("HTTPS://www.A.example/b.c?d=e",), ("a.example",), (None,)], "url string")
    assert [r.k for r in urls.select(url_key(F.col("url")).alias("k")).collect()] == ["example,a,www)/b.c?d=e", "example,a)", ""]
