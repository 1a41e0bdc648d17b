"""Comparing a Spark result with DuckDB SQL that states it, over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("reviews", "stop_words", "bookings", "review_pages")


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    return duck_connection(data_dir).execute(sql).fetchdf()


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connection(data_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(records, digits: int = 9) -> list[tuple]:
    if isinstance(records, pd.DataFrame):
        records = records.itertuples(index=False, name=None)
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    got_cols, got = spark_df.columns, [tuple(r) for r in spark_df.collect()]
    want_cols, want = duck_rows(sql, data_dir)
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
