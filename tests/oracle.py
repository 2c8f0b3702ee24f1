"""Compare a Spark DataFrame with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["product", "category", "review", "product_similar", "category_hierarchy", "category_product"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck_for_folder(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def duck_for_frames(frames: dict):
    """A DuckDB connection with pandas frames registered under their table names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def assert_same(df, con, sql: str) -> None:
    got, want = bag(df.collect()), bag(con.execute(sql).fetchall())
    assert got == want, f"extra {list((got - want).items())[:5]} missing {list((want - got).items())[:5]}"
