"""Order-insensitive comparison of a Spark result with a DuckDB result over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "order_lines", "customers", "products", "delivery_regions", "state_sheet", "product_budgets",
    "game_catalog", "game_csv_files",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view of each table in the folder."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] and a == b
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the DuckDB query hold the same rows and columns."""
    got_cols = spark_df.columns
    rel_ = con.sql(sql)
    want_cols = rel_.columns
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(rel_.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(close(a, b, rel) for a, b in zip(g, w)), f"row {g} != {w}"
