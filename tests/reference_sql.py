"""Comparison of a job's rows with those of reference SQL run in DuckDB."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "visit_extract", "restaurant_master", "visit_requests", "keyed_requests", "legacy_txns",
    "csv_txns", "media_assets", "subscribers", "postal_codes", "cities", "countries",
)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result and the DuckDB result hold the same rows (order ignored)."""
    got = spark_df.toPandas()
    want = duck(sql, folder)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
