"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW = (
    "shop_orders",
    "order_items",
    "order_reviews",
    "order_payments",
    "products",
    "product_category_translation",
    "sellers",
    "customers",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9) if abs(v) < Decimal(10) ** 15 else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalise(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the results match as multisets, else a short description of the mismatch."""
    cols, expected = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    missing = [r for r in expected if r not in got][:limit]
    extra = [r for r in got if r not in expected][:limit]
    return f"rows differ: spark {len(got)} duckdb {len(expected)}; missing {missing}; extra {extra}"
