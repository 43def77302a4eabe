"""Readers for the raw marketplace tables.

Each table is read from ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>.csv`` (a file or a
folder of parts). Columns are selected by header name and cast to fixed types, so extra columns
and a different column order in the files do not matter, and a missing column fails loudly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRING = "string"
INT = "int"
TS = "timestamp_ntz"
MONEY = "decimal(12,2)"

# Columns the jobs read from each raw table, with their types.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [
        ("order_id", STRING),
        ("customer_id", STRING),
        ("order_status", STRING),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ],
    "order_items": [
        ("order_id", STRING),
        ("order_item_id", INT),
        ("product_id", STRING),
        ("seller_id", STRING),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ],
    "order_reviews": [
        ("order_id", STRING),
        ("review_score", INT),
    ],
    "order_payments": [
        ("order_id", STRING),
        ("payment_sequential", INT),
        ("payment_type", STRING),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ],
    "products": [
        ("product_id", STRING),
        ("product_category_name", STRING),
    ],
    "product_category_translation": [
        ("product_category_name", STRING),
        ("product_category_name_english", STRING),
    ],
    "sellers": [
        ("seller_id", STRING),
        ("seller_zip_code_prefix", STRING),
        ("seller_city", STRING),
        ("seller_state", STRING),
    ],
    "customers": [
        ("customer_id", STRING),
        ("customer_state", STRING),
        ("customer_unique_id", STRING),
    ],
}

RAW_TABLES = tuple(RAW_COLUMNS)

# All columns of a review, for jobs that need more than its score.
WHOLE_REVIEWS = [
    ("review_id", STRING),
    ("order_id", STRING),
    ("review_score", INT),
    ("review_comment_title", STRING),
    ("review_comment_message", STRING),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
]


class MissingColumnError(ValueError):
    """A raw file lacks a column the jobs need."""


def _reader(spark: SparkSession, fmt: str, table: str):
    if fmt == "parquet":
        return spark.read.format("parquet")
    if fmt == "csv":
        # Every field is read as text and cast afterwards; an empty field is NULL.
        return (
            spark.read.format("csv")
            .option("header", True)
            .option("inferSchema", False)
            .option("encoding", "UTF-8")
            .option("multiLine", table == "order_reviews")  # free text; files of the others can be split
            .option("escape", '"')
        )
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def _strip_bom(name: str) -> str:
    return name[1:] if name.startswith("\ufeff") else name


def typed(df: DataFrame, columns: Sequence[tuple[str, str]], table: str = "table") -> DataFrame:
    """Select ``columns`` by name from ``df`` and cast them; fail when one is missing."""
    by_name = {_strip_bom(c): c for c in df.columns}
    missing = [name for name, _ in columns if name not in by_name]
    if missing:
        raise MissingColumnError(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_name[name]}`").cast(kind).alias(name) for name, kind in columns])


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    columns: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Read one raw table file or folder with the fixed columns of ``table``."""
    cols = columns if columns is not None else RAW_COLUMNS[table]
    return typed(_reader(spark, fmt, table).load(path), cols, table)


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def load_tables(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    tables: Sequence[str] = RAW_TABLES,
) -> dict[str, DataFrame]:
    """Read the raw tables of ``data_dir`` with fixed names and types; rows are kept as read."""
    return {t: read_table(spark, table_path(data_dir, t, fmt), t, fmt) for t in tables}


def read_category_translation(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the category lookup: native name to English name, values unchanged.

    A UTF-8 byte-order mark at the start of a delimited file is dropped from the first header
    name; a missing final newline loses no row.
    """
    return read_table(spark, path, "product_category_translation", fmt)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, the rows as read."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
