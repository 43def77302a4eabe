"""Small hand-made raw tables for tests. Every id, date and amount here is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tierlens.sources.tables import RAW_COLUMNS


def schema(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[table])


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name, rows):
    """A typed raw table from tuples in the column order of ``RAW_COLUMNS``; missing last columns are NULL."""
    width = len(RAW_COLUMNS[name])
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema(name))


def tables(spark, orders, items, reviews, products, translation, customers, sellers=(), payments=()):
    """Typed raw tables from tuples, as ``table`` makes them."""
    rows = {
        "shop_orders": orders,
        "order_items": items,
        "order_reviews": reviews,
        "products": products,
        "product_category_translation": translation,
        "customers": customers,
        "sellers": sellers,
        "order_payments": payments,
    }
    return {name: table(spark, name, r) for name, r in rows.items()}


def order(oid, customer, status, purchased, delivered, estimated):
    return (oid, customer, status, ts(purchased), ts(purchased), None, ts(delivered), ts(estimated))


def item(oid, n, seller, product, price, freight):
    return (oid, n, product, seller, ts("2018-01-01 00:00:00"), money(price), money(freight))
