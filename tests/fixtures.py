"""Tiny hand-built marketplace tables for edge cases.

Every id, name and text here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from churnscope.sources.tables import SCHEMAS, TABLE_NAMES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> decimal.Decimal:
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every marketplace table (empty unless rows are given) as `<folder>/<name>.parquet`."""
    for name in TABLE_NAMES:
        schema = T._parse_datatype_string(SCHEMAS[name])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def purchase(order_id, customer_id, status="delivered", bought="2018-01-01 10:00:00", approved="default",
             carrier="default", delivered="default", estimated="2018-01-20 00:00:00") -> dict:
    b = ts(bought)
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": b,
        "order_approved_at": b + dt.timedelta(hours=1) if approved == "default" else (ts(approved) if approved else None),
        "order_delivered_carrier_date": b + dt.timedelta(days=1) if carrier == "default" else (ts(carrier) if carrier else None),
        "order_delivered_customer_date": b + dt.timedelta(days=5) if delivered == "default" else (ts(delivered) if delivered else None),
        "order_estimated_delivery_date": ts(estimated),
    }


def shopper(customer_id, person, state="AA") -> dict:
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_zip_code_prefix": 1000,
            "customer_city": "cidade", "customer_state": state}


def line(order_id, item=1, product="p1", seller="s1", price=10.0, freight=1.0) -> dict:
    return {"order_id": order_id, "order_item_id": item, "product_id": product, "seller_id": seller,
            "shipping_limit_date": ts("2018-01-02 00:00:00"), "price": money(price), "freight_value": money(freight)}


def review(review_id, order_id, score, message=None, title=None, created="2018-01-10 00:00:00") -> dict:
    return {"review_id": review_id, "order_id": order_id, "review_score": score, "review_comment_title": title,
            "review_comment_message": message, "review_creation_date": ts(created)}


def product(product_id, category="casa") -> dict:
    return {"product_id": product_id, "product_category_name": category}
