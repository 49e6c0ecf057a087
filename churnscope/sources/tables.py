"""Reading the marketplace tables with declared schemas.

Every table is read with an explicit schema (no inference), so a typo in a
column name or a drifting physical type fails loudly at the scan, and Catalyst
can prune columns and push filters into the parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Declared column types of the nine marketplace tables, in storage order.
SCHEMAS: dict[str, str] = {
    "shoppers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "purchases": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "purchase_lines": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)"
    ),
    "purchase_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "purchase_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz"
    ),
    "products": (
        "product_id string, product_category_name string, product_description_lenght int, "
        "product_photos_qty int, product_weight_g int, product_length_cm int, "
        "product_height_cm int, product_width_cm int"
    ),
    "merchants": (
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    ),
    "zip_geo": (
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_names": "product_category_name string, product_category_name_english string",
}

# Key column of each table: rows whose key is null are not usable downstream.
KEYS: dict[str, list[str]] = {
    "shoppers": ["customer_id"],
    "purchases": ["order_id"],
    "purchase_lines": ["order_id", "order_item_id"],
    "purchase_payments": ["order_id"],
    "purchase_reviews": ["review_id", "order_id"],
    "products": ["product_id"],
    "merchants": ["seller_id"],
    "zip_geo": ["geolocation_zip_code_prefix"],
    "category_names": ["product_category_name"],
}

TABLE_NAMES = list(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class MarketTables:
    """Lazy handles on the marketplace tables of one folder.

    Nothing is read until a plan built on a handle runs; each handle is a
    plain DataFrame, so joins and filters built on it stay declarative.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None, delivered: DataFrame | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})
        #: Delivered purchases already joined to their persons, where a job keeps them at hand.
        self.delivered = delivered

    def table(self, name: str) -> DataFrame:
        """The table `name`, or the DataFrame given in its place (for example an accumulated purchase store)."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    def replacing(self, **frames: DataFrame) -> "MarketTables":
        """The same tables with some of them replaced by other DataFrames of the same schema."""
        return MarketTables(self.spark, self.data_dir, {**self.overrides, **frames})

    @cached_property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("purchase_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("purchase_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("purchase_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @cached_property
    def zip_geo(self) -> DataFrame:
        return self.table("zip_geo")

    @cached_property
    def category_names(self) -> DataFrame:
        return self.table("category_names")


def load_tables(spark: SparkSession, data_dir: str) -> MarketTables:
    """Handles on all marketplace tables under `data_dir`."""
    return MarketTables(spark, data_dir)
