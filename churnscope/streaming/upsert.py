"""Keep the person feature table current by merging purchase batches into it.

State lives in one folder: an append-only purchase store (one row per
order_id), versioned feature tables and a batch log. Merging a batch appends
its unseen purchases to the store, recomputes the features of every person the
batch touches from all of that person's stored purchases (so late rows simply
change the person's history), keeps every untouched person's row, writes the
result as a new version and then records the batch in the log. The log is the
commit point: a batch already logged is skipped, and a batch interrupted before
its log entry is merged again with the same result, so any order of batches
and any repetition ends in the table a single full computation would give.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnscope.plans import base
from churnscope.sources.storage import sized_shuffles
from churnscope.sources.tables import SCHEMAS, TABLE_NAMES, load_tables

LOG_SCHEMA = "batch_id string, version int, features_path string, committed_at timestamp"
ID = "customer_unique_id"


def _read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    except AnalysisException:
        return None


def batch_log(spark: SparkSession, state_dir: str) -> DataFrame:
    log = _read(spark, f"{state_dir}/batches", LOG_SCHEMA)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def current_features(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest committed feature table, or None before the first batch."""
    last = batch_log(spark, state_dir).orderBy(F.col("version").desc()).limit(1).collect()  # one row
    return spark.read.parquet(last[0]["features_path"]) if last else None


def merge_purchase_batch(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    batch_id: str,
    batch: DataFrame,
    ref_date: str = base.REFERENCE_DATE,
    window: int = base.DORMANCY_WINDOW,
) -> DataFrame:
    """Merge one batch of purchase rows into the feature table kept in `state_dir`; returns the current table."""
    log = batch_log(spark, state_dir)
    if not log.filter(F.col("batch_id") == batch_id).isEmpty():
        return current_features(spark, state_dir)
    store_path = f"{state_dir}/purchases"
    cols = [c.split(" ")[0] for c in SCHEMAS["purchases"].split(", ")]
    incoming = batch.select(*cols).dropDuplicates(["order_id"])
    stored = _read(spark, store_path, SCHEMAS["purchases"])
    fresh = incoming if stored is None else incoming.join(stored.select("order_id"), "order_id", "left_anti")
    fresh.write.mode("append").parquet(store_path)
    t = load_tables(spark, data_dir)
    # Touched persons: every person with a purchase in this batch (already stored rows included).
    touched = incoming.select("customer_id").join(t.shoppers.select("customer_id", ID), "customer_id").select(ID).distinct()
    store = spark.read.schema(SCHEMAS["purchases"]).parquet(store_path)
    their_ids = t.shoppers.select("customer_id", ID).join(touched, ID, "left_semi").select("customer_id")
    their_purchases = store.join(their_ids, "customer_id", "left_semi")
    recomputed = base.customer_features(t.replacing(purchases=their_purchases), ref_date, window)
    current = current_features(spark, state_dir)
    merged = recomputed if current is None else current.join(touched, ID, "left_anti").unionByName(recomputed)
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    path = f"{state_dir}/features/v{version:05d}-{uuid.uuid4().hex[:8]}"
    with sized_shuffles(spark, data_dir, TABLE_NAMES):
        merged.write.mode("overwrite").parquet(path)
    entry = spark.createDataFrame([(batch_id, version, path)], "batch_id string, version int, features_path string")
    entry.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{state_dir}/batches")
    return spark.read.parquet(path)
