"""Shared derived relations: the purchase base, per-purchase aggregates and the person feature table.

Grain discipline is decided here once. Lines, payments and reviews are each
collapsed to one row per purchase *before* they meet each other, so a purchase
with several reviews never multiplies its lines (and vice versa). Every
per-purchase aggregate is keyed by `order_id`, so the joins between them are
co-partitioned and need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import calendar_days, hours_as_days, whole_hours
from churnscope.sources.tables import MarketTables

REFERENCE_DATE = "2018-10-31"
DORMANCY_WINDOW = 180

PURCHASE_COLS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def purchases_with_person(t: MarketTables, delivered_only: bool = False) -> DataFrame:
    """Purchases joined to their buyer: adds `customer_unique_id` (the person) and `customer_state`.

    With `delivered_only`, keeps purchases with status 'delivered' and a purchase
    timestamp; the filter is pushed into the parquet scan.
    """
    p = t.purchases.select(*PURCHASE_COLS)
    if delivered_only:
        p = p.filter((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
    s = t.shoppers.select("customer_id", "customer_unique_id", "customer_state")
    return p.join(s, "customer_id", "inner")


def distinct_reviews(t: MarketTables) -> DataFrame:
    """Review rows with exact repeats kept once, hash-partitioned by `order_id`.

    Repartitioning on `order_id` first lets the full-row de-duplication and any
    later per-purchase aggregation share one shuffle (the hash partitioning on
    `order_id` already clusters every set of equal rows).
    """
    return t.reviews.repartition("order_id").dropDuplicates()


def distinct_scores(t: MarketTables) -> DataFrame:
    """Purchase and score of every distinct review row; one digest stands for its id and texts, so these are not moved."""
    texts = ("review_id", "review_comment_title", "review_comment_message")
    # With their lengths, texts that are split otherwise stay different.
    marked = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]
    digest = F.unhex(F.sha2(F.concat(*marked), 256)).alias("_texts")
    rows = t.reviews.select(*[c for c in t.reviews.columns if c not in texts], digest)
    return rows.repartition("order_id").dropDuplicates().select("order_id", "review_score")


def order_reviews(t: MarketTables) -> DataFrame:
    """One row per reviewed purchase: mean and best score over its distinct review rows."""
    return distinct_scores(t).groupBy("order_id").agg(
        F.avg("review_score").alias("score"),
        F.max("review_score").alias("best_score"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def order_spend(t: MarketTables) -> DataFrame:
    """One row per purchase that has lines: spend (sum of price), freight and line count."""
    return t.lines.groupBy("order_id").agg(
        F.sum("price").alias("spend"),
        F.sum("freight_value").alias("freight"),
        F.count(F.lit(1)).alias("n_lines"),
    )


DELIVERED_COLS = [
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


@contextmanager
def delivered_at_hand(t: MarketTables) -> Iterator[MarketTables]:
    """The same tables for a job that needs delivered purchases several times.

    They are joined to their persons once and kept by `order_id`, so joins with
    lines, payments and reviews do not move them again.
    """
    parts = int(t.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    kept = purchases_with_person(t, delivered_only=True).select(*DELIVERED_COLS).repartition(parts, "order_id")
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield MarketTables(t.spark, t.data_dir, t.overrides, delivered=kept)
    finally:
        kept.unpersist()


def delivered_orders(t: MarketTables, with_lines: bool = False) -> DataFrame:
    """Delivered purchases with person, delay fields and (optionally) spend.

    Adds `late` (delivered after the estimate; null when undelivered),
    `delay_hours` (whole hours estimate -> delivery), `delay_days` (delay_hours/24)
    and, with `with_lines`, `spend` from purchases that have at least one line.
    """
    o = purchases_with_person(t, delivered_only=True) if t.delivered is None else t.delivered
    o = o.select(
        *DELIVERED_COLS,
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        whole_hours("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_hours"),
        hours_as_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
    )
    if with_lines:
        o = o.join(order_spend(t).select("order_id", "spend"), "order_id", "inner")
    return o


def customer_features(t: MarketTables, ref_date: str = REFERENCE_DATE, window: int = DORMANCY_WINDOW) -> DataFrame:
    """One feature row per person over delivered purchases that have at least one line.

    Per purchase first (spend, lateness, delay, mean distinct review score), then
    per person: order_count, total_spent, late_rate (over purchases with a
    delivery date, 0 if none), avg_delay_days (0 if none), avg_review (3.0 if
    unreviewed), first/last purchase, state of the latest purchase (ties by
    greatest order_id), calendar-day recency to `ref_date` and the dormancy label
    `days_since_last > window`.
    """
    o = delivered_orders(t, with_lines=True).join(order_reviews(t).select("order_id", "score"), "order_id", "left")
    latest = F.struct("order_purchase_timestamp", "order_id")
    ref = F.to_date(F.lit(ref_date))
    return (
        o.groupBy("customer_unique_id")
        .agg(
            F.max_by("customer_state", latest).alias("customer_state"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("spend").alias("total_spent"),
            F.coalesce(F.avg(F.col("late").cast("double")), F.lit(0.0)).alias("late_rate"),
            F.coalesce(F.avg("delay_days"), F.lit(0.0)).alias("avg_delay_days"),
            F.coalesce(F.avg("score"), F.lit(3.0)).alias("avg_review"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .withColumn("days_since_last", calendar_days("last_purchase", ref).cast("int"))
        .withColumn("churn_label", (F.col("days_since_last") > F.lit(window)).cast("int"))
        .select(
            "customer_unique_id",
            "customer_state",
            "order_count",
            F.col("total_spent").cast("decimal(22,2)").alias("total_spent"),
            "late_rate",
            "avg_delay_days",
            "avg_review",
            "first_purchase",
            "last_purchase",
            "days_since_last",
            "churn_label",
        )
    )


def person_purchases(t: MarketTables) -> DataFrame:
    """Distinct delivered purchases per person: (customer_unique_id, order_id, ts, state)."""
    return purchases_with_person(t, delivered_only=True).select(
        "customer_unique_id",
        "order_id",
        F.col("order_purchase_timestamp").alias("ts"),
        "customer_state",
    )


def person_recency(t: MarketTables, ref_date: str = REFERENCE_DATE) -> DataFrame:
    """Per person over delivered purchases: order_count, last purchase, state on it, and calendar-day recency."""
    latest = F.struct("ts", "order_id")
    return (
        person_purchases(t)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.max("ts").alias("last_ts"),
            F.max_by("customer_state", latest).alias("customer_state"),
        )
        .withColumn("days_since_last", calendar_days("last_ts", F.to_date(F.lit(ref_date))).cast("int"))
    )


CUSTOMER_FEATURES_SQL = """
WITH o AS (
  SELECT p.order_id, s.customer_unique_id, s.customer_state, p.order_purchase_timestamp AS ts,
         p.order_delivered_customer_date AS dlv, p.order_estimated_delivery_date AS est
  FROM purchases p JOIN shoppers s USING (customer_id)
  WHERE p.order_status = 'delivered' AND p.order_purchase_timestamp IS NOT NULL
), sp AS (SELECT order_id, sum(price) AS spend FROM purchase_lines GROUP BY order_id),
rv AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM purchase_reviews) GROUP BY order_id),
po AS (
  SELECT o.*, sp.spend, rv.score,
         CASE WHEN dlv IS NULL THEN NULL ELSE dlv > est END AS late,
         date_sub('hour', est, dlv) / 24.0 AS delay_days
  FROM o JOIN sp USING (order_id) LEFT JOIN rv USING (order_id)
)
SELECT customer_unique_id,
       arg_max(customer_state, (ts, order_id)) AS customer_state,
       count(*) AS order_count,
       CAST(sum(spend) AS DECIMAL(22,2)) AS total_spent,
       coalesce(avg(CAST(late AS DOUBLE)), 0.0) AS late_rate,
       coalesce(avg(delay_days), 0.0) AS avg_delay_days,
       coalesce(avg(score), 3.0) AS avg_review,
       min(ts) AS first_purchase, max(ts) AS last_purchase,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS INTEGER) AS days_since_last,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') > 180 AS INTEGER) AS churn_label
FROM po GROUP BY customer_unique_id
"""
