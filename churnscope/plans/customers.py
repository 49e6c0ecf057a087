"""Person-level views: the feature table, recency, dormancy, value, state churn and RFM.

Everything here starts from delivered purchases and aggregates to one row per
person (`customer_unique_id`) with partial (map-side) aggregation; the only
rows that ever reach the driver are the handful of summary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import calendar_days, pct, strip_bom
from churnscope.operators.ranks import exact_quantiles
from churnscope.plans import base
from churnscope.plans.base import DORMANCY_WINDOW, REFERENCE_DATE
from churnscope.sources.storage import write_and_read
from churnscope.sources.tables import MarketTables, load_tables

DORMANCY_WINDOWS = (30, 60, 90, 120, 180, 270, 365)


def customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      ref_date: str = REFERENCE_DATE, window: int = DORMANCY_WINDOW) -> DataFrame:
    """Write the person feature table (one row per person) and return it as read back."""
    features = base.customer_features(load_tables(spark, data_dir), ref_date, window)
    return write_and_read(features, f"customer_features-{ref_date}-{window}d", out_dir, data_dir)


def spend_recency(t: MarketTables, ref_date: str = REFERENCE_DATE) -> DataFrame:
    """Per person over delivered purchases with lines: order_count, spend, calendar-day recency."""
    return (
        base.delivered_orders(t, with_lines=True)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("spend").alias("spend"),
            F.max("order_purchase_timestamp").alias("last_ts"),
        )
        .withColumn("days_since_last", calendar_days("last_ts", F.to_date(F.lit(ref_date))).cast("int"))
    )


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of delivered purchases per person, with each count's share and repeat flag."""
    per = base.person_recency(load_tables(spark, data_dir))
    dist = per.groupBy("order_count").agg(F.count(F.lit(1)).alias("n_customers"))
    total = dist.agg(F.sum("n_customers").alias("_all"))
    return dist.crossJoin(F.broadcast(total)).select(
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        pct("n_customers", "_all").alias("pct_customers"),
        (F.col("order_count") >= 2).alias("is_repeat"),
    )


def recency_distribution(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE) -> DataFrame:
    """One row: spread of days since each person's last delivered purchase."""
    per = base.person_recency(load_tables(spark, data_dir), ref_date)
    d = F.col("days_since_last")
    # Day counts have a small, bounded domain, so the exact percentile buffer stays small.
    return per.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.min(d).cast("int").alias("min_days"),
        F.percentile(d, 0.25).alias("p25"),
        F.percentile(d, 0.5).alias("p50"),
        F.percentile(d, 0.75).alias("p75"),
        F.percentile(d, 0.9).alias("p90"),
        F.max(d).cast("int").alias("max_days"),
        (F.avg((d <= 30).cast("double")) * 100).alias("pct_le_30"),
        (F.avg((d <= 90).cast("double")) * 100).alias("pct_le_90"),
        (F.avg((d > 180).cast("double")) * 100).alias("pct_gt_180"),
    )


def active_pool_profile(spark: SparkSession, data_dir: str, max_recency: int = DORMANCY_WINDOW,
                        ref_date: str = REFERENCE_DATE) -> DataFrame:
    """One row: size and recency spread of persons whose last purchase lies within `max_recency` days."""
    per = base.person_recency(load_tables(spark, data_dir), ref_date)
    d = F.col("days_since_last")
    inpool = d <= max_recency
    return per.agg(
        F.count_if(inpool).cast("bigint").alias("pool_size"),
        pct(F.count_if(inpool), F.count(F.lit(1))).alias("pool_pct"),
        F.min(F.when(inpool, d)).cast("int").alias("min_recency"),
        F.percentile(F.when(inpool, d), 0.5).alias("median_recency"),
        F.max(F.when(inpool, d)).cast("int").alias("max_recency_seen"),
        pct(F.count_if(inpool & (F.col("order_count") == 1)), F.count_if(inpool)).alias("single_order_pct"),
    )


def retained_vs_churned_value(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE,
                              window: int = DORMANCY_WINDOW) -> DataFrame:
    """Per segment churned/retained: persons, revenue and its share, mean spend, single-purchase share."""
    per = spend_recency(load_tables(spark, data_dir), ref_date)
    seg = F.when(F.col("days_since_last") > window, "churned").otherwise("retained")
    g = per.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.sum("spend").alias("_rev"),
        F.count_if(F.col("order_count") == 1).alias("_single"),
    )
    everything = Window.partitionBy()  # two rows
    return g.select(
        "segment",
        "n_customers",
        F.col("_rev").cast("decimal(22,2)").alias("revenue"),
        pct("_rev", F.sum("_rev").over(everything)).alias("revenue_share_pct"),
        F.try_divide(F.col("_rev").cast("double"), F.col("n_customers").cast("double")).alias("avg_spend"),
        pct("_single", "n_customers").alias("single_order_pct"),
    )


def churn_by_state(spark: SparkSession, data_dir: str, min_customers: int = 1, ref_date: str = REFERENCE_DATE,
                   window: int = DORMANCY_WINDOW) -> DataFrame:
    """180-day churn rate per buyer state (state on the person's latest purchase), highest first."""
    per = base.person_recency(load_tables(spark, data_dir), ref_date)
    g = per.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.count_if(F.col("days_since_last") > window).cast("bigint").alias("n_churned"),
    )
    return (
        g.filter(F.col("n_customers") >= min_customers)
        .withColumn("churn_pct", pct("n_churned", "n_customers"))
        .orderBy(F.col("churn_pct").desc(), F.col("customer_state"))
    )


def last_order_profile(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE,
                       window: int = DORMANCY_WINDOW) -> DataFrame:
    """Churned vs active persons compared on their last purchase and history."""
    t = load_tables(spark, data_dir)
    o = base.delivered_orders(t).join(base.order_reviews(t).select("order_id", "score"), "order_id", "left")
    last = F.max_by(F.struct("score", "late", "delay_days"), F.struct("order_purchase_timestamp", "order_id"))
    per = (
        o.groupBy("customer_unique_id")
        .agg(last.alias("_l"), F.count(F.lit(1)).alias("order_count"), F.max("order_purchase_timestamp").alias("_ts"))
        .withColumn("recency", calendar_days("_ts", F.to_date(F.lit(ref_date))))
    )
    seg = F.when(F.col("recency") > window, "churned").otherwise("active")
    return per.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        F.avg("_l.score").alias("mean_last_score"),
        F.avg(F.col("_l.late").cast("double")).alias("mean_last_late"),
        F.avg("_l.delay_days").alias("mean_last_delay_days"),
        F.avg(F.col("order_count").cast("double")).alias("mean_order_count"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
    )


def dormancy_sensitivity(spark: SparkSession, data_dir: str, windows=DORMANCY_WINDOWS, main: int = DORMANCY_WINDOW,
                         ref_date: str = REFERENCE_DATE) -> DataFrame:
    """Churn rate, counts and churned revenue under each dormancy window (one aggregation for all windows)."""
    per = spend_recency(load_tables(spark, data_dir), ref_date)
    d = F.col("days_since_last")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for w in windows:
        aggs += [F.count_if(d > w).alias(f"_c{w}"), F.sum(F.when(d > w, F.col("spend"))).alias(f"_r{w}")]
    one = per.agg(*aggs)
    rows = [
        F.struct(
            F.lit(w).alias("window_days"),
            F.col("_n").cast("bigint").alias("n_customers"),
            F.col(f"_c{w}").cast("bigint").alias("n_churned"),
            pct(f"_c{w}", "_n").alias("churn_pct"),
            (F.lit(100.0) - pct(f"_c{w}", "_n")).alias("retained_pct"),
            F.coalesce(F.col(f"_r{w}"), F.lit(0)).cast("decimal(22,2)").alias("churned_revenue"),
            F.lit(w == main).alias("is_main"),
        )
        for w in windows
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def category_breadth(t: MarketTables) -> DataFrame:
    """Number of product categories per person, for persons who bought from any."""
    return (
        t.lines.select("order_id", "product_id")
        .join(t.products.select("product_id", strip_bom("product_category_name").alias("_cat")), "product_id")
        .join(base.delivered_orders(t).select("order_id", "customer_unique_id"), "order_id")
        .filter(F.col("_cat").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("_cat").alias("unique_categories"))
    )


def rfm_frame(t: MarketTables, ref_date: str = REFERENCE_DATE, window: int = DORMANCY_WINDOW) -> DataFrame:
    """Per person RFM row with category breadth (no high-value flag)."""
    o = base.delivered_orders(t, with_lines=True).join(base.order_reviews(t).select("order_id", "score"), "order_id", "left")
    per = o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("spend").cast("decimal(22,2)").alias("total_spent"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.avg("score").alias("avg_review"),
    )
    days = calendar_days("_last", F.to_date(F.lit(ref_date))).cast("int")
    return (
        per.join(category_breadth(t), "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            "order_count",
            "total_spent",
            days.alias("days_since_last"),
            "avg_review",
            F.coalesce(F.col("unique_categories"), F.lit(0)).cast("bigint").alias("unique_categories"),
            (days > window).cast("int").alias("churn_label"),
        )
    )


def rfm_categories(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE) -> DataFrame:
    """RFM table with category breadth and a high-value flag above the exact 75th spend percentile."""
    rfm = rfm_frame(load_tables(spark, data_dir), ref_date)
    p75 = exact_quantiles(rfm, "total_spent", [0.75], ["_p75"])
    return rfm.crossJoin(F.broadcast(p75)).select(
        "customer_unique_id",
        "order_count",
        "total_spent",
        "days_since_last",
        "avg_review",
        "unique_categories",
        "churn_label",
        (F.col("total_spent").cast("double") > F.col("_p75")).cast("int").alias("high_value"),
    )


def with_payments_and_sellers(persons: DataFrame, t: MarketTables) -> DataFrame:
    """Add payment and seller features to `persons`; payments and lines are aggregated separately, then joined."""
    person_of = base.delivered_orders(t).select("order_id", "customer_unique_id")
    pay = (
        t.payments.repartition("order_id").dropDuplicates()
        .join(person_of, "order_id")
        .groupBy("customer_unique_id")
        .agg(
            F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
            F.avg((F.col("payment_type") == "credit_card").cast("double")).alias("credit_card_rate"),
        )
    )
    sel = (
        t.lines.select("order_id", "seller_id", "freight_value")
        .join(person_of, "order_id")
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("seller_id").alias("n_sellers"),
            F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        )
    )
    return (
        persons.join(pay, "customer_unique_id", "left")
        .join(sel, "customer_unique_id", "left")
        .select(
            *persons.columns,
            "avg_installments",
            "credit_card_rate",
            F.coalesce(F.col("n_sellers"), F.lit(0)).cast("bigint").alias("n_sellers"),
            "avg_freight",
        )
    )


def payment_seller_frame(t: MarketTables) -> DataFrame:
    """Payment and seller features of everyone with a delivered purchase."""
    return with_payments_and_sellers(base.delivered_orders(t).select("customer_unique_id").distinct(), t)


def payment_seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: mean installments, card share, distinct sellers and mean freight."""
    return payment_seller_frame(load_tables(spark, data_dir))


_PERSON_CTE = """
WITH b AS (
  SELECT p.order_id, s.customer_unique_id, s.customer_state, p.order_purchase_timestamp AS ts,
         p.order_delivered_customer_date AS dlv, p.order_estimated_delivery_date AS est
  FROM purchases p JOIN shoppers s USING (customer_id)
  WHERE p.order_status = 'delivered' AND p.order_purchase_timestamp IS NOT NULL
), per AS (
  SELECT customer_unique_id, count(*) AS order_count, max(ts) AS last_ts,
         arg_max(customer_state, (ts, order_id)) AS customer_state,
         CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS INTEGER) AS d
  FROM b GROUP BY customer_unique_id
), sp AS (SELECT order_id, sum(price) AS spend FROM purchase_lines GROUP BY order_id),
sr AS (
  SELECT customer_unique_id, count(*) AS order_count, sum(spend) AS spend,
         CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS INTEGER) AS d
  FROM b JOIN sp USING (order_id) GROUP BY customer_unique_id
), rv AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM purchase_reviews) GROUP BY order_id)
"""

ORDERS_PER_CUSTOMER_SQL = _PERSON_CTE + """
SELECT CAST(order_count AS BIGINT) AS order_count, count(*) AS n_customers,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_customers, order_count >= 2 AS is_repeat
FROM per GROUP BY order_count
"""

RECENCY_DISTRIBUTION_SQL = _PERSON_CTE + """
SELECT count(*) AS n_customers, min(d) AS min_days, quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS p50,
       quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.9) AS p90, max(d) AS max_days,
       100.0 * avg(CAST(d <= 30 AS DOUBLE)) AS pct_le_30, 100.0 * avg(CAST(d <= 90 AS DOUBLE)) AS pct_le_90,
       100.0 * avg(CAST(d > 180 AS DOUBLE)) AS pct_gt_180
FROM per
"""

ACTIVE_POOL_PROFILE_SQL = _PERSON_CTE + """
SELECT count(*) FILTER (WHERE d <= 180) AS pool_size,
       100.0 * count(*) FILTER (WHERE d <= 180) / count(*) AS pool_pct,
       min(d) FILTER (WHERE d <= 180) AS min_recency,
       quantile_cont(d, 0.5) FILTER (WHERE d <= 180) AS median_recency,
       max(d) FILTER (WHERE d <= 180) AS max_recency_seen,
       100.0 * count(*) FILTER (WHERE d <= 180 AND order_count = 1) / nullif(count(*) FILTER (WHERE d <= 180), 0)
         AS single_order_pct
FROM per
"""

RETAINED_VS_CHURNED_VALUE_SQL = _PERSON_CTE + """
SELECT CASE WHEN d > 180 THEN 'churned' ELSE 'retained' END AS segment, count(*) AS n_customers,
       CAST(sum(spend) AS DECIMAL(22,2)) AS revenue,
       100.0 * sum(spend) / sum(sum(spend)) OVER () AS revenue_share_pct,
       CAST(sum(spend) AS DOUBLE) / count(*) AS avg_spend,
       100.0 * count(*) FILTER (WHERE order_count = 1) / count(*) AS single_order_pct
FROM sr GROUP BY 1
"""

CHURN_BY_STATE_SQL = _PERSON_CTE + """
SELECT customer_state, count(*) AS n_customers, count(*) FILTER (WHERE d > 180) AS n_churned,
       100.0 * count(*) FILTER (WHERE d > 180) / count(*) AS churn_pct
FROM per GROUP BY customer_state
"""

LAST_ORDER_PROFILE_SQL = _PERSON_CTE + """
, lo AS (
  SELECT customer_unique_id,
         arg_max_null(rv.score, (ts, order_id)) AS last_score,
         arg_max_null(CASE WHEN dlv IS NULL THEN NULL ELSE CAST(dlv > est AS DOUBLE) END, (ts, order_id)) AS last_late,
         arg_max_null(date_sub('hour', est, dlv) / 24.0, (ts, order_id)) AS last_delay,
         count(*) AS order_count,
         date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS recency
  FROM b LEFT JOIN rv USING (order_id) GROUP BY customer_unique_id
)
SELECT CASE WHEN recency > 180 THEN 'churned' ELSE 'active' END AS segment, count(*) AS n_customers,
       avg(last_score) AS mean_last_score, avg(last_late) AS mean_last_late, avg(last_delay) AS mean_last_delay_days,
       avg(CAST(order_count AS DOUBLE)) AS mean_order_count, avg(CAST(recency AS DOUBLE)) AS mean_recency
FROM lo GROUP BY 1
"""

DORMANCY_SENSITIVITY_SQL = _PERSON_CTE + """
SELECT CAST(w AS INTEGER) AS window_days, count(*) AS n_customers, count(*) FILTER (WHERE d > w) AS n_churned,
       100.0 * count(*) FILTER (WHERE d > w) / count(*) AS churn_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE d > w) / count(*) AS retained_pct,
       CAST(coalesce(sum(spend) FILTER (WHERE d > w), 0) AS DECIMAL(22,2)) AS churned_revenue,
       w = 180 AS is_main
FROM sr, (VALUES (30), (60), (90), (120), (180), (270), (365)) t(w) GROUP BY w
"""

RFM_CATEGORIES_SQL = _PERSON_CTE + """
, cats AS (
  SELECT b.customer_unique_id,
         count(DISTINCT regexp_replace(pr.product_category_name, '^\\x{FEFF}', '')) AS unique_categories
  FROM b JOIN purchase_lines l USING (order_id) JOIN products pr ON pr.product_id = l.product_id
  GROUP BY 1
), r AS (
  SELECT b.customer_unique_id, count(*) AS order_count, CAST(sum(spend) AS DECIMAL(22,2)) AS total_spent,
         CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS INTEGER) AS days_since_last,
         avg(rv.score) AS avg_review
  FROM b JOIN sp USING (order_id) LEFT JOIN rv USING (order_id) GROUP BY 1
)
SELECT r.customer_unique_id, r.order_count, r.total_spent, r.days_since_last, r.avg_review,
       CAST(coalesce(c.unique_categories, 0) AS BIGINT) AS unique_categories,
       CAST(r.days_since_last > 180 AS INTEGER) AS churn_label,
       CAST(CAST(r.total_spent AS DOUBLE) > (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.75) FROM r) AS INTEGER)
         AS high_value
FROM r LEFT JOIN cats c USING (customer_unique_id)
"""

PAYMENT_SELLER_FEATURES_SQL = _PERSON_CTE + """
, pay AS (
  SELECT b.customer_unique_id, avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
         avg(CAST(payment_type = 'credit_card' AS DOUBLE)) AS credit_card_rate
  FROM b JOIN (SELECT DISTINCT * FROM purchase_payments) pp USING (order_id) GROUP BY 1
), sel AS (
  SELECT b.customer_unique_id, count(DISTINCT seller_id) AS n_sellers, avg(CAST(freight_value AS DOUBLE)) AS avg_freight
  FROM b JOIN purchase_lines USING (order_id) GROUP BY 1
)
SELECT per.customer_unique_id, pay.avg_installments, pay.credit_card_rate,
       CAST(coalesce(sel.n_sellers, 0) AS BIGINT) AS n_sellers, sel.avg_freight
FROM per LEFT JOIN pay USING (customer_unique_id) LEFT JOIN sel USING (customer_unique_id)
"""

CUSTOMER_FEATURES_SQL = base.CUSTOMER_FEATURES_SQL
