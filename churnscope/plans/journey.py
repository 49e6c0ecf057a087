"""Purchase journey: seven-node strict funnel, its group views, drop-off and the line-grain wide table.

Nodes per purchase: N1 created, N2 approved, N3 handed to the carrier, N4
delivered, N5 delivered and reviewed, N6 satisfied (best score >= 4), N7 the
same person buys again later. A purchase *reaches* node k only when it passed
every node up to k (strict funnel).

Reviews are collapsed to one row per purchase before they meet purchases, so a
purchase with two reviews is counted once. A purchase has a later one unless it
is the person's latest by (timestamp, order_id). The latest ones come from a
partial aggregation and are marked by a join on the purchase itself, so a person
with a huge number of purchases never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import delivery_status, hours_as_days, pct, strip_bom, whole_hours
from churnscope.operators.sequence import with_next_in_group
from churnscope.plans.base import order_reviews, purchases_with_person
from churnscope.sources.storage import write_and_read
from churnscope.sources.tables import MarketTables, load_tables

N_NODES = 7


def funnel_flags_frame(t: MarketTables) -> DataFrame:
    """Per purchase: node flags n1..n7 and strict reach flags reach_2..reach_7 (0/1 ints)."""
    p = purchases_with_person(t).withColumn("_key", F.struct("order_purchase_timestamp", "order_id"))
    best = order_reviews(t).select("order_id", "best_score")
    latest = p.groupBy("customer_unique_id").agg(F.max("_key").alias("_key")).withColumn("_is_latest", F.lit(True))
    f = (
        p.join(best, "order_id", "left")
        .join(latest, ["customer_unique_id", "_key"], "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            F.lit(1).alias("n1"),
            F.col("order_approved_at").isNotNull().cast("int").alias("n2"),
            F.col("order_delivered_carrier_date").isNotNull().cast("int").alias("n3"),
            F.col("order_delivered_customer_date").isNotNull().cast("int").alias("n4"),
            (F.col("order_delivered_customer_date").isNotNull() & F.col("best_score").isNotNull())
            .cast("int")
            .alias("n5"),
            F.coalesce(F.col("best_score") >= 4, F.lit(False)).cast("int").alias("n6"),
            (F.col("_is_latest").isNull() & F.col("customer_unique_id").isNotNull()).cast("int").alias("n7"),
        )
    )
    reach = F.col("n1")
    for k in range(2, N_NODES + 1):
        reach = reach * F.col(f"n{k}")
        f = f.withColumn(f"reach_{k}", reach)
    return f


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, the seven journey node flags and their strict reach flags."""
    cols = ["order_id", "customer_unique_id"] + [f"n{k}" for k in range(1, 8)] + [f"reach_{k}" for k in range(2, 8)]
    return funnel_flags_frame(load_tables(spark, data_dir)).select(*cols)


def reach_counts(flags: DataFrame, group_cols: list[str]) -> DataFrame:
    """Wide counts r1..r7 of purchases reaching each node, per group (one partial+final aggregation)."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("r1")]
    aggs += [F.sum(f"reach_{k}").cast("bigint").alias(f"r{k}") for k in range(2, N_NODES + 1)]
    return flags.groupBy(*group_cols).agg(*aggs)


def long_funnel(wide: DataFrame, group_cols: list[str]) -> DataFrame:
    """Wide r1..r7 -> one row per node with n_reached, step_pct and cum_pct (a single explode, no self-union)."""
    rows = []
    for k in range(1, N_NODES + 1):
        step = pct(f"r{k}", f"r{k - 1}") if k > 1 else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(f"N{k}").alias("node"),
                F.lit(k).alias("node_order"),
                F.col(f"r{k}").alias("n_reached"),
                step.alias("step_pct"),
                pct(f"r{k}", "r1").alias("cum_pct"),
            )
        )
    return wide.select(*group_cols, F.explode(F.array(*rows)).alias("_r")).select(*group_cols, "_r.*")


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall strict funnel: purchases reaching each node with step and cumulative conversion."""
    flags = funnel_flags_frame(load_tables(spark, data_dir))
    return long_funnel(reach_counts(flags, []), [])


def funnel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict funnel per buyer state (state of the purchase's buyer row, as stored)."""
    flags = funnel_flags_frame(load_tables(spark, data_dir))
    return long_funnel(reach_counts(flags, ["customer_state"]), ["customer_state"])


def primary_category_frame(t: MarketTables) -> DataFrame:
    """Per purchase (all statuses): category of its lowest-numbered line, BOM-trimmed, 'unknown' when missing; n_lines."""
    prod = t.products.select("product_id", strip_bom("product_category_name").alias("_cat"))
    per_order = (
        t.lines.select("order_id", "order_item_id", "product_id")
        .join(prod, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.min_by("_cat", F.struct("order_item_id", "product_id")).alias("_cat"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    cat = F.col("_cat")
    usable = cat.isNotNull() & (F.length(F.trim(cat)) > 0)
    return (
        t.purchases.select("order_id")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            F.when(usable, cat).otherwise(F.lit("unknown")).alias("primary_category"),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One primary product category per purchase with its line count."""
    return primary_category_frame(load_tables(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Strict funnel per primary category, for the `top_n` categories with most purchases (ties by name)."""
    t = load_tables(spark, data_dir)
    flags = funnel_flags_frame(t).join(primary_category_frame(t).select("order_id", "primary_category"), "order_id")
    wide = reach_counts(flags, ["primary_category"])
    top = wide.orderBy(F.col("r1").desc(), F.col("primary_category").asc()).limit(top_n)
    return long_funnel(top, ["primary_category"])


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage k -> k+1: purchases that reached node k but not node k+1, and their shares."""
    wide = reach_counts(funnel_flags_frame(load_tables(spark, data_dir)), [])
    rows = []
    for k in range(1, N_NODES):
        drop = (F.col(f"r{k}") - F.col(f"r{k + 1}")).cast("bigint")
        rows.append(
            F.struct(
                F.lit(f"N{k}->N{k + 1}").alias("stage"),
                F.lit(k).alias("from_node"),
                F.col(f"r{k}").alias("n_start"),
                drop.alias("n_dropoff"),
                pct(drop, f"r{k}").alias("dropoff_pct"),
                pct(drop, "r1").alias("share_of_all_pct"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def funnel_leakage_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: every step conversion, total conversion and the worst step (ties to the earlier step)."""
    wide = reach_counts(funnel_flags_frame(load_tables(spark, data_dir)), [])
    steps = [pct(f"r{k}", f"r{k - 1}").alias(f"step_{k}_pct") for k in range(2, N_NODES + 1)]
    cands = F.array(*[F.struct(pct(f"r{k}", f"r{k - 1}").alias("p"), F.lit(k).alias("k")) for k in range(2, N_NODES + 1)])
    worst = F.array_min(F.filter(cands, lambda x: x["p"].isNotNull()))
    return wide.select(
        *steps,
        pct("r7", "r1").alias("total_conversion_pct"),
        F.when(worst.isNotNull(), F.concat(F.lit("N"), worst["k"] - 1, F.lit("->N"), worst["k"])).alias("worst_step"),
        worst["p"].alias("worst_step_pct"),
    )


def funnel_group_summary(spark: SparkSession, data_dir: str, min_orders: int = 100) -> DataFrame:
    """Wide per-state funnel counts with cumulative and last-step rates, for states with >= `min_orders` purchases."""
    wide = reach_counts(funnel_flags_frame(load_tables(spark, data_dir)), ["customer_state"])
    return wide.filter(F.col("r1") >= min_orders).select(
        "customer_state",
        *[F.col(f"r{k}").alias(f"n{k}") for k in range(1, N_NODES + 1)],
        pct("r7", "r1").alias("cum7_pct"),
        pct("r7", "r6").alias("step7_pct"),
        (F.col("r6") - F.col("r7")).cast("bigint").alias("drop_6_7"),
    )


def funnel_fanout_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts at purchase x review join grain beside the per-purchase counts.

    Reproduces what a plain left join of purchases to reviews reports: a purchase
    with r reviews contributes r rows, and the "later purchase" test looks at the
    person's next joined row, so a purchase with two reviews looks like a repeat.
    """
    t = load_tables(spark, data_dir)
    p = purchases_with_person(t)
    r = t.reviews.select("order_id", "review_id", "review_score")
    j = p.join(r, "order_id", "left").select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "review_id", "review_score",
    )
    # The next joined row of the same person, found without a per-person window.
    j = with_next_in_group(j, "customer_unique_id", ["order_purchase_timestamp", "order_id", "review_id", "review_score"], ["order_id"])
    node = [
        F.lit(1),
        F.col("order_approved_at").isNotNull().cast("int"),
        F.col("order_delivered_carrier_date").isNotNull().cast("int"),
        F.col("order_delivered_customer_date").isNotNull().cast("int"),
        (F.col("order_delivered_customer_date").isNotNull() & F.col("review_id").isNotNull()).cast("int"),
        F.coalesce(F.col("review_score") >= 4, F.lit(False)).cast("int"),
        F.col("next_order_id").isNotNull().cast("int"),
    ]
    reach, cols = None, []
    for k, n in enumerate(node, start=1):
        reach = n if reach is None else reach * n
        cols.append(reach.alias(f"reach_{k}"))
    joined = j.select(*cols).agg(*[F.sum(f"reach_{k}").cast("bigint").alias(f"j{k}") for k in range(1, 8)])
    distinct = reach_counts(funnel_flags_frame(t), [])
    both = joined.crossJoin(distinct)  # two one-row aggregates
    rows = [
        F.struct(
            F.lit(f"N{k}").alias("node"),
            F.lit(k).alias("node_order"),
            F.col(f"j{k}").alias("joined_rows"),
            F.col(f"r{k}").alias("distinct_orders"),
            (F.col(f"j{k}") - F.col(f"r{k}")).cast("bigint").alias("inflation"),
        )
        for k in range(1, 8)
    ]
    return both.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def order_wide_frame(t: MarketTables) -> DataFrame:
    """Line-grain wide table of delivered purchases (see `order_wide_table`)."""
    p = purchases_with_person(t, delivered_only=True)
    lines = t.lines.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    prod = t.products.select("product_id", strip_bom("product_category_name").alias("product_category_name"))
    last_review = (
        t.reviews.groupBy("order_id")
        .agg(F.max_by("review_score", F.struct("review_creation_date", "review_id")).alias("review_score"))
    )
    delay = whole_hours("order_estimated_delivery_date", "order_delivered_customer_date")
    return (
        p.join(lines, "order_id", "inner")
        .join(prod, "product_id", "inner")
        .join(last_review, "order_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "customer_unique_id",
            "customer_state",
            "product_category_name",
            "seller_id",
            F.col("price").alias("item_price"),
            "order_purchase_timestamp",
            "review_score",
            delay.alias("delay_hours"),
            (delay.cast("double") / 24.0).alias("delivery_delay_days"),
            hours_as_days("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_delivery_days"),
            delivery_status(delay).alias("delivery_status"),
        )
    )


def order_wide_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the line-grain wide table of delivered purchases and return it as read back."""
    return write_and_read(order_wide_frame(load_tables(spark, data_dir)), "order_wide", out_dir, data_dir)


_FLAGS_CTE = """
WITH p AS (
  SELECT p.*, s.customer_unique_id, s.customer_state FROM purchases p JOIN shoppers s USING (customer_id)
), rv AS (SELECT order_id, max(review_score) AS best FROM purchase_reviews GROUP BY order_id),
f AS (
  SELECT p.order_id, p.customer_unique_id, p.customer_state, 1 AS n1,
         CAST(order_approved_at IS NOT NULL AS INTEGER) AS n2,
         CAST(order_delivered_carrier_date IS NOT NULL AS INTEGER) AS n3,
         CAST(order_delivered_customer_date IS NOT NULL AS INTEGER) AS n4,
         CAST(order_delivered_customer_date IS NOT NULL AND rv.best IS NOT NULL AS INTEGER) AS n5,
         CAST(coalesce(rv.best >= 4, false) AS INTEGER) AS n6,
         CAST(lead(p.order_id) OVER (PARTITION BY p.customer_unique_id
              ORDER BY p.order_purchase_timestamp, p.order_id) IS NOT NULL AS INTEGER) AS n7
  FROM p LEFT JOIN rv USING (order_id)
), g AS (
  SELECT *, n1*n2 AS reach_2, n1*n2*n3 AS reach_3, n1*n2*n3*n4 AS reach_4, n1*n2*n3*n4*n5 AS reach_5,
         n1*n2*n3*n4*n5*n6 AS reach_6, n1*n2*n3*n4*n5*n6*n7 AS reach_7 FROM f
)
"""

FUNNEL_FLAGS_SQL = _FLAGS_CTE + """
SELECT order_id, customer_unique_id, n1, n2, n3, n4, n5, n6, n7,
       reach_2, reach_3, reach_4, reach_5, reach_6, reach_7 FROM g
"""

_LONG = """
, w AS (SELECT {grp} count(*) AS r1, sum(reach_2) AS r2, sum(reach_3) AS r3, sum(reach_4) AS r4,
        sum(reach_5) AS r5, sum(reach_6) AS r6, sum(reach_7) AS r7 FROM g {groupby}),
l AS (
  SELECT {grp} 'N' || k AS node, k AS node_order,
         CAST([r1, r2, r3, r4, r5, r6, r7][k] AS BIGINT) AS n_reached,
         CASE WHEN k = 1 THEN NULL ELSE 100.0 * [r1, r2, r3, r4, r5, r6, r7][k]
              / nullif([r1, r2, r3, r4, r5, r6, r7][k - 1], 0) END AS step_pct,
         100.0 * [r1, r2, r3, r4, r5, r6, r7][k] / nullif(r1, 0) AS cum_pct
  FROM w, range(1, 8) t(k)
)
"""

FUNNEL_OVERALL_SQL = _FLAGS_CTE + _LONG.format(grp="", groupby="") + """
SELECT node, CAST(node_order AS INTEGER) AS node_order, n_reached, step_pct, cum_pct FROM l
"""

FUNNEL_BY_STATE_SQL = _FLAGS_CTE + _LONG.format(grp="customer_state,", groupby="GROUP BY customer_state") + """
SELECT customer_state, node, CAST(node_order AS INTEGER) AS node_order, n_reached, step_pct, cum_pct FROM l
"""

FUNNEL_DROPOFF_SQL = _FLAGS_CTE + """
, w AS (SELECT count(*) AS r1, sum(reach_2) AS r2, sum(reach_3) AS r3, sum(reach_4) AS r4,
        sum(reach_5) AS r5, sum(reach_6) AS r6, sum(reach_7) AS r7 FROM g)
SELECT 'N' || k || '->N' || (k + 1) AS stage, CAST(k AS INTEGER) AS from_node,
       CAST([r1, r2, r3, r4, r5, r6, r7][k] AS BIGINT) AS n_start,
       CAST([r1, r2, r3, r4, r5, r6, r7][k] - [r1, r2, r3, r4, r5, r6, r7][k + 1] AS BIGINT) AS n_dropoff,
       100.0 * ([r1, r2, r3, r4, r5, r6, r7][k] - [r1, r2, r3, r4, r5, r6, r7][k + 1])
             / nullif([r1, r2, r3, r4, r5, r6, r7][k], 0) AS dropoff_pct,
       100.0 * ([r1, r2, r3, r4, r5, r6, r7][k] - [r1, r2, r3, r4, r5, r6, r7][k + 1]) / nullif(r1, 0)
             AS share_of_all_pct
FROM w, range(1, 7) t(k)
"""

FUNNEL_LEAKAGE_ROW_SQL = _FLAGS_CTE + """
, w AS (SELECT count(*) AS r1, sum(reach_2) AS r2, sum(reach_3) AS r3, sum(reach_4) AS r4,
        sum(reach_5) AS r5, sum(reach_6) AS r6, sum(reach_7) AS r7 FROM g),
s AS (SELECT k, 100.0 * [r1, r2, r3, r4, r5, r6, r7][k] / nullif([r1, r2, r3, r4, r5, r6, r7][k - 1], 0) AS p
      FROM w, range(2, 8) t(k)),
worst AS (SELECT k, p FROM s WHERE p IS NOT NULL ORDER BY p, k LIMIT 1)
SELECT 100.0 * r2 / nullif(r1, 0) AS step_2_pct, 100.0 * r3 / nullif(r2, 0) AS step_3_pct,
       100.0 * r4 / nullif(r3, 0) AS step_4_pct, 100.0 * r5 / nullif(r4, 0) AS step_5_pct,
       100.0 * r6 / nullif(r5, 0) AS step_6_pct, 100.0 * r7 / nullif(r6, 0) AS step_7_pct,
       100.0 * r7 / nullif(r1, 0) AS total_conversion_pct,
       (SELECT 'N' || (k - 1) || '->N' || k FROM worst) AS worst_step,
       (SELECT p FROM worst) AS worst_step_pct
FROM w
"""

FUNNEL_GROUP_SUMMARY_SQL = _FLAGS_CTE + """
SELECT customer_state, count(*) AS n1, CAST(sum(reach_2) AS BIGINT) AS n2, CAST(sum(reach_3) AS BIGINT) AS n3,
       CAST(sum(reach_4) AS BIGINT) AS n4, CAST(sum(reach_5) AS BIGINT) AS n5, CAST(sum(reach_6) AS BIGINT) AS n6,
       CAST(sum(reach_7) AS BIGINT) AS n7,
       100.0 * sum(reach_7) / count(*) AS cum7_pct, 100.0 * sum(reach_7) / nullif(sum(reach_6), 0) AS step7_pct,
       CAST(sum(reach_6) - sum(reach_7) AS BIGINT) AS drop_6_7
FROM g GROUP BY customer_state HAVING count(*) >= 100
"""

_PRIMARY_CTE = """
WITH lc AS (
  SELECT l.order_id, l.order_item_id, l.product_id,
         regexp_replace(pr.product_category_name, '^\\x{FEFF}', '') AS cat
  FROM purchase_lines l LEFT JOIN products pr USING (product_id)
), firstline AS (
  SELECT order_id, arg_min_null(cat, (order_item_id, product_id)) AS cat, count(*) AS n_lines FROM lc GROUP BY order_id
), pc AS (
  SELECT p.order_id,
         CASE WHEN f.cat IS NULL OR length(trim(f.cat)) = 0 THEN 'unknown' ELSE f.cat END AS primary_category,
         CAST(coalesce(f.n_lines, 0) AS BIGINT) AS n_lines
  FROM purchases p LEFT JOIN firstline f USING (order_id)
)
"""

PRIMARY_CATEGORY_SQL = _PRIMARY_CTE + "SELECT * FROM pc"

FUNNEL_BY_CATEGORY_SQL = _PRIMARY_CTE + "," + _FLAGS_CTE.replace("WITH", "", 1) + """
, w AS (
  SELECT primary_category, count(*) AS r1, sum(reach_2) AS r2, sum(reach_3) AS r3, sum(reach_4) AS r4,
         sum(reach_5) AS r5, sum(reach_6) AS r6, sum(reach_7) AS r7
  FROM g JOIN pc USING (order_id) GROUP BY primary_category ORDER BY r1 DESC, primary_category LIMIT 15
)
SELECT primary_category, 'N' || k AS node, CAST(k AS INTEGER) AS node_order,
       CAST([r1, r2, r3, r4, r5, r6, r7][k] AS BIGINT) AS n_reached,
       CASE WHEN k = 1 THEN NULL ELSE 100.0 * [r1, r2, r3, r4, r5, r6, r7][k]
            / nullif([r1, r2, r3, r4, r5, r6, r7][k - 1], 0) END AS step_pct,
       100.0 * [r1, r2, r3, r4, r5, r6, r7][k] / nullif(r1, 0) AS cum_pct
FROM w, range(1, 8) t(k)
"""

FUNNEL_FANOUT_VARIANT_SQL = _FLAGS_CTE + """
, j AS (
  SELECT p.order_id, 1 AS n1,
         CAST(order_approved_at IS NOT NULL AS INTEGER) AS n2,
         CAST(order_delivered_carrier_date IS NOT NULL AS INTEGER) AS n3,
         CAST(order_delivered_customer_date IS NOT NULL AS INTEGER) AS n4,
         CAST(order_delivered_customer_date IS NOT NULL AND r.review_id IS NOT NULL AS INTEGER) AS n5,
         CAST(coalesce(r.review_score >= 4, false) AS INTEGER) AS n6,
         CAST(lead(p.order_id) OVER (PARTITION BY p.customer_unique_id
              ORDER BY p.order_purchase_timestamp, p.order_id, r.review_id, r.review_score) IS NOT NULL AS INTEGER) AS n7
  FROM p LEFT JOIN purchase_reviews r USING (order_id)
), jr AS (
  SELECT count(*) AS j1, sum(n2) AS j2, sum(n2*n3) AS j3, sum(n2*n3*n4) AS j4, sum(n2*n3*n4*n5) AS j5,
         sum(n2*n3*n4*n5*n6) AS j6, sum(n2*n3*n4*n5*n6*n7) AS j7 FROM j
), w AS (SELECT count(*) AS r1, sum(reach_2) AS r2, sum(reach_3) AS r3, sum(reach_4) AS r4,
        sum(reach_5) AS r5, sum(reach_6) AS r6, sum(reach_7) AS r7 FROM g)
SELECT 'N' || k AS node, CAST(k AS INTEGER) AS node_order,
       CAST([j1, j2, j3, j4, j5, j6, j7][k] AS BIGINT) AS joined_rows,
       CAST([r1, r2, r3, r4, r5, r6, r7][k] AS BIGINT) AS distinct_orders,
       CAST([j1, j2, j3, j4, j5, j6, j7][k] - [r1, r2, r3, r4, r5, r6, r7][k] AS BIGINT) AS inflation
FROM jr, w, range(1, 8) t(k)
"""

ORDER_WIDE_TABLE_SQL = """
WITH lr AS (
  SELECT order_id, arg_max(review_score, (review_creation_date, review_id)) AS review_score
  FROM purchase_reviews GROUP BY order_id
)
SELECT p.order_id, l.order_item_id, s.customer_unique_id, s.customer_state,
       regexp_replace(pr.product_category_name, '^\\x{FEFF}', '') AS product_category_name,
       l.seller_id, l.price AS item_price, p.order_purchase_timestamp, lr.review_score,
       date_sub('hour', p.order_estimated_delivery_date, p.order_delivered_customer_date) AS delay_hours,
       date_sub('hour', p.order_estimated_delivery_date, p.order_delivered_customer_date) / 24.0 AS delivery_delay_days,
       date_sub('hour', p.order_purchase_timestamp, p.order_delivered_customer_date) / 24.0 AS actual_delivery_days,
       CASE WHEN p.order_delivered_customer_date IS NULL THEN NULL
            WHEN date_sub('hour', p.order_estimated_delivery_date, p.order_delivered_customer_date) > 0 THEN 'Late'
            WHEN date_sub('hour', p.order_estimated_delivery_date, p.order_delivered_customer_date) = 0 THEN 'OnTime'
            ELSE 'Early' END AS delivery_status
FROM purchases p JOIN shoppers s USING (customer_id)
JOIN purchase_lines l USING (order_id) JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN lr ON lr.order_id = p.order_id
WHERE p.order_status = 'delivered' AND p.order_purchase_timestamp IS NOT NULL
"""
