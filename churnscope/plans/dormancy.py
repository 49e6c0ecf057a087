"""Dormancy over time: how many persons sleep at the end of each month, and who fell asleep or woke up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import month_start, pct
from churnscope.plans import base
from churnscope.plans.base import DORMANCY_WINDOW, REFERENCE_DATE
from churnscope.sources.tables import load_tables


def monthly_churn_trend(spark: SparkSession, data_dir: str, as_of: str = REFERENCE_DATE, window: int = DORMANCY_WINDOW) -> DataFrame:
    """Per month: persons so far, dormant ones, those that fell dormant or came back, and the past spend of dormant ones.

    A person is dormant at a month's end if the last purchase is more than
    `window` days ago. Purchases are first collapsed to one row per person and
    month, so a person's history is bounded by the calendar. Each such row says
    in which month the person falls dormant and in which the next purchase
    comes; the report adds up these changes month by month. `window` must
    cover a month (31 days or more), so that nobody sleeps in a month with a
    purchase.
    """
    if window < 31:
        raise ValueError("window must be 31 days or more")
    end = F.to_date(F.lit(as_of))
    day = F.to_date("order_purchase_timestamp")
    active = (
        base.delivered_orders(load_tables(spark, data_dir), with_lines=True)
        .filter(day <= end)
        .groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .agg(F.max(day).alias("_last"), F.sum("spend").alias("_spend"))
    )
    history = Window.partitionBy("customer_unique_id").orderBy("month")  # one row per month
    spans = active.select(
        "month",
        F.lag("month").over(history).isNull().alias("_new"),
        F.sum("_spend").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_spent"),
        F.trunc(F.date_add("_last", window + 1), "month").alias("_asleep"),
        F.lead("month").over(history).alias("_back"),
    )
    sleeps = F.col("_back").isNull() | (F.col("_asleep") < F.col("_back"))

    def change(month: str, persons, slept, woken, spend):
        money = F.coalesce(spend, F.lit(0)).cast("decimal(22,2)")
        return F.struct(F.col(month).alias("month"), *[F.lit(v).cast("long").alias(k) for k, v in
                        (("persons", persons), ("slept", slept), ("woken", woken))], money.alias("spend"))

    changes = F.array_compact(F.array(
        F.when(F.col("_new"), change("month", 1, 0, 0, F.lit(0))),
        F.when(sleeps, change("_asleep", 0, 1, 0, F.col("_spent"))),
        F.when(sleeps & F.col("_back").isNotNull(), change("_back", 0, 0, 1, -F.col("_spent"))),
    ))
    by_month = spans.select(F.explode(changes).alias("_c")).select("_c.*").groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("persons", "slept", "woken", "spend")]
    )
    span = active.agg(F.min("month").alias("_first"))
    months = span.select(F.explode(F.sequence("_first", F.trunc(end, "month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    flow = months.join(by_month, "month", "left").na.fill(0, ["persons", "slept", "woken"])
    dormant = F.sum(F.col("slept") - F.col("woken")).over(so_far)
    return flow.select(
        "month",
        F.sum("persons").over(so_far).alias("n_persons"),
        dormant.alias("n_dormant"),
        F.col("slept").alias("newly_dormant"),
        "woken",
        F.coalesce(F.sum("spend").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("dormant_spend"),
    ).select("month", "n_persons", "n_dormant", pct("n_dormant", "n_persons").alias("churn_pct"), "newly_dormant", "woken", "dormant_spend")


MONTHLY_CHURN_TREND_SQL = """
WITH o AS (
  SELECT s.customer_unique_id AS person, CAST(p.order_purchase_timestamp AS DATE) AS d, sp.spend
  FROM purchases p JOIN shoppers s USING (customer_id)
  JOIN (SELECT order_id, sum(price) AS spend FROM purchase_lines GROUP BY 1) sp USING (order_id)
  WHERE p.order_status = 'delivered' AND CAST(p.order_purchase_timestamp AS DATE) <= DATE '2018-10-31'
), m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(d) FROM o)), TIMESTAMP '2018-10-01', INTERVAL 1 MONTH)) AS DATE) AS month
), st AS (
  SELECT m.month, o.person, sum(o.spend) AS spent,
         date_diff('day', max(o.d), last_day(m.month)) > 180 AS asleep,
         coalesce(date_diff('day', max(o.d) FILTER (WHERE o.d < m.month), m.month - 1) > 180, false) AS before
  FROM m JOIN o ON o.d <= last_day(m.month) GROUP BY 1, 2
)
SELECT month, count(*) AS n_persons, count(*) FILTER (WHERE asleep) AS n_dormant,
       100.0 * count(*) FILTER (WHERE asleep) / count(*) AS churn_pct,
       count(*) FILTER (WHERE asleep AND NOT before) AS newly_dormant,
       count(*) FILTER (WHERE before AND NOT asleep) AS woken,
       CAST(coalesce(sum(spent) FILTER (WHERE asleep), 0) AS DECIMAL(22,2)) AS dormant_spend
FROM st GROUP BY month
"""
