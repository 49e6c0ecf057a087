"""When buyers come back, fair to those who have not been observed for long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import calendar_days
from churnscope.plans.base import REFERENCE_DATE
from churnscope.plans.cohorts import first_two
from churnscope.sources.tables import load_tables


def next_purchase_timing(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE) -> DataFrame:
    """Share of persons who have bought again by each day after their first purchase (product-limit estimate).

    One row per day on which someone returns. A person without a second purchase
    is at risk up to `ref_date` and then leaves the count, neither returned nor
    lost. Each day's chance is taken among those still at risk, and the chances
    of not returning are multiplied up.
    """
    t = load_tables(spark, data_dir)
    t = t.replacing(purchases=t.purchases.filter(F.to_date("order_purchase_timestamp") <= F.lit(ref_date).cast("date")))
    persons = first_two(t)
    until = F.coalesce(F.col("second.ts"), F.lit(ref_date).cast("timestamp"))
    ends = persons.select(calendar_days(F.col("first.ts"), until).alias("day"), F.col("second").isNotNull().alias("returned"))
    days = ends.groupBy("day").agg(F.count("*").alias("n"), F.count_if("returned").alias("n_returned"))
    # One row per day of the observed span from here on.
    on_or_after = Window.orderBy(F.desc("day"))
    days = days.withColumn("n_at_risk", F.sum("n").over(on_or_after)).filter("n_returned > 0")
    stayed = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(Window.orderBy("day"))
    return days.select("day", "n_at_risk", "n_returned", (100 * (1 - stayed)).alias("returned_pct"))


NEXT_PURCHASE_TIMING_SQL = """
WITH p AS (
  SELECT s.customer_unique_id AS person, CAST(p.order_purchase_timestamp AS DATE) AS d,
         row_number() OVER (PARTITION BY s.customer_unique_id ORDER BY p.order_purchase_timestamp, p.order_id) AS k
  FROM purchases p JOIN shoppers s USING (customer_id)
  WHERE p.order_status = 'delivered' AND CAST(p.order_purchase_timestamp AS DATE) <= DATE '2018-10-31'
), e AS (
  SELECT a.person, b.d IS NOT NULL AS returned, date_diff('day', a.d, coalesce(b.d, DATE '2018-10-31')) AS day
  FROM (SELECT * FROM p WHERE k = 1) a LEFT JOIN (SELECT * FROM p WHERE k = 2) b USING (person)
), r AS (
  SELECT day, count(*) AS n_returned, (SELECT count(*) FROM e x WHERE x.day >= e.day) AS n_at_risk
  FROM e WHERE returned GROUP BY day
)
SELECT CAST(day AS INTEGER) AS day, n_at_risk, n_returned,
       100 * (1 - product(1 - n_returned / n_at_risk) OVER (ORDER BY day)) AS returned_pct
FROM r
"""
