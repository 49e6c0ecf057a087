"""Every person's months with purchases, kept current batch by batch.

A year of a person is one number with a bit per month, and batches are merged by
a bitwise or. So the order of batches, repeated purchases and repeated batches
make no difference, and retention is counted from a few bytes per person instead
of all purchases ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import pct
from churnscope.streaming.buckets import BucketTable

ID = "customer_unique_id"
SCHEMA = f"{ID} string, year int, months int"


def history(spark: SparkSession, state_dir: str) -> BucketTable:
    return BucketTable(spark, f"{state_dir.rstrip('/')}/active-months", SCHEMA, ID)


def merge_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ID, "year").agg(F.bit_or("months").alias("months"))


def add_purchases(spark: SparkSession, state_dir: str, batch: str, purchases: DataFrame, shoppers: DataFrame) -> bool:
    """Enter the delivered purchases of a batch; False if a batch of this name was entered before."""
    at = F.col("order_purchase_timestamp")
    bought = purchases.filter((F.col("order_status") == "delivered") & at.isNotNull()).select("customer_id", at.alias("at"))
    rows = bought.join(shoppers.select("customer_id", ID), "customer_id").select(
        ID, F.year("at").alias("year"), F.expr("shiftleft(1, month(at) - 1)").alias("months")
    )
    return history(spark, state_dir).merge(batch, merge_months(rows), merge_months)


def month_numbers(rows: DataFrame) -> DataFrame:
    """Per person the ascending numbers (12 * year + month - 1) of the active months."""
    in_year = F.filter(F.sequence(F.lit(0), F.lit(11)), lambda m: F.expr("months").bitwiseAND(F.call_function("shiftleft", F.lit(1), m)) != 0)
    numbers = F.transform(in_year, lambda m: F.col("year") * 12 + m)
    return rows.select(ID, numbers.alias("_in_year")).groupBy(ID).agg(F.array_sort(F.flatten(F.collect_list("_in_year"))).alias("numbers"))


def first_day(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def person_months(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per person: the active months, the longest unbroken succession of them and the longest pause between two."""
    persons = month_numbers(history(spark, state_dir).read())
    start = F.struct(F.element_at("numbers", 1).alias("last"), F.lit(1).alias("run"), F.lit(1).alias("longest"), F.lit(0).alias("pause"))

    def step(seen: Column, month: Column) -> Column:
        run = F.when(month == seen["last"] + 1, seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(
            month.alias("last"), run.alias("run"), F.greatest(seen["longest"], run).alias("longest"), F.greatest(seen["pause"], month - seen["last"] - 1).alias("pause")
        )

    persons = persons.withColumn("_seen", F.aggregate(F.slice("numbers", F.lit(2), F.size("numbers")), start, step))
    return persons.select(
        ID, F.transform("numbers", first_day).alias("active_months"), F.col("_seen.longest").alias("longest_run"), F.col("_seen.pause").alias("longest_pause")
    )


def retention(spark: SparkSession, state_dir: str) -> DataFrame:
    """Cohort retention counted from the history: cohort_month, months_since, cohort_size, active, retention_pct."""
    persons = month_numbers(history(spark, state_dir).read()).withColumn("cohort", F.element_at("numbers", 1))
    counts = persons.select("cohort", F.explode("numbers").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    sizes = counts.filter("cohort = month").select("cohort", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        first_day(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_size", "active",
        pct("active", "cohort_size").alias("retention_pct"),
    )


PERSON_MONTHS_SQL = """
WITH m AS (
  SELECT DISTINCT s.customer_unique_id, CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS month
  FROM purchases p JOIN shoppers s USING (customer_id) WHERE p.order_status = 'delivered'
), g AS (
  SELECT *, date_diff('month', lag(month) OVER w, month) - 1 AS pause,
         date_diff('month', DATE '1970-01-01', month) - row_number() OVER w AS run
  FROM m WINDOW w AS (PARTITION BY customer_unique_id ORDER BY month)
), r AS (SELECT customer_unique_id, run, count(*) AS n FROM g GROUP BY ALL)
SELECT customer_unique_id, list(month ORDER BY month) AS active_months,
       CAST((SELECT max(n) FROM r WHERE r.customer_unique_id = g.customer_unique_id) AS INTEGER) AS longest_run,
       CAST(coalesce(max(pause), 0) AS INTEGER) AS longest_pause
FROM g GROUP BY customer_unique_id
"""
