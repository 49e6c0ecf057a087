"""Raw-table jobs: typed stage load with quarantine, rule-based validation and exact de-duplication.

Each job writes its tables below an output folder (overwrite, so a re-run with
the same input writes the same tables) and returns a small report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import pct
from churnscope.sources.storage import input_key, write_stage
from churnscope.sources.tables import KEYS, SCHEMAS, TABLE_NAMES, read_table

KEY_RULES = ("duplicate_order_id", "orphan_customer", "orphan_order", "orphan_product")
DEDUPE_TABLES = ("purchase_payments", "purchase_reviews", "zip_geo")


class ValidationFailure(RuntimeError):
    pass


def _declared(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def _typed(col: str, raw_type: T.DataType, want: T.DataType) -> Column:
    c = F.col(col)
    if raw_type == want:
        return c
    if isinstance(want, (T.TimestampNTZType, T.TimestampType)):
        text = c.cast("string")
        return F.coalesce(F.try_to_timestamp(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))).cast(want)
    return F.expr(f"try_cast(`{col}` AS {want.simpleString()})")


def load_base_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw table as stored, cast it to the declared types and write one stage table per source.

    Values that cannot be parsed become null. Rows whose key is null after that
    go to a quarantine table of their own, so a stage table holds usable rows
    only. Tables lie in `typed/<name>` and `quarantine/<name>` and are replaced
    when the job runs again. Counts come from the written tables, so rows_read
    = rows_written + rows_quarantined.
    """
    suffix = "" if out_dir is not None else f"-{input_key(spark, data_dir)}"
    report = []
    for name in TABLE_NAMES:
        raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        want = _declared(name)
        have = {f.name: f.dataType for f in raw.schema.fields}
        typed = raw.select(
            *[
                (_typed(f.name, have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in want.fields
            ]
        )
        no_key = F.lit(False)
        for key in KEYS[name]:
            no_key = no_key | F.col(key).isNull()
        counts = []
        for folder, rows in (("typed", typed.filter(~no_key)), ("quarantine", typed.filter(no_key))):
            path = write_stage(rows, f"{folder}{suffix}/{name}", out_dir)
            counts.append(spark.read.schema(want).parquet(path).count())
        report.append((name, sum(counts), *counts))
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def _rule(table: str, rule: str, n_rows: Column, n_bad: Column) -> Column:
    return F.struct(F.lit(table).alias("table"), F.lit(rule).alias("rule"), n_rows.cast("bigint").alias("n_rows"), n_bad.cast("bigint").alias("n_violations"))


def validation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per (table, rule); each table is scanned once, orphan checks are anti-joins."""
    p = read_table(spark, data_dir, "purchases")
    s = read_table(spark, data_dir, "shoppers").select("customer_id").distinct()
    lines = read_table(spark, data_dir, "purchase_lines")
    pay = read_table(spark, data_dir, "purchase_payments")
    rev = read_table(spark, data_dir, "purchase_reviews")
    prod = read_table(spark, data_dir, "products")
    order_ids = p.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    product_ids = prod.select("product_id").filter(F.col("product_id").isNotNull()).distinct()

    def orphans(df: DataFrame, key: str, ref: DataFrame) -> DataFrame:
        return df.filter(F.col(key).isNotNull()).join(ref, key, "left_anti").agg(F.count(F.lit(1)).alias("v"))

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    parts = []
    pa = p.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count("order_id") - F.count_distinct("order_id")).alias("dup"),
        F.count_if(F.col("order_delivered_carrier_date") < F.col("order_approved_at")).alias("cba"),
        F.count_if((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()).alias("dwd"),
    )
    pa = pa.crossJoin(orphans(p, "customer_id", s).withColumnRenamed("v", "orph"))
    parts.append(pa.select(F.explode(F.array(
        _rule("purchases", "duplicate_order_id", F.col("n"), F.col("dup")),
        _rule("purchases", "orphan_customer", F.col("n"), F.col("orph")),
        _rule("purchases", "carrier_before_approval", F.col("n"), F.col("cba")),
        _rule("purchases", "delivered_without_date", F.col("n"), F.col("dwd")),
    )).alias("_r")))
    la = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("price") <= 0).alias("np"))
    la = la.crossJoin(orphans(lines, "order_id", order_ids).withColumnRenamed("v", "oo")).crossJoin(
        orphans(lines, "product_id", product_ids).withColumnRenamed("v", "op")
    )
    parts.append(la.select(F.explode(F.array(
        _rule("purchase_lines", "orphan_order", F.col("n"), F.col("oo")),
        _rule("purchase_lines", "orphan_product", F.col("n"), F.col("op")),
        _rule("purchase_lines", "nonpositive_price", F.col("n"), F.col("np")),
    )).alias("_r")))
    ya = n(pay).crossJoin(orphans(pay, "order_id", order_ids).withColumnRenamed("v", "oo")).crossJoin(
        n(pay.dropDuplicates()).withColumnRenamed("n", "d")
    )
    parts.append(ya.select(F.explode(F.array(
        _rule("purchase_payments", "orphan_order", F.col("n"), F.col("oo")),
        _rule("purchase_payments", "exact_duplicate", F.col("n"), F.col("n") - F.col("d")),
    )).alias("_r")))
    ra = rev.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("review_score").between(1, 5)).alias("oor"))
    ra = ra.crossJoin(orphans(rev, "order_id", order_ids).withColumnRenamed("v", "oo")).crossJoin(
        n(rev.dropDuplicates()).withColumnRenamed("n", "d")
    )
    parts.append(ra.select(F.explode(F.array(
        _rule("purchase_reviews", "orphan_order", F.col("n"), F.col("oo")),
        _rule("purchase_reviews", "score_out_of_range", F.col("n"), F.col("oor")),
        _rule("purchase_reviews", "exact_duplicate", F.col("n"), F.col("n") - F.col("d")),
    )).alias("_r")))
    ka = prod.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("product_category_name").isNull()).alias("nc"))
    parts.append(ka.select(F.explode(F.array(_rule("products", "null_category", F.col("n"), F.col("nc")))).alias("_r")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("_r.*").withColumn("violation_pct", pct("n_violations", "n_rows"))


def validate_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, fail_on_key_rules: bool = False) -> DataFrame:
    """Write the validation report (violations per table and rule) and return it as read back."""
    path = write_stage(validation_frame(spark, data_dir), "validation_report", out_dir)
    report = spark.read.parquet(path)
    if fail_on_key_rules:
        bad = report.filter(F.col("rule").isin(*KEY_RULES) & (F.col("n_violations") > 0)).collect()  # at most one row per rule
        if bad:
            raise ValidationFailure(f"key rules violated: {[r.asDict() for r in bad]}")
    return report


def dedupe_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep exact repeated rows of payments, reviews and zip points once, write the cleaned tables, report losses.

    `dropDuplicates` aggregates map-side first, so even a group of copies that
    holds a third of a table collapses before the shuffle.
    """
    report = []
    for name in DEDUPE_TABLES:
        raw = read_table(spark, data_dir, name)
        path = write_stage(raw.dropDuplicates(), f"dedup/{name}", out_dir)
        rows_in, rows_out = raw.count(), spark.read.parquet(path).count()
        report.append((name, rows_in, rows_out, rows_in - rows_out))
    return spark.createDataFrame(report, "table string, rows_in bigint, rows_out bigint, removed bigint")


VALIDATE_RAW_TABLES_SQL = """
WITH s AS (SELECT DISTINCT customer_id FROM shoppers),
o AS (SELECT DISTINCT order_id FROM purchases WHERE order_id IS NOT NULL),
pr AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
r AS (
  SELECT 'purchases' AS "table", 'duplicate_order_id' AS rule, (SELECT count(*) FROM purchases) AS n_rows,
         (SELECT count(order_id) - count(DISTINCT order_id) FROM purchases) AS n_violations
  UNION ALL SELECT 'purchases', 'orphan_customer', (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM purchases p WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM s))
  UNION ALL SELECT 'purchases', 'carrier_before_approval', (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM purchases WHERE order_delivered_carrier_date < order_approved_at)
  UNION ALL SELECT 'purchases', 'delivered_without_date', (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM purchases WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
  UNION ALL SELECT 'purchase_lines', 'orphan_order', (SELECT count(*) FROM purchase_lines),
         (SELECT count(*) FROM purchase_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'purchase_lines', 'orphan_product', (SELECT count(*) FROM purchase_lines),
         (SELECT count(*) FROM purchase_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pr))
  UNION ALL SELECT 'purchase_lines', 'nonpositive_price', (SELECT count(*) FROM purchase_lines),
         (SELECT count(*) FROM purchase_lines WHERE price <= 0)
  UNION ALL SELECT 'purchase_payments', 'orphan_order', (SELECT count(*) FROM purchase_payments),
         (SELECT count(*) FROM purchase_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'purchase_payments', 'exact_duplicate', (SELECT count(*) FROM purchase_payments),
         (SELECT count(*) FROM purchase_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_payments))
  UNION ALL SELECT 'purchase_reviews', 'orphan_order', (SELECT count(*) FROM purchase_reviews),
         (SELECT count(*) FROM purchase_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'purchase_reviews', 'score_out_of_range', (SELECT count(*) FROM purchase_reviews),
         (SELECT count(*) FROM purchase_reviews WHERE NOT (review_score BETWEEN 1 AND 5))
  UNION ALL SELECT 'purchase_reviews', 'exact_duplicate', (SELECT count(*) FROM purchase_reviews),
         (SELECT count(*) FROM purchase_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_reviews))
  UNION ALL SELECT 'products', 'null_category', (SELECT count(*) FROM products),
         (SELECT count(*) FROM products WHERE product_category_name IS NULL)
)
SELECT "table", rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_violations AS BIGINT) AS n_violations,
       100.0 * n_violations / nullif(n_rows, 0) AS violation_pct
FROM r
"""

DEDUPE_RAW_TABLES_SQL = """
SELECT 'purchase_payments' AS "table", (SELECT count(*) FROM purchase_payments) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_payments)) AS rows_out
UNION ALL SELECT 'purchase_reviews', (SELECT count(*) FROM purchase_reviews),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_reviews))
UNION ALL SELECT 'zip_geo', (SELECT count(*) FROM zip_geo), (SELECT count(*) FROM (SELECT DISTINCT * FROM zip_geo))
"""

DEDUPE_RAW_TABLES_SQL = (
    "SELECT \"table\", rows_in, rows_out, rows_in - rows_out AS removed FROM (" + DEDUPE_RAW_TABLES_SQL + ")"
)

LOAD_BASE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"table\", (SELECT count(*) FROM {n}) AS rows_read, "
    f"(SELECT count(*) FROM {n} WHERE {' AND '.join(k + ' IS NOT NULL' for k in KEYS[n])}) AS rows_written, "
    f"(SELECT count(*) FROM {n} WHERE {' OR '.join(k + ' IS NULL' for k in KEYS[n])}) AS rows_quarantined"
    for n in TABLE_NAMES
)
