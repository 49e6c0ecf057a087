"""Order-history views: acquisition cohorts, repurchase windows, monthly buyer mix and inter-purchase gaps.

Work per person is kept bounded where the semantics allow it: the months a
person is active in are bounded by the calendar, so cohort and buyer-mix steps
group by (person, month) with partial aggregation first. First and second
purchases come from two per-person minima (partial aggregation plus a
skew-handled join), not from sorting each person's history; consecutive-gap
reports number each history with the global ranking operator instead of a
per-person window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import calendar_days, month_start, months_between_starts, pct
from churnscope.operators.sequence import with_next_in_group
from churnscope.plans import base
from churnscope.plans.base import DORMANCY_WINDOW, REFERENCE_DATE
from churnscope.sources.tables import MarketTables, load_tables

REPURCHASE_WINDOWS = (30, 60, 90, 180, 365)
GAP_STAGES = ("1->2", "2->3", "3->4")
# Healthy monthly share bands (percent) of the four buyer classes: new, consecutive, short recall, deep wake.
MIX_BANDS = (("nurr", 30.0, 40.0), ("curr", 30.0, 100.0), ("rurr", 15.0, 25.0), ("surr", 0.0, 5.0))
MIX_CLASSES = ("nurr", "curr", "rurr", "surr")


def active_months(t: MarketTables) -> DataFrame:
    """(person, month, first_in_month) over delivered purchases; one row per active month."""
    p = base.person_purchases(t)
    return p.groupBy("customer_unique_id", month_start("ts").alias("month")).agg(F.min("ts").alias("first_in_month"))


def cohort_frame(t: MarketTables) -> DataFrame:
    """(cohort_month, months_since, cohort_size, active) for every offset with active persons."""
    am = active_months(t).select("customer_unique_id", "month")
    first = am.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    act = (
        am.join(first, "customer_unique_id")
        .withColumn("months_since", months_between_starts("cohort_month", "month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # cohort x offset rows are few; the cohort size is the offset-0 count.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return act.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        size.cast("bigint").alias("cohort_size"),
        F.col("active").cast("bigint").alias("active"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts: persons active in each month since their first purchase month."""
    c = cohort_frame(load_tables(spark, data_dir))
    return c.withColumn("retention_pct", pct("active", "cohort_size"))


def cohort_retention_matrix(spark: SparkSession, data_dir: str, max_offset: int = 12) -> DataFrame:
    """Cohort retention as one row per cohort with m0..m12; offsets past the data's last month are null."""
    t = load_tables(spark, data_dir)
    c = cohort_frame(t).withColumn("retention_pct", pct("active", "cohort_size"))
    last_month = base.person_purchases(t).agg(F.max(month_start("ts")).alias("_last_month"))
    wide = (
        c.filter(F.col("months_since") <= max_offset)
        .groupBy("cohort_month")
        .pivot("months_since", list(range(max_offset + 1)))
        .agg(F.first("retention_pct"))
    )
    sizes = c.filter(F.col("months_since") == 0).select("cohort_month", "cohort_size")
    j = wide.join(sizes, "cohort_month").crossJoin(F.broadcast(last_month))
    ms = []
    for k in range(max_offset + 1):
        beyond = F.add_months(F.col("cohort_month"), k) > F.col("_last_month")
        ms.append(F.when(beyond, F.lit(None).cast("double")).otherwise(F.coalesce(F.col(str(k)), F.lit(0.0))).alias(f"m{k}"))
    return j.select("cohort_month", "cohort_size", *ms)


def first_two(t: MarketTables) -> DataFrame:
    """Per person: first and second delivered purchase (by timestamp, order_id); second is null for one-time buyers.

    First purchases are taken out by a join on the purchase itself, and the
    second is the first of the rest, so no join gathers a person's purchases.
    """
    p = base.person_purchases(t).select("customer_unique_id", F.struct("ts", "order_id").alias("k"))
    first = p.groupBy("customer_unique_id").agg(F.min("k").alias("k"))
    rest = p.join(first, ["customer_unique_id", "k"], "left_anti")
    second = rest.groupBy("customer_unique_id").agg(F.min("k").alias("second"))
    return first.withColumnRenamed("k", "first").join(second, "customer_unique_id", "left")


def repurchase_window_curve(spark: SparkSession, data_dir: str, windows=REPURCHASE_WINDOWS) -> DataFrame:
    """Share of persons whose second purchase came within each window of their first (one aggregation)."""
    ft = first_two(load_tables(spark, data_dir))
    gap = calendar_days(F.col("first.ts"), F.col("second.ts"))
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col("second").isNotNull() & (gap <= w)).alias(f"_r{w}") for w in windows]
    one = ft.agg(*aggs)
    rows = [
        F.struct(
            F.lit(w).alias("window_days"),
            F.col("_n").cast("bigint").alias("n_customers"),
            F.col(f"_r{w}").cast("bigint").alias("n_retained"),
            pct(f"_r{w}", "_n").alias("retention_pct"),
            (F.lit(100.0) - pct(f"_r{w}", "_n")).alias("churn_pct"),
        )
        for w in windows
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def buyer_mix_frame(t: MarketTables) -> DataFrame:
    """Per (person, active month): first purchase in month, days since the previous active month's first, class."""
    am = active_months(t)
    # A person has at most one row per calendar month here, so each window partition is bounded by the calendar.
    prev = F.lag("first_in_month").over(Window.partitionBy("customer_unique_id").orderBy("month"))
    days = calendar_days(prev, F.col("first_in_month")).cast("int")
    cls = F.when(days.isNull(), "nurr").when(days <= 31, "curr").when(days <= 180, "rurr").otherwise("surr")
    return am.select("customer_unique_id", "month", "first_in_month", days.alias("days_since_prev"), cls.alias("buyer_class"))


def buyer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each person in each active month as new, consecutive, short-recall or deep-wake buyer."""
    return buyer_mix_frame(load_tables(spark, data_dir))


def buyer_mix_monthly_frame(t: MarketTables) -> DataFrame:
    bm = buyer_mix_frame(t)
    g = bm.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active"),
        *[F.count_if(F.col("buyer_class") == c).cast("bigint").alias(f"n_{c}") for c in MIX_CLASSES],
    )
    return g.select("month", "active", *[f"n_{c}" for c in MIX_CLASSES], *[pct(f"n_{c}", "active").alias(f"pct_{c}") for c in MIX_CLASSES])


def buyer_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shares of the four buyer classes among active persons."""
    return buyer_mix_monthly_frame(load_tables(spark, data_dir))


def buyer_mix_health(spark: SparkSession, data_dir: str, bands=MIX_BANDS) -> DataFrame:
    """Average monthly class shares against healthy bands, with deviation from band midpoints and the trend range."""
    m = buyer_mix_monthly_frame(load_tables(spark, data_dir))
    long = m.select(
        "month",
        F.explode(F.array(*[F.struct(F.lit(c).alias("buyer_class"), F.col(f"pct_{c}").alias("p")) for c in MIX_CLASSES])).alias("_r"),
    ).select("month", "_r.*")
    g = long.groupBy("buyer_class").agg(
        F.avg("p").alias("avg_pct"),
        F.max_by("p", "month").alias("last_pct"),
        F.min("p").alias("min_pct"),
        F.max("p").alias("max_pct"),
    )
    b = m.sparkSession.createDataFrame(list(bands), "buyer_class string, band_min double, band_max double")
    return F.broadcast(b).join(g, "buyer_class", "left").select(
        "buyer_class",
        "band_min",
        "band_max",
        "avg_pct",
        ((F.col("avg_pct") >= F.col("band_min")) & (F.col("avg_pct") <= F.col("band_max"))).alias("is_healthy"),
        (F.col("avg_pct") - (F.col("band_min") + F.col("band_max")) / 2).alias("deviation_pp"),
        "last_pct",
        "min_pct",
        "max_pct",
    )


def gaps_frame(t: MarketTables) -> DataFrame:
    """Every gap between consecutive delivered purchases of a person, with 1-based stage indices."""
    p = base.person_purchases(t).select("customer_unique_id", "order_id", "ts")
    seq = with_next_in_group(p, "customer_unique_id", ["ts", "order_id"], ["order_id", "ts"])
    gap = calendar_days("ts", "next_ts").cast("int")
    return seq.filter(F.col("next_order_id").isNotNull()).select(
        "customer_unique_id",
        F.col("idx").alias("from_idx"),
        (F.col("idx") + 1).cast("int").alias("to_idx"),
        F.col("order_id").alias("from_order_id"),
        F.col("next_order_id").alias("to_order_id"),
        gap.alias("gap_days"),
        (gap == 0).alias("same_day"),
        F.concat(F.col("idx").cast("string"), F.lit("->"), (F.col("idx") + 1).cast("string")).alias("stage"),
    )


def interorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap between a person's consecutive delivered purchases, with stage indices."""
    return gaps_frame(load_tables(spark, data_dir))


def stage_gap_stats(spark: SparkSession, data_dir: str, stages=GAP_STAGES) -> DataFrame:
    """Gap statistics per purchase-sequence stage; medians and p75 over gaps > 0 only."""
    g = gaps_frame(load_tables(spark, data_dir)).filter(F.col("stage").isin(*stages))
    d = F.col("gap_days")
    valid = d > 0
    vd = F.when(valid, d)
    agg = g.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.count_if(d == 0).cast("bigint").alias("n_same_day"),
        F.count_if(valid).cast("bigint").alias("n_valid"),
        # Gap days have a bounded domain, so exact percentiles keep a small buffer.
        F.percentile(vd, 0.5).alias("median_days"),
        F.percentile(vd, 0.75).alias("p75_days"),
        F.avg(vd.cast("double")).alias("mean_days"),
        F.max(vd).cast("int").alias("max_days"),
        pct(F.count_if(valid & (d <= 30)), F.count_if(valid)).alias("pct_le_30"),
        pct(F.count_if(valid & (d > 90)), F.count_if(valid)).alias("pct_gt_90"),
    )
    all_stages = g.sparkSession.createDataFrame([(s,) for s in stages], "stage string")
    return F.broadcast(all_stages).join(agg, "stage", "left").select(
        "stage",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_same_day", F.lit(0)).cast("bigint").alias("n_same_day"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        "median_days",
        "p75_days",
        "mean_days",
        "max_days",
        "pct_le_30",
        "pct_gt_90",
    )


def repeat_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time vs same-day-split-only vs true cross-day repeat buyers, with spend multiples.

    All gaps are 0 exactly when every purchase falls on one calendar date, so the
    class needs only the first and last purchase date per person, not the gaps.
    """
    t = load_tables(spark, data_dir)
    hist = base.person_purchases(t).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.to_date("ts")).alias("_d0"),
        F.max(F.to_date("ts")).alias("_d1"),
    )
    spend = base.delivered_orders(t, with_lines=True).groupBy("customer_unique_id").agg(F.sum("spend").alias("spend"))
    per = hist.join(spend, "customer_unique_id")
    cls = F.when(F.col("_n") == 1, "one_time").when(F.col("_d0") == F.col("_d1"), "same_day_only").otherwise("true_repeat")
    g = per.groupBy(cls.alias("repeat_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"), F.avg(F.col("spend").cast("double")).alias("avg_spend")
    )
    everything = Window.partitionBy()  # three rows
    n_all = F.sum("n_customers").over(everything)
    n_rep = F.sum(F.when(F.col("repeat_class") != "one_time", F.col("n_customers"))).over(everything)
    one_time = F.max(F.when(F.col("repeat_class") == "one_time", F.col("avg_spend"))).over(everything)
    return g.select(
        "repeat_class",
        "n_customers",
        pct("n_customers", n_all).alias("pct_of_all"),
        F.when(F.col("repeat_class") != "one_time", pct("n_customers", n_rep)).alias("pct_of_repeat"),
        "avg_spend",
        F.try_divide(F.col("avg_spend"), one_time).alias("spend_multiple"),
    )


def caliber_compare(spark: SparkSession, data_dir: str, ref_date: str = REFERENCE_DATE,
                    window: int = DORMANCY_WINDOW) -> DataFrame:
    """One row: dormancy churn, no-second-purchase-within-window share and the median valid gap."""
    t = load_tables(spark, data_dir)
    ft = first_two(t).withColumn("_gap", calendar_days(F.col("first.ts"), F.col("second.ts")))
    rec = base.person_recency(t, ref_date).select("customer_unique_id", "days_since_last")
    per = ft.join(rec, "customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        pct(F.count_if(F.col("days_since_last") > window), F.count(F.lit(1))).alias("dormant_pct"),
        (F.lit(100.0) - pct(F.count_if(F.col("second").isNotNull() & (F.col("_gap") <= window)), F.count(F.lit(1)))).alias(
            "no_second_180_pct"
        ),
    )
    med = gaps_frame(t).filter(F.col("gap_days") > 0).agg(F.percentile("gap_days", 0.5).alias("median_valid_gap_days"))
    return per.crossJoin(med).select(
        "n_customers",
        "dormant_pct",
        "no_second_180_pct",
        "median_valid_gap_days",
        (F.col("dormant_pct") - F.col("no_second_180_pct")).alias("gap_pp"),
    )


_BASE_CTE = """
WITH b AS (
  SELECT p.order_id, s.customer_unique_id, p.order_purchase_timestamp AS ts
  FROM purchases p JOIN shoppers s USING (customer_id)
  WHERE p.order_status = 'delivered' AND p.order_purchase_timestamp IS NOT NULL
), am AS (
  SELECT customer_unique_id, CAST(date_trunc('month', ts) AS DATE) AS month, min(ts) AS first_in_month
  FROM b GROUP BY 1, 2
), seq AS (
  SELECT customer_unique_id, order_id, ts,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS idx,
         lead(order_id) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS next_id,
         lead(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS next_ts
  FROM b
), gaps AS (
  SELECT customer_unique_id, CAST(idx AS INTEGER) AS from_idx, CAST(idx + 1 AS INTEGER) AS to_idx,
         order_id AS from_order_id, next_id AS to_order_id,
         CAST(date_diff('day', CAST(ts AS DATE), CAST(next_ts AS DATE)) AS INTEGER) AS gap_days,
         date_diff('day', CAST(ts AS DATE), CAST(next_ts AS DATE)) = 0 AS same_day,
         idx || '->' || (idx + 1) AS stage
  FROM seq WHERE next_id IS NOT NULL
), coh AS (
  SELECT am.customer_unique_id, am.month, f.cohort_month,
         CAST((year(am.month) - year(f.cohort_month)) * 12 + month(am.month) - month(f.cohort_month) AS INTEGER)
           AS months_since
  FROM am JOIN (SELECT customer_unique_id, min(month) AS cohort_month FROM am GROUP BY 1) f USING (customer_unique_id)
), cr AS (
  SELECT cohort_month, months_since, count(*) AS active FROM coh GROUP BY 1, 2
), cs AS (SELECT cohort_month, active AS cohort_size FROM cr WHERE months_since = 0),
bm AS (
  SELECT customer_unique_id, month, first_in_month,
         CAST(date_diff('day', CAST(lag(first_in_month) OVER w AS DATE), CAST(first_in_month AS DATE)) AS INTEGER)
           AS days_since_prev
  FROM am WINDOW w AS (PARTITION BY customer_unique_id ORDER BY month)
), bmc AS (
  SELECT *, CASE WHEN days_since_prev IS NULL THEN 'nurr' WHEN days_since_prev <= 31 THEN 'curr'
                 WHEN days_since_prev <= 180 THEN 'rurr' ELSE 'surr' END AS buyer_class FROM bm
), mon AS (
  SELECT month, count(*) AS active,
         count(*) FILTER (WHERE buyer_class = 'nurr') AS n_nurr, count(*) FILTER (WHERE buyer_class = 'curr') AS n_curr,
         count(*) FILTER (WHERE buyer_class = 'rurr') AS n_rurr, count(*) FILTER (WHERE buyer_class = 'surr') AS n_surr
  FROM bmc GROUP BY month
), ft AS (
  SELECT customer_unique_id, max(ts) FILTER (WHERE idx = 1) AS t1, max(ts) FILTER (WHERE idx = 2) AS t2
  FROM seq GROUP BY 1
)
"""

COHORT_RETENTION_SQL = _BASE_CTE + """
SELECT cr.cohort_month, cr.months_since, cs.cohort_size, cr.active, 100.0 * cr.active / cs.cohort_size AS retention_pct
FROM cr JOIN cs USING (cohort_month)
"""

COHORT_RETENTION_MATRIX_SQL = _BASE_CTE + """
, lm AS (SELECT max(month) AS last_month FROM am),
grid AS (SELECT cs.cohort_month, cs.cohort_size, k FROM cs, range(0, 13) t(k))
SELECT grid.cohort_month, grid.cohort_size,
""" + ",\n".join(
    f"  max(CASE WHEN k = {k} THEN CASE WHEN grid.cohort_month + INTERVAL {k} MONTH > lm.last_month THEN NULL "
    f"ELSE coalesce(100.0 * cr.active / grid.cohort_size, 0.0) END END) AS m{k}"
    for k in range(13)
) + """
FROM grid LEFT JOIN cr ON cr.cohort_month = grid.cohort_month AND cr.months_since = grid.k, lm
GROUP BY grid.cohort_month, grid.cohort_size
"""

REPURCHASE_WINDOW_CURVE_SQL = _BASE_CTE + """
SELECT CAST(w AS INTEGER) AS window_days, count(*) AS n_customers,
       count(*) FILTER (WHERE t2 IS NOT NULL AND date_diff('day', CAST(t1 AS DATE), CAST(t2 AS DATE)) <= w) AS n_retained,
       100.0 * count(*) FILTER (WHERE t2 IS NOT NULL AND date_diff('day', CAST(t1 AS DATE), CAST(t2 AS DATE)) <= w)
         / count(*) AS retention_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE t2 IS NOT NULL AND date_diff('day', CAST(t1 AS DATE), CAST(t2 AS DATE)) <= w)
         / count(*) AS churn_pct
FROM ft, (VALUES (30), (60), (90), (180), (365)) v(w) GROUP BY w
"""

BUYER_MIX_SQL = _BASE_CTE + "SELECT customer_unique_id, month, first_in_month, days_since_prev, buyer_class FROM bmc"

BUYER_MIX_MONTHLY_SQL = _BASE_CTE + """
SELECT month, active, n_nurr, n_curr, n_rurr, n_surr,
       100.0 * n_nurr / active AS pct_nurr, 100.0 * n_curr / active AS pct_curr,
       100.0 * n_rurr / active AS pct_rurr, 100.0 * n_surr / active AS pct_surr
FROM mon
"""

BUYER_MIX_HEALTH_SQL = _BASE_CTE + """
, lng AS (
  SELECT month, 'nurr' AS buyer_class, 100.0 * n_nurr / active AS p FROM mon
  UNION ALL SELECT month, 'curr', 100.0 * n_curr / active FROM mon
  UNION ALL SELECT month, 'rurr', 100.0 * n_rurr / active FROM mon
  UNION ALL SELECT month, 'surr', 100.0 * n_surr / active FROM mon
), bands AS (SELECT * FROM (VALUES ('nurr', 30.0, 40.0), ('curr', 30.0, 100.0), ('rurr', 15.0, 25.0), ('surr', 0.0, 5.0))
             t(buyer_class, band_min, band_max)),
g AS (SELECT buyer_class, avg(p) AS avg_pct, arg_max(p, month) AS last_pct, min(p) AS min_pct, max(p) AS max_pct
      FROM lng GROUP BY 1)
SELECT buyer_class, CAST(band_min AS DOUBLE) AS band_min, CAST(band_max AS DOUBLE) AS band_max, avg_pct,
       avg_pct BETWEEN band_min AND band_max AS is_healthy, avg_pct - (band_min + band_max) / 2 AS deviation_pp,
       last_pct, min_pct, max_pct
FROM bands LEFT JOIN g USING (buyer_class)
"""

INTERORDER_GAPS_SQL = _BASE_CTE + "SELECT * FROM gaps"

STAGE_GAP_STATS_SQL = _BASE_CTE + """
, st AS (SELECT * FROM (VALUES ('1->2'), ('2->3'), ('3->4')) t(stage))
SELECT st.stage, count(g.stage) AS n_pairs, count(*) FILTER (WHERE gap_days = 0) AS n_same_day,
       count(*) FILTER (WHERE gap_days > 0) AS n_valid,
       quantile_cont(gap_days, 0.5) FILTER (WHERE gap_days > 0) AS median_days,
       quantile_cont(gap_days, 0.75) FILTER (WHERE gap_days > 0) AS p75_days,
       avg(gap_days) FILTER (WHERE gap_days > 0) AS mean_days,
       max(gap_days) FILTER (WHERE gap_days > 0) AS max_days,
       100.0 * count(*) FILTER (WHERE gap_days > 0 AND gap_days <= 30) / nullif(count(*) FILTER (WHERE gap_days > 0), 0)
         AS pct_le_30,
       100.0 * count(*) FILTER (WHERE gap_days > 90) / nullif(count(*) FILTER (WHERE gap_days > 0), 0) AS pct_gt_90
FROM st LEFT JOIN gaps g USING (stage) GROUP BY st.stage
"""

REPEAT_SPLIT_SQL = _BASE_CTE + """
, sp AS (SELECT order_id, sum(price) AS spend FROM purchase_lines GROUP BY order_id),
per AS (
  SELECT b.customer_unique_id, count(*) AS n, max(g.mx) AS mx
  FROM b LEFT JOIN (SELECT customer_unique_id, max(gap_days) AS mx FROM gaps GROUP BY 1) g USING (customer_unique_id)
  GROUP BY 1
), spend AS (SELECT customer_unique_id, sum(spend) AS spend FROM b JOIN sp USING (order_id) GROUP BY 1),
c AS (
  SELECT CASE WHEN n = 1 THEN 'one_time' WHEN mx = 0 THEN 'same_day_only' ELSE 'true_repeat' END AS repeat_class,
         CAST(spend AS DOUBLE) AS spend
  FROM per JOIN spend USING (customer_unique_id)
), g AS (SELECT repeat_class, count(*) AS n_customers, avg(spend) AS avg_spend FROM c GROUP BY 1)
SELECT repeat_class, n_customers, 100.0 * n_customers / sum(n_customers) OVER () AS pct_of_all,
       CASE WHEN repeat_class = 'one_time' THEN NULL
            ELSE 100.0 * n_customers / sum(n_customers) FILTER (WHERE repeat_class <> 'one_time') OVER () END
         AS pct_of_repeat,
       avg_spend, avg_spend / max(avg_spend) FILTER (WHERE repeat_class = 'one_time') OVER () AS spend_multiple
FROM g
"""

CALIBER_COMPARE_SQL = _BASE_CTE + """
, rec AS (SELECT customer_unique_id, date_diff('day', CAST(max(ts) AS DATE), DATE '2018-10-31') AS d FROM b GROUP BY 1),
one AS (
  SELECT count(*) AS n_customers, 100.0 * count(*) FILTER (WHERE d > 180) / count(*) AS dormant_pct,
         100.0 - 100.0 * count(*) FILTER (WHERE t2 IS NOT NULL
                 AND date_diff('day', CAST(t1 AS DATE), CAST(t2 AS DATE)) <= 180) / count(*) AS no_second_180_pct
  FROM ft JOIN rec USING (customer_unique_id)
)
SELECT n_customers, dormant_pct, no_second_180_pct,
       (SELECT quantile_cont(gap_days, 0.5) FROM gaps WHERE gap_days > 0) AS median_valid_gap_days,
       dormant_pct - no_second_180_pct AS gap_pp
FROM one
"""
