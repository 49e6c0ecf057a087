"""Quality gates as Spark jobs: churn-caliber reconciliation, language purity and the gate run.

A gate is a small table of checks (expected, actual, tolerance, passed). With
`fail=True` a failed check raises `GateFailure` after the whole table has been
computed, so a scheduled run stops with the full report in the message.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.ranks import roc_trapezoid_area
from churnscope.plans import base, cohorts, customers, decisions, journey, scoring
from churnscope.sources.storage import sized_shuffles
from churnscope.sources.tables import SCHEMAS, TABLE_NAMES, load_tables

# Unicode ranges scanned for by default: kana, CJK extension A, CJK unified ideographs, hangul syllables.
CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF))


class GateFailure(RuntimeError):
    pass


def _raise_on_failure(df: DataFrame, name: str, fail: bool) -> DataFrame:
    if fail:
        bad = [r.asDict() for r in df.filter(~F.coalesce(F.col("passed"), F.lit(False))).collect()]  # failed checks only
        if bad:
            raise GateFailure(f"{name}: {len(bad)} check(s) failed: {bad}")
    return df


def caliber_reconcile(spark: SparkSession, data_dir: str, tolerance_pp: float = 0.1, fail: bool = True) -> DataFrame:
    """The 180-day churn share three ways: dormancy table, feature-table label, model population; all must agree."""
    dorm = customers.dormancy_sensitivity(spark, data_dir).filter(F.col("window_days") == base.DORMANCY_WINDOW).select(
        F.col("churn_pct").alias("a")
    )
    label = base.customer_features(load_tables(spark, data_dir)).agg((F.avg(F.col("churn_label").cast("double")) * 100).alias("b"))
    model = scoring.feature_frame(spark, data_dir).agg((F.avg(F.col("churn_label").cast("double")) * 100).alias("c"))
    one = dorm.crossJoin(label).crossJoin(model)
    rows = F.array(
        F.struct(F.lit("dormancy_vs_label").alias("check"), F.col("a").alias("left_pct"), F.col("b").alias("right_pct")),
        F.struct(F.lit("label_vs_model_population").alias("check"), F.col("b").alias("left_pct"), F.col("c").alias("right_pct")),
    )
    out = one.select(F.explode(rows).alias("_r")).select("_r.*")
    out = out.withColumn("diff_pp", F.abs(F.col("left_pct") - F.col("right_pct"))).withColumn(
        "tolerance_pp", F.lit(float(tolerance_pp))
    ).withColumn("passed", F.coalesce(F.col("diff_pp") <= F.col("tolerance_pp"), F.lit(False)))
    out = out.cache()
    return _raise_on_failure(out, "caliber_reconcile", fail)


def script_pattern(ranges=CJK_RANGES) -> str:
    return "[" + "".join(f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in ranges) + "]"


def string_columns(name: str) -> list[str]:
    """String columns of a table, from its declared schema."""
    return [col for col, typ in re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[name]) if typ == "string"]


def language_purity_scan(spark: SparkSession, data_dir: str, ranges=CJK_RANGES) -> DataFrame:
    """Per (table, string column): rows, rows with a character in the unwanted ranges, and the smallest such value."""
    t = load_tables(spark, data_dir)
    pat = script_pattern(ranges)
    out = None
    for name in TABLE_NAMES:
        cols = string_columns(name)
        if not cols:
            continue
        df = t.table(name)
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_r")).select("_r.*")
        hit = F.coalesce(F.col("v").rlike(pat), F.lit(False))
        g = long.groupBy("column_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(hit).cast("bigint").alias("n_hits"),
            F.min(F.when(hit, F.col("v"))).alias("example"),
        ).select(F.lit(name).alias("table"), "column_name", "n_rows", "n_hits", "example")
        out = g if out is None else out.unionByName(g)
    return out


def gate_checks(spark: SparkSession, data_dir: str) -> list[tuple]:
    """One row (gate, check, expected, actual, tolerance, passed) per check."""
    checks: list[tuple] = []
    for r in caliber_reconcile(spark, data_dir, fail=False).collect():
        checks.append(("reconcile", r["check"], r["left_pct"], r["right_pct"], r["tolerance_pp"], bool(r["passed"])))
    funnel = [r["n_reached"] for r in journey.funnel_overall(spark, data_dir).orderBy("node_order").collect()]
    mono = all(a >= b for a, b in zip(funnel, funnel[1:]))
    checks.append(("invariant", "funnel_never_rises", float(funnel[0]) if funnel else None, float(funnel[-1]) if funnel else None, 0.0, mono))
    dorm = [r["n_churned"] for r in customers.dormancy_sensitivity(spark, data_dir).orderBy("window_days").collect()]
    checks.append(("invariant", "dormancy_never_rises", float(dorm[0]) if dorm else None, float(dorm[-1]) if dorm else None, 0.0,
                   all(a >= b for a, b in zip(dorm, dorm[1:]))))
    mix = cohorts.buyer_mix_monthly(spark, data_dir).agg(
        F.max(F.abs(F.col("pct_nurr") + F.col("pct_curr") + F.col("pct_rurr") + F.col("pct_surr") - 100.0)).alias("m")
    ).first()["m"]
    checks.append(("invariant", "buyer_class_shares_sum_to_100", 100.0, 100.0 + (mix or 0.0), 1e-9, mix is not None and mix <= 1e-9))
    auc = scoring.exact_roc_auc(spark, data_dir).first()["auc"]
    best = scoring.sweep(scoring.test_scores(spark, data_dir)).filter("is_best").first()
    cov = scoring.feature_coverage(spark, data_dir).agg(F.min("coverage_pct").alias("m")).first()["m"]
    checks.append(("target", "test_auc_at_least_0.60", 0.60, auc, 0.0, auc is not None and auc >= 0.60))
    checks.append(("target", "recall_at_best_threshold_at_least_0.80", 0.80, best["recall"] if best else None, 0.0,
                   bool(best and best["recall"] is not None and best["recall"] >= 0.80)))
    checks.append(("target", "feature_coverage_at_least_95pct", 95.0, cov, 0.0, cov is not None and cov >= 95.0))
    area = roc_trapezoid_area(scoring.test_scores(spark, data_dir), "churn_prob", scoring.LABEL).first()["area"]
    checks.append(("recompute", "auc_exact_equals_roc_trapezoid", auc, area, 1e-9, auc is not None and area is not None and abs(auc - area) <= 1e-9))
    bad_roi = decisions.scenario_frame(spark, data_dir).filter(
        F.col("net_roi").isNotNull() & (F.abs(F.col("net_roi") - (F.col("gmv_to_cost") - 1.0)) > 1e-9)
    ).count()
    checks.append(("recompute", "net_roi_equals_gmv_to_cost_minus_1", 0.0, float(bad_roi), 0.0, bad_roi == 0))
    return checks


def quality_gate_run(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Every published-figure gate: reconciliation, invariants, model targets and recomputation checks."""
    with sized_shuffles(spark, data_dir, TABLE_NAMES):
        checks = gate_checks(spark, data_dir)
    df = spark.createDataFrame(
        checks, "gate string, check string, expected double, actual double, tolerance double, passed boolean"
    )
    return _raise_on_failure(df, "quality_gate_run", fail)


def _purity_sql() -> str:
    pat = script_pattern()
    parts = []
    for name in TABLE_NAMES:
        for c in string_columns(name):
            parts.append(
                f"SELECT '{name}' AS \"table\", '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE regexp_matches({c}, '{pat}')) AS n_hits, "
                f"min({c}) FILTER (WHERE regexp_matches({c}, '{pat}')) AS example FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


LANGUAGE_PURITY_SCAN_SQL = _purity_sql()
