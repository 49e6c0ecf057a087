"""Churn model: feature matrix, split, class-weighted boosted trees, exact evaluation, tiers and explanations.

The model is a Spark ML pipeline (state indexer + one-hot encoder + vector
assembler + `GBTClassifier` with a weight column balancing the two labels).
It is fitted once per run and input folder, saved below the run's output
folder, and loaded from there by every later job of the same run. Splits and
folds are exact per label class: persons are ranked by a seeded hash with the
distributed ranking operator, so shares do not drift with sample noise and do
not depend on partitioning. All evaluation (AUC, ROC, sweeps) is exact and
distributed.
"""

from __future__ import annotations

import hashlib
import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import calendar_days, pct, ratio
from churnscope.operators.ranks import column_medians, exact_auc, exact_quantiles, roc_curve, running_totals
from churnscope.plans import base
from churnscope.plans.causal import with_state_group
from churnscope.plans.customers import category_breadth, with_payments_and_sellers
from churnscope.sources.storage import input_key, is_complete, materialize, read_or_write, run_dir, sized_shuffles, staged
from churnscope.sources.tables import TABLE_NAMES, MarketTables, load_tables

ID = "customer_unique_id"
LABEL = "churn_label"
FEATURES = [
    "order_count", "total_spent", "avg_review", "late_rate", "avg_delay_days", "unique_categories",
    "high_satisfaction", "avg_installments", "credit_card_rate", "n_sellers", "avg_freight",
]
DRIVERS = [*FEATURES, "state_group"]
# Columns that encode the label window (recency and the last purchase as epoch days): never features.
SUSPECTS = ["days_since_last", "last_purchase"]
THRESHOLDS = [round(0.30 + 0.05 * i, 2) for i in range(9)]
# Day zero for epoch-day columns; differences from it need no session time zone.
EPOCH = "1970-01-01 00:00:00"
# Risk tiers by churn probability: (name, order, lower bound exclusive, upper bound inclusive, intervention).
TIERS = (
    ("low", 1, None, 0.5, "routine newsletter"),
    ("medium", 2, 0.5, 0.7, "personalised recommendation"),
    ("high", 3, 0.7, 0.9, "targeted coupon"),
    ("critical", 4, 0.9, 1.0, "service call and recovery offer"),
)
GBT_PARAMS = dict(
    maxIter=80, maxDepth=2, stepSize=0.05, subsamplingRate=0.7, minInstancesPerNode=100, featureSubsetStrategy="all", seed=42
)
# Rows that fits keep in memory for each core, about 150 bytes each.
FIT_ROWS_PER_CORE = 3_000_000


# ------------------------------------------------------------------ features


def nan_to_null(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def present(c: str) -> F.Column:
    """Not null and not NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def joined_features(t: MarketTables) -> DataFrame:
    """Customer features joined with category breadth and payment/seller features."""
    persons = base.customer_features(t).join(category_breadth(t), ID, "left")
    persons = persons.withColumn("unique_categories", F.coalesce("unique_categories", F.lit(0)).cast("bigint"))
    return with_payments_and_sellers(persons, t)


def person_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined features of everyone in the input folder, written once per run."""
    with sized_shuffles(spark, data_dir, TABLE_NAMES), base.delivered_at_hand(load_tables(spark, data_dir)) as t:
        return staged(spark, "persons", data_dir, lambda: joined_features(t))


def raw_feature_frame(persons: DataFrame) -> DataFrame:
    """Feature rows before imputation, with the state group."""
    return with_state_group(persons, "state_group").select(
        ID,
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("total_spent").cast("double").alias("total_spent"),
        "avg_review",
        "late_rate",
        "avg_delay_days",
        "unique_categories",
        (F.col("avg_review") >= 4).cast("int").alias("high_satisfaction"),
        "avg_installments",
        "credit_card_rate",
        "n_sellers",
        "avg_freight",
        "state_group",
        F.col("churn_label").cast("int").alias(LABEL),
        "days_since_last",
        "first_purchase",
        "last_purchase",
    )


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed feature rows (medians exact, from the distributed quantile operator) plus suspect columns."""
    return impute(raw_feature_frame(person_frame(spark, data_dir)))


def impute(raw: DataFrame) -> DataFrame:
    """Fill missing feature values: neutral constants, or the exact median for installments and freight."""
    med = materialize(column_medians(raw, ["avg_installments", "avg_freight"])).select(  # one row
        F.col("_med_avg_installments").alias("_m_inst"), F.col("_med_avg_freight").alias("_m_frt")
    )
    return raw.crossJoin(F.broadcast(med)).select(
        ID,
        "order_count",
        "total_spent",
        F.coalesce(nan_to_null("avg_review"), F.lit(3.0)).alias("avg_review"),
        "late_rate",
        "avg_delay_days",
        F.coalesce(F.col("unique_categories"), F.lit(1)).cast("bigint").alias("unique_categories"),
        "high_satisfaction",
        F.coalesce(nan_to_null("avg_installments"), F.col("_m_inst")).alias("avg_installments"),
        F.coalesce(nan_to_null("credit_card_rate"), F.lit(0.0)).alias("credit_card_rate"),
        F.coalesce(F.col("n_sellers"), F.lit(0)).cast("bigint").alias("n_sellers"),
        F.coalesce(nan_to_null("avg_freight"), F.col("_m_frt")).alias("avg_freight"),
        "state_group",
        LABEL,
        "days_since_last",
        calendar_days(F.lit(EPOCH), "last_purchase").cast("double").alias("last_purchase"),  # epoch days
        "first_purchase",
    )


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: eleven imputed numeric features, the state group and the churn label.

    Read from the run's staged feature table, so the model jobs that follow
    reuse it instead of rebuilding the features.
    """
    return staged_features(spark, data_dir).select(ID, *FEATURES, "state_group", LABEL)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of non-null (and non-NaN) values per feature column before imputation (one aggregation)."""
    raw = raw_feature_frame(person_frame(spark, data_dir))
    one = raw.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(present(c)).alias(f"_c_{c}") for c in FEATURES])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").cast("bigint").alias("n_rows"),
            F.col(f"_c_{c}").cast("bigint").alias("n_non_null"),
            pct(f"_c_{c}", "_n").alias("coverage_pct"),
        )
        for c in FEATURES
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# ------------------------------------------------------------------ split and folds


SPLIT_SEED = 42


def class_positions(df: DataFrame, seed: int) -> DataFrame:
    """Add `_cpos` (0-based position within the label class in seeded-hash order) and `_cn` (class size)."""
    keyed = df.withColumn("_h", F.xxhash64(F.col(ID), F.lit(seed)))
    ranked = running_totals(keyed, [LABEL, "_h", ID])
    sizes = ranked.groupBy(LABEL).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cn"))
    return ranked.join(F.broadcast(sizes), LABEL).withColumn("_cpos", F.col("_pos") - F.col("_first"))


def assign_split(df: DataFrame, test_share: float = 0.25, seed: int = SPLIT_SEED, temporal: bool = False) -> DataFrame:
    """Add `split` ('train'/'test'): exact stratified shares, or the latest first purchases when temporal."""
    if temporal:
        # Whole days, so persons first seen on one date stay on one side.
        epoch = F.datediff(F.to_date("first_purchase"), F.to_date(F.lit(EPOCH))).cast("double")
        cut = exact_quantiles(df.withColumn("_fp", epoch), "_fp", [1.0 - test_share], ["_cut"])
        return df.crossJoin(F.broadcast(cut)).withColumn(
            "split", F.when(epoch >= F.col("_cut"), "test").otherwise("train")
        ).drop("_cut")
    keyed = df.filter(F.col(LABEL).isNotNull()).withColumn("_h", F.xxhash64(F.col(ID), F.lit(seed)))
    last = last_test_person(keyed, test_share, seed)
    same = (F.col("_h") == F.col("_last_h")) & (F.col(ID).isNull() | (F.col(ID) <= F.col("_last_id")))
    split = keyed.join(F.broadcast(last), LABEL, "left").withColumn(
        "split", F.when((F.col("_h") < F.col("_last_h")) | same, "test").otherwise("train")
    )
    # Boosted trees draw their samples by the order of rows, so it is fixed here.
    return split.orderBy(LABEL, "_h", ID).drop("_h", "_last_h", "_last_id")


def last_test_person(keyed: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Per label the person up to whom, in seeded-hash order, the test share reaches (`_last_h`, `_last_id`).

    Counts over ranges of the hash tell in which range that person lies, so
    only the few persons of this range are ranked.
    """
    keyed = keyed.select(LABEL, ID, "_h", F.shiftright("_h", 52).alias("_range"))  # 4096 ranges
    upto = Window.partitionBy(LABEL).orderBy("_range")
    ranges = keyed.groupBy(LABEL, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        LABEL, "_range", "_n", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"),
        F.round(F.sum("_n").over(Window.partitionBy(LABEL)) * F.lit(test_share)).alias("_n_test"),
    )
    reached = ranges.filter((F.col("_before") < F.col("_n_test")) & (F.col("_n_test") <= F.col("_before") + F.col("_n"))).drop("_n")
    near = class_positions(keyed.join(F.broadcast(reached), [LABEL, "_range"]), seed)
    return near.filter(F.col("_before") + F.col("_cpos") + 1 == F.col("_n_test")).select(
        LABEL, F.col("_h").alias("_last_h"), F.col(ID).alias("_last_id")
    )


def churn_train_test_split(spark: SparkSession, data_dir: str, temporal: bool = False, seed: int = SPLIT_SEED) -> DataFrame:
    """Stratified 75/25 train/test assignment of persons (or temporal by first purchase)."""
    staged = staged_features(spark, data_dir)
    if not temporal and seed == SPLIT_SEED:
        return staged.select(ID, LABEL, "split")
    return assign_split(staged.drop("split"), seed=seed, temporal=temporal).select(ID, LABEL, "split")


# ------------------------------------------------------------------ model


def class_weights(df: DataFrame) -> dict[int, float]:
    """Weights n / (2 n_c) that balance the two labels (two rows reach the driver)."""
    counts = {int(r[LABEL]): int(r["count"]) for r in df.groupBy(LABEL).count().collect()}
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items() if k}


def pipeline(features: list[str], params: dict | None = None) -> Pipeline:
    gbt = GBTClassifier(featuresCol="_features", labelCol=LABEL, weightCol="_w", **(params or GBT_PARAMS))
    return Pipeline(
        stages=[
            StringIndexer(inputCol="state_group", outputCol="_state_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_state_idx"], outputCols=["_state_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(features) + ["_state_vec"], outputCol="_features", handleInvalid="keep"),
            gbt,
        ]
    )


def with_weights(df: DataFrame, weights: dict[int, float]) -> DataFrame:
    w = F.lit(1.0)
    expr = None
    for c, v in weights.items():
        expr = F.when(F.col(LABEL) == c, F.lit(v)) if expr is None else expr.when(F.col(LABEL) == c, F.lit(v))
    return df.withColumn("_w", expr.otherwise(w) if expr is not None else w)


def fit_model(train: DataFrame, features: list[str] = FEATURES, params: dict | None = None) -> PipelineModel:
    return pipeline(features, params).fit(with_weights(train, class_weights(train)))


def probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows: adds `churn_prob` = P(label = 1) (native expression on the probability vector)."""
    out = model.transform(df).withColumn("churn_prob", vector_to_array(F.col("probability"))[1])
    return out.drop("_state_idx", "_state_vec", "_features", "rawPrediction", "probability", "prediction")


def model_path(spark: SparkSession, data_dir: str, tag: str = "churn_gbt") -> str:
    key = hashlib.sha1(f"{input_key(spark, data_dir)}|{sorted(GBT_PARAMS.items())}".encode()).hexdigest()[:12]
    return f"{run_dir(spark)}/models/{tag}-{key}"


def staged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed feature rows with the stratified split, written once per run and read back.

    The person features are written before the medians and the split are
    computed, so the feature pipeline over the purchase tables runs once; the
    model fit, model card, scoring pass, folds and leakage audit all read the
    written table.
    """
    path = f"{run_dir(spark)}/stages/churn_features-{input_key(spark, data_dir)}"
    if is_complete(spark, path):
        return spark.read.parquet(path)
    return read_or_write(spark, path, lambda: assign_split(feature_frame(spark, data_dir)))


def fit_or_load(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The run's churn model for `data_dir`: loaded when this run already finished it, else fitted on the train split and saved."""
    path = model_path(spark, data_dir)
    # The card is written only after the model was saved whole, so it marks a finished model.
    if is_complete(spark, path + "-card"):
        return PipelineModel.load(path), path
    split = staged_features(spark, data_dir)
    model = fit_model(split.filter(F.col("split") == "train"))
    model.write().overwrite().save(path)
    write_model_card(spark, model, split, path)
    return model, path


def scored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with label, split, features and churn probability.

    Written once per run as a stage table beside the model and read back by
    every report, so the feature pipeline and the scoring pass run once.
    """
    model, path = fit_or_load(spark, data_dir)
    split = staged_features(spark, data_dir)
    return read_or_write(spark, path + "-scores", lambda: probability(model, with_weights(split, {})).drop("_w"))


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse this run's) class-weighted boosted-tree churn model and score every person."""
    return scored_frame(spark, data_dir).select(ID, LABEL, "split", "churn_prob")


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_frame(spark, data_dir).filter(F.col("split") == "test").select(ID, LABEL, "churn_prob")


# ------------------------------------------------------------------ evaluation


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of test-split churn scores, ties counted half."""
    return exact_auc(test_scores(spark, data_dir), "churn_prob", LABEL)


def confusion(df: DataFrame, thr) -> list:
    pred = F.col("churn_prob") >= thr
    y = F.col(LABEL) == 1
    return [
        F.count_if(pred & y).cast("bigint").alias("tp"),
        F.count_if(pred & ~y).cast("bigint").alias("fp"),
        F.count_if(~pred & y).cast("bigint").alias("fn"),
        F.count_if(~pred & ~y).cast("bigint").alias("tn"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    p = ratio("tp", F.col("tp") + F.col("fp"))
    r = ratio("tp", F.col("tp") + F.col("fn"))
    return df.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def sweep(scores: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Confusion counts and rates per threshold: one explode of a fixed threshold list, one aggregation."""
    thr = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    g = scores.select("churn_prob", LABEL, thr).groupBy("threshold").agg(*confusion(scores, F.col("threshold")))
    g = _rates(g)
    best = F.max_by(F.col("threshold"), F.struct(F.coalesce(F.col("f1"), F.lit(-1.0)), -F.col("threshold"))).over(Window.partitionBy())
    return g.withColumn("is_best", F.col("threshold") == best)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.30..0.70; the best-F1 threshold flagged (ties to the smallest)."""
    return sweep(test_scores(spark, data_dir)).select("threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "is_best")


def classification_report(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Accuracy, precision, recall, F1 and confusion counts at one threshold (default: best-F1 of the sweep)."""
    s = test_scores(spark, data_dir)
    if threshold is None:
        thr = sweep(s).filter("is_best").select(F.col("threshold").alias("_t"))
    else:
        thr = spark.createDataFrame([(float(threshold),)], "_t double")
    g = s.crossJoin(F.broadcast(thr)).groupBy("_t").agg(*confusion(s, F.col("_t")))
    g = _rates(g).withColumn("accuracy", ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
    return g.select(F.col("_t").alias("threshold"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the test split: one point per distinct score plus the (0, 0) start."""
    return roc_curve(test_scores(spark, data_dir), "churn_prob", LABEL)


def tier_of(p) -> F.Column:
    expr = None
    for name, _, lo, hi, _ in TIERS:
        cond = p <= hi if lo is None else (p > lo) & (p <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def risk_tier_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored person with risk tier and the tier's intervention."""
    s = scored_frame(spark, data_dir)
    text = F.create_map(*[x for name, _, _, _, action in TIERS for x in (F.lit(name), F.lit(action))])
    return s.select(ID, LABEL, "churn_prob", tier_of(F.col("churn_prob")).alias("tier")).withColumn("intervention", text[F.col("tier")])


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per churn-risk tier with mean probability and true churn share; empty tiers keep a zero row."""
    s = risk_tier_assignments(spark, data_dir)
    g = s.groupBy("tier").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("churn_prob").alias("mean_prob"), (F.avg(F.col(LABEL).cast("double")) * 100).alias("true_churn_pct")
    )
    tiers = spark.createDataFrame([(n, o) for n, o, _, _, _ in TIERS], "tier string, tier_order int")
    j = F.broadcast(tiers).join(g, "tier", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select(
        "tier", "tier_order", n.alias("n_customers"), pct(n, F.sum(n).over(Window.partitionBy())).alias("pct"), "mean_prob", "true_churn_pct"
    )


def top_risk_frame(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    s = scored_frame(spark, data_dir).select(ID, LABEL, "churn_prob")
    top = s.orderBy(F.col("churn_prob").desc(), F.col(ID)).limit(k)
    cf = person_frame(spark, data_dir).select(ID, "order_count", "total_spent", "avg_review", "customer_state")
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("churn_prob").desc(), F.col(ID))))  # k rows
    profile = cf.join(F.broadcast(top.select(ID)), ID, "left_semi")
    return ranked.join(profile, ID, "left").select(
        F.col("rank").cast("int").alias("rank"), ID, "churn_prob", LABEL, "order_count", "total_spent", "avg_review", "customer_state"
    )


def top_risk_list(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k persons with highest churn probability (ties by id), with their profile."""
    return top_risk_frame(spark, data_dir, k)


def risk_list_profile(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """One-row profile of the top-risk list: true churn share, mean probability and orders/spend, tier counts."""
    t = top_risk_frame(spark, data_dir, k).withColumn("tier", tier_of(F.col("churn_prob")))
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.avg(F.col(LABEL).cast("double")) * 100).alias("true_churn_pct"),
        F.avg("churn_prob").alias("mean_prob"),
        F.avg(F.col("order_count").cast("double")).alias("mean_order_count"),
        F.avg(F.col("total_spent").cast("double")).alias("mean_total_spent"),
        *[F.count_if(F.col("tier") == name).cast("bigint").alias(f"n_{name}") for name in ("critical", "high", "medium", "low")],
    )


def watchlist_summary(spark: SparkSession, data_dir: str, k: int = 100, sample: int = 5) -> DataFrame:
    """Summary of the risk watch list by tier and overall, with the first ids of each group as a sample."""
    t = top_risk_frame(spark, data_dir, k).withColumn("tier", tier_of(F.col("churn_prob")))
    grp = F.coalesce(F.col("tier"), F.lit("all"))
    g = t.rollup("tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("churn_prob").alias("mean_prob"),
        (F.avg(F.col(LABEL).cast("double")) * 100).alias("true_churn_pct"),
        F.avg(F.col("order_count").cast("double")).alias("mean_order_count"),
        F.avg(F.col("total_spent").cast("double")).alias("mean_total_spent"),
        F.slice(F.array_sort(F.collect_list(F.struct("rank", ID))), 1, sample).alias("_s"),
    )
    # collect_list is bounded here: the watch list itself has k rows.
    return g.select(grp.alias("segment"), "n", "mean_prob", "true_churn_pct", "mean_order_count", "mean_total_spent",
                    F.transform("_s", lambda x: x[ID]).alias("sample_ids"))


def fit_tasks(rows: int, cores: int) -> int:
    """Tasks for each of the hundreds of short jobs of a boosted-tree fit: two a core, more only for very many rows."""
    return max(2 * cores, -(-rows // FIT_ROWS_PER_CORE))


def fits_at_once(rows: int, cores: int, most: int) -> int:
    """How many fits run side by side while each keeps its own copy of the rows in memory."""
    return max(1, min(most, FIT_ROWS_PER_CORE * cores // max(rows, 1)))


def churn_cv_auc(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7, parallelism: int | None = None) -> DataFrame:
    """Stratified k-fold cross-validated exact AUC of the churn classifier: one row per fold plus a summary row.

    The folds are fitted concurrently (`parallelism` driver threads), each
    submitting its own Spark jobs, so the cluster runs the small per-round jobs
    of several boosted-tree fits side by side. By default these are as many as
    memory holds, up to k.
    """
    f = class_positions(staged_features(spark, data_dir).drop("split"), seed)
    f = f.withColumn("fold", (F.pmod(F.col("_cpos"), F.lit(k)) + 1).cast("int")).drop("_h", "_pos", "_part", "_first", "_cn", "_cpos")
    f = f.persist()

    def fold_auc(i: int):
        model = fit_model(rows.filter(F.col("fold") != i))
        held = probability(model, with_weights(rows.filter(F.col("fold") == i), {}))
        return exact_auc(held, "churn_prob", LABEL).select(
            F.lit(i).alias("fold"), (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), F.col("auc").alias("fold_auc")
        ).first()

    try:
        n, cores = f.count(), spark.sparkContext.defaultParallelism
        rows = f.coalesce(fit_tasks(n, cores))
        with ThreadPoolExecutor(max_workers=parallelism or fits_at_once(n, cores, k)) as pool:
            parts = list(pool.map(fold_auc, range(1, k + 1)))
    finally:
        f.unpersist()
    aucs = [r["fold_auc"] for r in parts if r["fold_auc"] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    sd = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs)) if aucs else None
    rows = [(int(r["fold"]), int(r["n_rows"]), r["fold_auc"], None, None) for r in parts]
    rows.append((0, sum(int(r["n_rows"]) for r in parts), None, mean, sd))
    return spark.createDataFrame(rows, "fold int, n_rows bigint, fold_auc double, auc_mean double, auc_sd double")


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-column AUC (mirrored) of every feature and suspect column, plus test AUC with and without suspects."""
    split = staged_features(spark, data_dir)
    cols = FEATURES + SUSPECTS
    long = split.select(
        LABEL, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_r")
    ).select(LABEL, "_r.*")
    single = exact_auc(long, "v", LABEL, by="column_name").select(
        "column_name", F.greatest(F.col("auc"), F.lit(1.0) - F.col("auc")).alias("single_auc")
    )

    def test_auc(named):
        name, feats = named
        model = fit_model(split.filter(F.col("split") == "train"), feats)
        held = probability(model, with_weights(split.filter(F.col("split") == "test"), {}))
        return name, exact_auc(held, "churn_prob", LABEL).first()["auc"]

    # The two fits are independent: run them side by side from two driver threads.
    with ThreadPoolExecutor(max_workers=2) as pool:
        out = list(pool.map(test_auc, (("model_with_suspects", FEATURES + SUSPECTS), ("model_without_suspects", FEATURES))))
    models = spark.createDataFrame(out, "column_name string, single_auc double")
    return single.unionByName(models).withColumn("alarm", F.col("single_auc") >= 0.99)


# ------------------------------------------------------------------ explanations


def driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (person, feature): churn probability minus the one with a typical value in the feature's place.

    Typical is the median, for the state group the most frequent one. All
    substitutions are scored in one pass over persons x features rows.
    """
    model, _ = fit_or_load(spark, data_dir)
    s = scored_frame(spark, data_dir)
    typical = column_medians(s, FEATURES).crossJoin(s.agg(F.mode("state_group", deterministic=True).alias("_med_state_group")))
    rows = s.select(ID, *DRIVERS, F.col("churn_prob").alias("_p")).crossJoin(F.broadcast(typical))  # one row
    variants = rows.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in DRIVERS]))).withColumns(
        {c: F.when(F.col("feature") == c, F.col(f"_med_{c}")).otherwise(F.col(c)) for c in DRIVERS}
    )
    return probability(model, variants).select(ID, "feature", (F.col("_p") - F.col("churn_prob")).alias("effect"), F.col("_p").alias("churn_prob"))


def churn_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global churn drivers: mean absolute per-person attribution per feature, beside the trees' split importance."""
    a = driver_effects(spark, data_dir)
    g = a.groupBy("feature").agg(F.avg(F.abs("effect")).alias("mean_abs_effect"), F.avg("effect").alias("mean_effect"))
    model, _ = fit_or_load(spark, data_dir)
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(c, float(imp[i])) for i, c in enumerate(FEATURES)] + [("state_group", float(imp[len(FEATURES):].sum()))]
    tree = spark.createDataFrame(rows, "feature string, split_importance double")
    return g.join(F.broadcast(tree), "feature", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_abs_effect").desc(), F.col("feature")))  # one row per feature
    )


def per_customer_top_drivers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each scored person, the k features whose value pushes churn risk up most (largest positive effect)."""
    upward = F.when(F.col("effect") > 0, F.struct((-F.col("effect")).alias("_neg"), "feature", "effect"))
    # A person's rows lie in one task, so one short list per person is shuffled.
    g = driver_effects(spark, data_dir).groupBy(ID).agg(F.first("churn_prob").alias("churn_prob"), F.array_sort(F.collect_list(upward)).alias("_top"))
    cols = []
    for i in range(k):
        item = F.get("_top", F.lit(i))
        cols += [item["feature"].alias(f"driver_{i + 1}"), item["effect"].alias(f"driver_{i + 1}_effect")]
    return g.select(ID, "churn_prob", *cols)


def psi(ref: DataFrame, cur: DataFrame, cols: list[str], buckets: int = 10) -> DataFrame:
    """Population stability index of each column between two frames over reference-decile buckets: (feature, psi).

    All columns share one grouped quantile ranking of the reference rows and
    one aggregation over both frames (rows exploded to (feature, value, side)).
    """

    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])
        return df.select(F.explode(pairs).alias("_r")).select("_r.*").withColumn("_side", F.lit(side))

    ref_long = long(ref, "ref")
    names = [f"_q{i}" for i in range(1, buckets)]
    qs = exact_quantiles(ref_long, "v", [i / buckets for i in range(1, buckets)], names, by=["feature"])
    edges = F.array(*[F.col(n) for n in names])
    both = ref_long.unionByName(long(cur, "cur"))
    # One row of edges per feature: a bounded frame.
    b = both.join(F.broadcast(qs), "feature").groupBy(
        "feature", F.size(F.filter(edges, lambda e: e < F.col("v"))).alias("_b")
    ).agg(F.count_if(F.col("_side") == "ref").alias("_r"), F.count_if(F.col("_side") == "cur").alias("_c"))
    w = Window.partitionBy("feature")  # at most `buckets` rows per feature
    pr = F.greatest(F.col("_r") / F.sum("_r").over(w), F.lit(1e-6))
    pc = F.greatest(F.col("_c") / F.sum("_c").over(w), F.lit(1e-6))
    return b.select("feature", ((pc - pr) * F.log(pc / pr)).alias("_t")).groupBy("feature").agg(F.sum("_t").alias("psi"))


def churn_drift_report(spark: SparkSession, data_dir: str, threshold: float = 0.5, top_features: int = 3) -> DataFrame:
    """Reference period (earlier first purchases) vs new period (latest quarter of first purchases).

    Reports recall at `threshold`, the churn base rate and the PSI of the churn
    score and of the top model features, each with its alarm rule: recall unknown
    or below 0.85, base rate moving more than 5 points, PSI above 0.2. Recall is
    unknown while nobody of the new period can have churned yet;
    `drift.churn_drift_matured` compares periods whose outcomes are known.
    """
    s = assign_split(scored_frame(spark, data_dir).drop("split"), temporal=True)
    ref, cur = s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")

    def stats(d):
        return d.agg(
            ratio(F.count_if((F.col("churn_prob") >= threshold) & (F.col(LABEL) == 1)), F.count_if(F.col(LABEL) == 1)).alias("recall"),
            (F.avg(F.col(LABEL).cast("double")) * 100).alias("base_rate"),
        ).first()

    r, c = stats(ref), stats(cur)
    rows = [
        ("recall", r["recall"], c["recall"], None if r["recall"] is None or c["recall"] is None else c["recall"] - r["recall"],
         bool(c["recall"] is None or c["recall"] < 0.85)),
        ("base_rate_pct", r["base_rate"], c["base_rate"], None if r["base_rate"] is None or c["base_rate"] is None else c["base_rate"] - r["base_rate"],
         bool(r["base_rate"] is not None and c["base_rate"] is not None and abs(c["base_rate"] - r["base_rate"]) > 5.0)),
    ]
    model, _ = fit_or_load(spark, data_dir)
    imp = model.stages[-1].featureImportances.toArray()
    ranked = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], FEATURES[i]))[:top_features]
    top = [FEATURES[i] for i in ranked]
    # The score's own shift needs no label, so it still reads when the new period's labels cannot mature yet.
    shifts = {r["feature"]: r["psi"] for r in psi(ref, cur, ["churn_prob"] + top).collect()}  # one row per column
    for c in ["churn_prob"] + top:
        v = shifts.get(c)
        rows.append((f"psi_{c}", 0.0, v, v, bool(v is not None and v > 0.2)))
    return spark.createDataFrame(rows, "metric string, reference double, current double, change double, alarm boolean")


def write_model_card(spark: SparkSession, model: PipelineModel, split: DataFrame, path: str) -> dict:
    """Model card from the fitted objects: parameters, class weights, test metrics and features; saved beside the model."""
    gbt = model.stages[-1]
    params = {p.name: v for p, v in gbt.extractParamMap().items() if p.name in GBT_PARAMS or p.name in ("weightCol", "lossType", "maxBins")}
    weights = class_weights(split.filter(F.col("split") == "train"))
    held = probability(model, with_weights(split.filter(F.col("split") == "test"), {}))
    auc = exact_auc(held, "churn_prob", LABEL).first()
    card = {
        "model": "GBTClassifier",
        "trees": gbt.getNumTrees,
        "params": {k: (v if isinstance(v, (int, float, str, bool)) else str(v)) for k, v in params.items()},
        "class_weights": {str(k): v for k, v in weights.items()},
        "test_auc": auc["auc"],
        "test_positives": auc["n_pos"],
        "test_negatives": auc["n_neg"],
        "features": FEATURES + ["state_group (one-hot)"],
        "label": f"{LABEL}: no purchase within {base.DORMANCY_WINDOW} days before {base.REFERENCE_DATE}",
    }
    spark.createDataFrame([(json.dumps(card, sort_keys=True),)], "card string").coalesce(1).write.mode("overwrite").text(path + "-card")
    return card


def churn_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model card of this run's churn model as (section, key, value) rows."""
    _, path = fit_or_load(spark, data_dir)
    card = json.loads(spark.read.text(path + "-card").first()[0])
    rows = []
    for k, v in card.items():
        if isinstance(v, dict):
            rows += [(k, kk, json.dumps(vv)) for kk, vv in sorted(v.items())]
        elif isinstance(v, list):
            rows += [(k, str(i), str(x)) for i, x in enumerate(v)]
        else:
            rows.append(("summary", k, json.dumps(v)))
    return spark.createDataFrame(rows, "section string, key string, value string")
