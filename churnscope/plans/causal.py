"""Causal estimates of late delivery and satisfaction on churn and repeat purchase.

All estimators run on the per-person causal base, written once per run (as is
the fitted propensity), so every estimator of a run reads the same rows.
Linear and logistic fits are aggregation passes (`operators.linear`);
propensity matching is the distributed nearest-neighbour join
(`operators.matching`). Refuters stack their simulations with a bounded
literal range and fit all of them in one grouped aggregation. Random draws
come from hashes of the person key and a seed, so they do not depend on
partitioning.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.operators.linear import (
    _solve,
    cross_products,
    iv_2sls as fit_iv,
    logistic_of,
    logit,
    ols,
    normal_two_sided_p,
)
from churnscope.operators.matching import nearest_match
from churnscope.operators.ranks import exact_quantiles, running_totals
from churnscope.plans import base
from churnscope.sources.storage import sized_shuffles, staged
from churnscope.sources.tables import TABLE_NAMES, MarketTables, load_tables

ID = "customer_unique_id"
OUTCOMES = ("Y_churn", "repeat", "high_satisfaction")
TOP_STATES = 10


def top_state_ranks(cf: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """The k states with most persons (ties by name) with their rank 0..k-1: a k-row frame, joined by broadcast."""
    counts = cf.groupBy("customer_state").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("customer_state")).limit(k)
    return top.select("customer_state", F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("customer_state"))).alias("_rank"))


def with_state_group(cf: DataFrame, name: str = "state_top10", k: int = TOP_STATES) -> DataFrame:
    """Add the state group (the state when among the k largest, else OTHER) and 0/1 indicators `_st_0.._st_{k-1}`."""
    ranks = top_state_ranks(cf, k)
    j = cf.join(F.broadcast(ranks), "customer_state", "left")
    j = j.withColumn(name, F.when(F.col("_rank").isNotNull(), F.col("customer_state")).otherwise(F.lit("OTHER")))
    for i in range(k):
        j = j.withColumn(f"_st_{i}", F.coalesce(F.col("_rank") == i + 1, F.lit(False)).cast("double"))
    return j.drop("_rank")


def causal_frame(t: MarketTables) -> tuple[DataFrame, list[str]]:
    """Causal base plus 0/1 indicator columns `_st_i` for the top-10 states (OTHER is the base level)."""
    # Written first, as the largest states are counted over the same persons.
    with sized_shuffles(t.spark, t.data_dir, TABLE_NAMES):
        persons = staged(t.spark, "customer_features", t.data_dir, lambda: base.customer_features(t))
    cf = with_state_group(persons)
    df = cf.select(
        ID,
        "customer_state",
        "order_count",
        "total_spent",
        "late_rate",
        "avg_delay_days",
        "avg_review",
        (F.col("late_rate") > 0.5).cast("int").alias("T_late"),
        F.col("churn_label").cast("int").alias("Y_churn"),
        (F.col("order_count") >= 2).cast("int").alias("repeat"),
        (F.col("avg_review") >= 4).cast("int").alias("high_satisfaction"),
        "state_top10",
        *[f"_st_{i}" for i in range(TOP_STATES)],
    )
    return df, [f"_st_{i}" for i in range(TOP_STATES)]


def staged_causal_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The causal base with state indicators, written once per run and read by every estimator."""
    frame = staged(spark, "causal_base", data_dir, lambda: causal_frame(load_tables(spark, data_dir))[0])
    return frame, [f"_st_{i}" for i in range(TOP_STATES)]


BASE_COLUMNS = [
    ID, "customer_state", "order_count", "total_spent", "late_rate", "avg_delay_days", "avg_review",
    "T_late", "Y_churn", "repeat", "high_satisfaction", "state_top10",
]


def causal_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person causal table: late-delivery treatment, churn and repeat outcomes, satisfaction, state group."""
    df, _ = causal_frame(load_tables(spark, data_dir))
    return df.select(*BASE_COLUMNS)


def treatment_arm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated (mostly late) vs control persons on covariates and outcomes."""
    df, _ = staged_causal_frame(spark, data_dir)
    cols = ["order_count", "total_spent", "avg_delay_days", "avg_review", "Y_churn", "repeat", "high_satisfaction"]
    return df.groupBy("T_late").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols],
    )


def propensity_covariates(dummies: list[str]) -> list[str]:
    return ["total_spent", "avg_review"] + dummies


def propensity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Causal base with the fitted propensity of T_late (logit on spend, review and state indicators).

    Fitted and written once per run, so matching, the doubly robust estimate
    and the score report all use one fit.
    """

    def build() -> DataFrame:
        df, dummies = staged_causal_frame(spark, data_dir)
        covs = propensity_covariates(dummies)
        fit = logit(df, "T_late", covs)
        return df.withColumn("_one", F.lit(1.0)).withColumn("propensity", logistic_of(["_one"] + covs, fit.coef)).drop("_one")

    return staged(spark, "propensity", data_dir, build)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: treatment flag and logistic propensity of late delivery."""
    return propensity_frame(spark, data_dir).select(ID, "T_late", "propensity")


def _matched(pf: DataFrame, treated_left: bool, outcomes=OUTCOMES) -> DataFrame:
    arm_l, arm_r = (1, 0) if treated_left else (0, 1)
    left = pf.filter(F.col("T_late") == arm_l).select(ID, "propensity", *outcomes)
    right = pf.filter(F.col("T_late") == arm_r).select(ID, "propensity", *outcomes)
    return nearest_match(left, right, "propensity", ID, ID, list(outcomes))


def psm_att(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity-matched effect on the treated of late delivery, per outcome, beside the raw gap."""
    pf = propensity_frame(spark, data_dir)
    m = _matched(pf, treated_left=True)
    att = m.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_treated"),
        *[F.avg((F.col(o) - F.col(f"m_{o}")).cast("double")).alias(f"att_{o}") for o in OUTCOMES],
    )
    raw = pf.agg(
        *[
            (F.avg(F.when(F.col("T_late") == 1, F.col(o).cast("double"))) - F.avg(F.when(F.col("T_late") == 0, F.col(o).cast("double")))).alias(
                f"raw_{o}"
            )
            for o in OUTCOMES
        ]
    )
    rows = [
        F.struct(F.lit(o).alias("outcome"), F.col("n_treated"), F.col(f"att_{o}").alias("att"), F.col(f"raw_{o}").alias("raw_gap"))
        for o in OUTCOMES
    ]
    return att.crossJoin(raw).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def psm_ate(spark: SparkSession, data_dir: str, outcome: str = "Y_churn") -> DataFrame:
    """Propensity-matched average effect on churn, matching treated to controls and controls to treated."""
    pf = propensity_frame(spark, data_dir)
    t_side = _matched(pf, True, [outcome]).agg(
        F.count(F.lit(1)).alias("n_t"), F.avg((F.col(outcome) - F.col(f"m_{outcome}")).cast("double")).alias("att")
    )
    c_side = _matched(pf, False, [outcome]).agg(
        F.count(F.lit(1)).alias("n_c"), F.avg((F.col(f"m_{outcome}") - F.col(outcome)).cast("double")).alias("atc")
    )
    r = t_side.crossJoin(c_side).first()
    n_t, n_c = int(r["n_t"]), int(r["n_c"])
    att, atc = r["att"], r["atc"]
    ate = (n_t * att + n_c * atc) / (n_t + n_c) if att is not None and atc is not None and n_t + n_c else None
    return spark.createDataFrame(
        [(n_t, n_c, att, atc, ate)], "n_treated bigint, n_control bigint, att double, atc double, ate double"
    )


def iv_2sls(spark: SparkSession, data_dir: str) -> DataFrame:
    """2SLS effect of late delivery on repeat, instrumented by average delay, with robust errors and first-stage F."""
    df, _ = staged_causal_frame(spark, data_dir)
    fit = fit_iv(df, "repeat", ["order_count", "total_spent"], "T_late", "avg_delay_days")
    i = fit.terms.index("T_late")
    coef, se = float(fit.coef[i]), float(fit.robust_se[i])
    t = coef / se if se > 0 else float("nan")
    return spark.createDataFrame(
        [(fit.n, coef, se, t, normal_two_sided_p(t) if math.isfinite(t) else None, fit.first_stage_f, bool(fit.first_stage_f > 10))],
        "n_rows bigint, coef_T_late double, robust_se double, t_stat double, p_value double, first_stage_f double, "
        "strong_instrument boolean",
    )


def _term_rows(spark: SparkSession, terms, cols, schema: str) -> DataFrame:
    rows = [tuple([term] + [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in vals]) for term, vals in zip(terms, zip(*cols))]
    return spark.createDataFrame(rows, schema)


def logit_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of repeat on high satisfaction, spend and delay: coefficients, errors, p and odds ratios."""
    df, _ = staged_causal_frame(spark, data_dir)
    fit = logit(df, "repeat", ["high_satisfaction", "total_spent", "avg_delay_days"])
    odds = [math.exp(c) if c < 700 else float("inf") for c in fit.coef]
    return _term_rows(
        spark,
        fit.terms,
        [fit.coef, fit.std_err, fit.z, fit.p, odds],
        "term string, coef double, std_err double, z double, p_value double, odds_ratio double",
    )


def ols_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of spend on standardised review, delay and order count for persons above the median spend."""
    df, _ = staged_causal_frame(spark, data_dir)
    med = exact_quantiles(df, "total_spent", [0.5], ["_med"])
    top = df.crossJoin(F.broadcast(med)).filter(F.col("total_spent").cast("double") > F.col("_med"))
    xs = ["avg_review", "avg_delay_days", "order_count"]
    st = top.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in xs], *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in xs]).first()
    z = top.select(
        F.col("total_spent").cast("double").alias("total_spent"),
        *[
            ((F.col(c).cast("double") - F.lit(st[f"m_{c}"] or 0.0)) / F.lit(st[f"s_{c}"] if st[f"s_{c}"] else float("nan"))).alias(c)
            for c in xs
        ],
    )
    fit = ols(z, "total_spent", xs)
    n = len(fit.terms)
    return _term_rows(
        spark,
        fit.terms,
        [fit.coef, fit.std_err, fit.t, fit.p, [fit.r2] * n, [fit.adj_r2] * n, [fit.f_stat] * n, [fit.f_p] * n],
        "term string, coef double, std_err double, t double, p_value double, r2 double, adj_r2 double, f_stat double, "
        "f_p_value double",
    ).withColumn("n_rows", F.lit(fit.n).cast("bigint"))


def log_value_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of ln(1 + spend) on review, delay and order count."""
    df, _ = staged_causal_frame(spark, data_dir)
    d = df.select(F.log1p(F.col("total_spent").cast("double")).alias("log_spend"), "avg_review", "avg_delay_days", "order_count")
    fit = ols(d, "log_spend", ["avg_review", "avg_delay_days", "order_count"])
    n = len(fit.terms)
    return _term_rows(
        spark,
        fit.terms,
        [fit.coef, fit.std_err, fit.t, fit.p, [fit.r2] * n],
        "term string, coef double, std_err double, t double, p_value double, r2 double",
    )


def quadratic_dose_marginal(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Quadratic logistic dose response of repeat on average delay over a grid between its 1st and 99th percentiles."""
    df, _ = staged_causal_frame(spark, data_dir)
    d = df.select(
        F.col("repeat"), F.col("avg_delay_days").alias("d"), (F.col("avg_delay_days") * F.col("avg_delay_days")).alias("d2")
    )
    fit = logit(d, "repeat", ["d", "d2"])
    q = exact_quantiles(d, "d", [0.01, 0.99], ["lo", "hi"]).first()
    b0, b1, b2 = (float(v) for v in fit.coef)
    grid = np.linspace(q["lo"], q["hi"], points)
    eta = b0 + b1 * grid + b2 * grid * grid
    prob = 1.0 / (1.0 + np.exp(-eta))
    marg = prob * (1.0 - prob) * (b1 + 2.0 * b2 * grid)
    peak = int(np.argmax(prob))
    rows = [(i, float(grid[i]), float(prob[i]), float(marg[i]), i == peak) for i in range(points)]
    return spark.createDataFrame(rows, "grid_idx int, d double, prob double, marginal double, is_peak boolean")


# ------------------------------------------------------------------ effect of late delivery on churn


def _backdoor_names(dummies: list[str]) -> list[str]:
    return ["T_late", "total_spent", "avg_review"] + dummies


def backdoor_fit(df: DataFrame, dummies: list[str]):
    return ols(df, "Y_churn", _backdoor_names(dummies))


def backdoor_linear_ate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-door adjusted OLS effect of late delivery on churn (coefficient of T_late)."""
    df, dummies = staged_causal_frame(spark, data_dir)
    fit = backdoor_fit(df, dummies)
    i = fit.terms.index("T_late")
    return spark.createDataFrame(
        [(fit.n, float(fit.coef[i]), float(fit.std_err[i]), float(fit.p[i]))],
        "n_rows bigint, ate double, std_err double, p_value double",
    )


def doubly_robust_ate(spark: SparkSession, data_dir: str, clip: float = 0.01) -> DataFrame:
    """Augmented inverse-propensity (doubly robust) effect of late delivery on churn."""
    pf = propensity_frame(spark, data_dir)
    covs = propensity_covariates([f"_st_{i}" for i in range(TOP_STATES)])
    names = ["_one"] + covs
    d = pf.select(
        *[F.col(c).cast("double").alias(c) for c in covs],
        F.col("T_late").cast("double").alias("T"),
        F.col("Y_churn").cast("double").alias("Y"),
        "propensity",
    ).withColumn("_one", F.lit(1.0))
    grams = cross_products(d, names + ["Y"], by="T")
    k = len(names)
    coefs = {}
    for arm, (_, m) in grams.items():
        coefs[int(arm)] = _solve(m[:k, :k], m[:k, k])
    from churnscope.operators.linear import linear_predictor

    m1 = linear_predictor(names, coefs.get(1, np.zeros(k)))
    m0 = linear_predictor(names, coefs.get(0, np.zeros(k)))
    e = F.least(F.greatest(F.col("propensity"), F.lit(clip)), F.lit(1.0 - clip))
    t, y = F.col("T"), F.col("Y")
    psi = m1 - m0 + t * (y - m1) / e - (F.lit(1.0) - t) * (y - m0) / (F.lit(1.0) - e)
    return d.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg(psi).alias("ate"))


def hash_uniform(key: Column, *salts) -> Column:
    """A uniform (0, 1) draw that is a pure function of `key` and the salts (independent of partitioning)."""
    h = F.xxhash64(key, *[F.lit(s) if not isinstance(s, Column) else s for s in salts])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def _sim_coefs(stacked: DataFrame, names: list[str], y: str, target: str) -> list[float]:
    grams = cross_products(stacked, names + [y], by="sim")
    k = len(names)
    i = names.index(target)
    return [float(_solve(m[:k, :k], m[:k, k])[i]) for _, (_, m) in sorted(grams.items())]


def _stack(df: DataFrame, n_sims: int) -> DataFrame:
    sims = df.sparkSession.range(n_sims).select(F.col("id").cast("int").alias("sim"))
    return df.crossJoin(F.broadcast(sims))  # n_sims rows, a fixed parameter


def _prepared(df: DataFrame, dummies: list[str]) -> DataFrame:
    return df.select(
        ID,
        F.lit(1.0).alias("_one"),
        F.col("T_late").cast("double").alias("T_late"),
        F.col("total_spent").cast("double").alias("total_spent"),
        F.col("avg_review").cast("double").alias("avg_review"),
        F.col("Y_churn").cast("double").alias("Y_churn"),
        *dummies,
    )


def refute_placebo(spark: SparkSession, data_dir: str, n_sims: int = 20, seed: int = 7) -> DataFrame:
    """Re-estimate the back-door effect with the treatment replaced by seeded permutations of itself."""
    df, dummies = staged_causal_frame(spark, data_dir)
    d = _prepared(df, dummies).persist()
    try:
        orig = backdoor_fit(d, dummies)
        original = float(orig.coef[orig.terms.index("T_late")])
        counts = d.agg(F.count(F.lit(1)).alias("n"), F.sum("T_late").alias("nt")).first()
        n, nt = int(counts["n"]), int(counts["nt"] or 0)
        st = _stack(d, n_sims).withColumn("_key", F.xxhash64(F.col(ID), F.col("sim"), F.lit(seed)))
        ranked = running_totals(st, ["sim", "_key", ID])
        # Exactly nt persons per simulation get the placebo treatment: those ranked first by a seeded hash.
        placebo = ranked.withColumn("T_late", ((F.col("_pos") - F.col("sim") * F.lit(n)) <= F.lit(nt)).cast("double"))
        names = ["_one"] + _backdoor_names(dummies)
        ests = _sim_coefs(placebo, names, "Y_churn", "T_late")
    finally:
        d.unpersist()
    mean, sd = float(np.mean(ests)), float(np.std(ests, ddof=1)) if len(ests) > 1 else 0.0
    passed = abs(mean) < 2.0 * sd / math.sqrt(n_sims) + 0.005
    return spark.createDataFrame(
        [(original, mean, sd, bool(passed))], "original_ate double, placebo_mean_ate double, placebo_sd double, passed boolean"
    )


def refute_subset(spark: SparkSession, data_dir: str, n_sims: int = 20, fraction: float = 0.5, seed: int = 11) -> DataFrame:
    """Re-estimate the back-door effect on seeded uniform random halves of the persons."""
    df, dummies = staged_causal_frame(spark, data_dir)
    d = _prepared(df, dummies).persist()
    try:
        orig = backdoor_fit(d, dummies)
        original = float(orig.coef[orig.terms.index("T_late")])
        st = _stack(d, n_sims).filter(hash_uniform(F.col(ID), F.col("sim"), seed) < fraction)
        ests = _sim_coefs(st, ["_one"] + _backdoor_names(dummies), "Y_churn", "T_late")
    finally:
        d.unpersist()
    mean, sd = float(np.mean(ests)), float(np.std(ests, ddof=1)) if len(ests) > 1 else 0.0
    rel = abs(mean - original) / abs(original) if original != 0 else None
    return spark.createDataFrame(
        [(original, mean, sd, rel, bool(rel is not None and rel < 0.2))],
        "original_ate double, subset_mean_ate double, subset_sd double, relative_change double, passed boolean",
    )


def refute_random_common_cause(spark: SparkSession, data_dir: str, n_sims: int = 20, seed: int = 13) -> DataFrame:
    """Re-estimate the back-door effect after adding an independent seeded standard normal covariate."""
    df, dummies = staged_causal_frame(spark, data_dir)
    d = _prepared(df, dummies).persist()
    try:
        orig = backdoor_fit(d, dummies)
        original = float(orig.coef[orig.terms.index("T_late")])
        u1 = hash_uniform(F.col(ID), F.col("sim"), seed, 1)
        u2 = hash_uniform(F.col(ID), F.col("sim"), seed, 2)
        noise = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)  # Box-Muller
        st = _stack(d, n_sims).withColumn("_w", noise)
        ests = _sim_coefs(st, ["_one"] + _backdoor_names(dummies) + ["_w"], "Y_churn", "T_late")
    finally:
        d.unpersist()
    mean, sd = float(np.mean(ests)), float(np.std(ests, ddof=1)) if len(ests) > 1 else 0.0
    passed = abs(mean - original) < 0.1 * abs(original) + 0.002
    return spark.createDataFrame(
        [(original, mean, sd, bool(passed))], "original_ate double, new_mean_ate double, new_sd double, passed boolean"
    )


_CAUSAL_CTE = "WITH cf AS (" + base.CUSTOMER_FEATURES_SQL + """),
top AS (SELECT customer_state FROM cf GROUP BY 1 ORDER BY count(*) DESC, customer_state LIMIT 10),
cb AS (
  SELECT customer_unique_id, customer_state, order_count, total_spent, late_rate, avg_delay_days, avg_review,
         CAST(late_rate > 0.5 AS INTEGER) AS T_late, churn_label AS Y_churn,
         CAST(order_count >= 2 AS INTEGER) AS "repeat", CAST(avg_review >= 4 AS INTEGER) AS high_satisfaction,
         CASE WHEN customer_state IN (SELECT customer_state FROM top) THEN customer_state ELSE 'OTHER' END AS state_top10
  FROM cf
)
"""

CAUSAL_BASE_SQL = _CAUSAL_CTE + "SELECT * FROM cb"

TREATMENT_ARM_PROFILE_SQL = _CAUSAL_CTE + """
SELECT T_late, count(*) AS n_customers, avg(CAST(order_count AS DOUBLE)) AS mean_order_count,
       avg(CAST(total_spent AS DOUBLE)) AS mean_total_spent, avg(avg_delay_days) AS mean_avg_delay_days,
       avg(avg_review) AS mean_avg_review, avg(CAST(Y_churn AS DOUBLE)) AS mean_Y_churn,
       avg(CAST("repeat" AS DOUBLE)) AS mean_repeat, avg(CAST(high_satisfaction AS DOUBLE)) AS mean_high_satisfaction
FROM cb GROUP BY T_late
"""
