"""Model, causal and uplift jobs: invariants and brute-force checks at sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.plans import causal, gates, scoring


def test_stratified_split_is_exact_per_class(spark, sf001):
    s = scoring.churn_train_test_split(spark, sf001)
    rows = s.groupBy("churn_label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in rows:
        assert abs(r["t"] - round(0.25 * r["n"])) == 0
    assert s.count() == s.select("customer_unique_id").distinct().count()


def test_scores_ranks_and_tiers(spark, sf001):
    sc = scoring.churn_model_scores(spark, sf001)
    agg = sc.agg(F.min("churn_prob").alias("lo"), F.max("churn_prob").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert 0.0 <= agg["lo"] <= agg["hi"] <= 1.0
    tiers = scoring.risk_tiers(spark, sf001).collect()
    assert len(tiers) == 4 and sum(t["n_customers"] for t in tiers) == agg["n"]
    top = scoring.top_risk_list(spark, sf001).orderBy("rank").collect()
    assert [t["rank"] for t in top] == list(range(1, 101))
    assert all(a["churn_prob"] >= b["churn_prob"] for a, b in zip(top, top[1:]))
    sweep = scoring.threshold_sweep(spark, sf001).collect()
    assert len(sweep) == 9 and sum(r["is_best"] for r in sweep) == 1


def test_leakage_audit_flags_the_label_source(spark, sf001):
    got = {r["column_name"]: r for r in scoring.label_leakage_audit(spark, sf001).collect()}
    assert got["days_since_last"]["alarm"]
    assert set(scoring.FEATURES + ["last_purchase", "model_with_suspects", "model_without_suspects"]) <= set(got)
    assert got["model_with_suspects"]["single_auc"] > got["model_without_suspects"]["single_auc"]


def test_caliber_reconcile_passes(spark, sf001):
    assert all(r["passed"] for r in gates.caliber_reconcile(spark, sf001).collect())


def test_psm_ate_weights(spark, sf001):
    r = causal.psm_ate(spark, sf001).first()
    assert r["ate"] == pytest.approx((r["n_treated"] * r["att"] + r["n_control"] * r["atc"]) / (r["n_treated"] + r["n_control"]))


def test_refuters(spark, sf001):
    assert causal.refute_placebo(spark, sf001, n_sims=8).first()["passed"]
    assert causal.refute_random_common_cause(spark, sf001, n_sims=4).first()["passed"]
    sub = causal.refute_subset(spark, sf001, n_sims=4).first()
    assert sub["original_ate"] == pytest.approx(causal.backdoor_linear_ate(spark, sf001).first()["ate"], abs=1e-12)
    assert sub["relative_change"] == pytest.approx(abs(sub["subset_mean_ate"] - sub["original_ate"]) / abs(sub["original_ate"]))
    assert sub["passed"] == (sub["relative_change"] < 0.2)


def test_roi_range_uses_the_fitted_band_elasticity(spark, sf001):
    from churnscope.plans import decisions

    m = decisions.satisfaction_marginal_effects(spark, sf001).orderBy("interval_idx").collect()
    assert len(m) == 49 and m[0]["sat_from"] == 1.0 and m[-1]["sat_to"] == pytest.approx(5.0)
    start = np.array([r["sat_from"] for r in m])
    chances = np.array([r["prob_from"] for r in m])
    curve = np.polyfit(start, np.log(chances / (1 - chances)), 2)  # the log odds are a quadratic, so this gives it back
    for r in m:
        middle = (r["sat_from"] + r["sat_to"]) / 2
        chance = 1 / (1 + np.exp(-np.polyval(curve, middle)))
        assert r["marginal_pp"] == pytest.approx(100 * chance * (1 - chance) * np.polyval(np.polyder(curve), middle), rel=1e-6)
    band = [r["marginal_pp"] for r in m if r["in_band"]]
    assert len(band) == 18 and all(r["sat_to"] <= 2.5 + 1e-9 for r in m if r["in_band"])
    assert sum(r["is_peak"] for r in m) == 1
    rng = decisions.scenario_roi_range(spark, sf001).collect()
    base = {r["scenario"]: r for r in decisions.scenario_roi(spark, sf001).collect()}
    assert len(rng) == len(base)
    for r in rng:
        assert r["ceiling_reconciled"]
        assert r["elasticity_low_pp"] == pytest.approx(sum(band) / len(band), rel=1e-9)
        assert r["gmv_high"] == pytest.approx(base[r["scenario"]]["incremental_gmv_12m"], rel=1e-12)
        if r["sat_boost"] > 0:
            assert r["gmv_low"] / r["gmv_high"] == pytest.approx(r["elasticity_low_pp"] / r["elasticity_high_pp"], rel=1e-9)


def test_gate_run_recomputations_and_invariants_pass(spark, sf001):
    rows = {r["check"]: r for r in gates.quality_gate_run(spark, sf001).collect()}
    for name in ("funnel_never_rises", "dormancy_never_rises", "buyer_class_shares_sum_to_100",
                 "auc_exact_equals_roc_trapezoid", "net_roi_equals_gmv_to_cost_minus_1"):
        assert rows[name]["passed"], rows[name]
    assert all(r["passed"] for r in rows.values() if r["gate"] == "reconcile")
    with pytest.raises(gates.GateFailure):
        gates.quality_gate_run(spark, sf001, fail=True)  # the model targets fail on these tables


def test_folds_are_fitted_in_few_tasks(spark, sf001, monkeypatch):
    """However many partitions the ranking of persons leaves, each of a fit's many short jobs gets two tasks a core at most."""
    cores = spark.sparkContext.defaultParallelism
    tasks, fit = [], scoring.fit_model
    monkeypatch.setattr(scoring, "fit_model", lambda train: tasks.append(train.rdd.getNumPartitions()) or fit(train, params=scoring.GBT_PARAMS | {"maxIter": 2}))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    persons = scoring.staged_features(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * cores + 5))
    try:
        rows = {r["fold"]: r for r in scoring.churn_cv_auc(spark, sf001, k=2).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(tasks) == 2 and max(tasks) <= 2 * cores
    assert rows[0]["n_rows"] == rows[1]["n_rows"] + rows[2]["n_rows"] == persons.count()
    assert scoring.fits_at_once(1_000, 12, 5) == 5 and scoring.fits_at_once(18_000_000, 12, 5) == 2 and scoring.fits_at_once(10**9, 12, 5) == 1
