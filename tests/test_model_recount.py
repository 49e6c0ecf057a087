"""Churn-model reports recomputed with pandas from the scored persons at sf0.01, and attributions by re-scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.plans import scoring


@pytest.fixture(scope="module")
def scored(spark, sf001) -> pd.DataFrame:
    return scoring.churn_model_scores(spark, sf001).toPandas()


def test_auc_sweep_report_and_roc_equal_pandas(spark, sf001, scored):
    t = scored[scored["split"] == "test"]
    s, y = t["churn_prob"].to_numpy(), t["churn_label"].to_numpy()
    pos, neg = s[y == 1], s[y == 0]
    wins = sum(float((p > neg).sum()) + 0.5 * float((p == neg).sum()) for p in pos)
    auc = scoring.exact_roc_auc(spark, sf001).first()
    assert (auc["n_pos"], auc["n_neg"]) == (len(pos), len(neg))
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)

    sweep = {round(r["threshold"], 2): r for r in scoring.threshold_sweep(spark, sf001).collect()}
    best = None
    for thr in scoring.THRESHOLDS:
        pred = s >= thr
        tp, fp = int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum())
        fn, tn = int((~pred & (y == 1)).sum()), int((~pred & (y == 0)).sum())
        r = sweep[thr]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
        prec = tp / (tp + fp) if tp + fp else None
        rec = tp / (tp + fn) if tp + fn else None
        f1 = 2 * prec * rec / (prec + rec) if prec is not None and rec is not None and prec + rec > 0 else None
        assert r["f1"] == (pytest.approx(f1, abs=1e-12) if f1 is not None else None)
        if f1 is not None and (best is None or f1 > best[1]):
            best = (thr, f1)
    assert [thr for thr, r in sweep.items() if r["is_best"]] == [best[0]]
    rep = scoring.classification_report(spark, sf001).first()
    assert rep["threshold"] == pytest.approx(best[0])
    assert rep["accuracy"] == pytest.approx(float(((s >= best[0]) == (y == 1)).mean()), abs=1e-12)

    roc = scoring.roc_points(spark, sf001).orderBy(F.col("threshold").desc()).collect()
    assert roc[0]["threshold"] == float("inf") and (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    distinct = sorted(set(s), reverse=True)
    assert [r["threshold"] for r in roc[1:]] == distinct
    for r in roc[1:]:
        assert r["tpr"] == pytest.approx(float((pos >= r["threshold"]).mean()), abs=1e-12)
        assert r["fpr"] == pytest.approx(float((neg >= r["threshold"]).mean()), abs=1e-12)


def test_risk_tiers_equal_pandas(spark, sf001, scored):
    p = scored["churn_prob"]
    bins = {"low": p <= 0.5, "medium": (p > 0.5) & (p <= 0.7), "high": (p > 0.7) & (p <= 0.9), "critical": p > 0.9}
    got = {r["tier"]: r for r in scoring.risk_tiers(spark, sf001).collect()}
    for tier, mask in bins.items():
        assert got[tier]["n_customers"] == int(mask.sum())
        if mask.any():
            assert got[tier]["mean_prob"] == pytest.approx(float(p[mask].mean()), abs=1e-12)
            assert got[tier]["true_churn_pct"] == pytest.approx(100 * float(scored["churn_label"][mask].mean()), abs=1e-9)


def test_driver_effects_equal_rescoring_with_the_typical_value(spark, sf001):
    model, _ = scoring.fit_or_load(spark, sf001)
    s = scoring.scored_frame(spark, sf001)
    persons = s.select("customer_unique_id", *scoring.DRIVERS, "churn_prob").toPandas().set_index("customer_unique_id")
    some = persons.sort_index().iloc[:40]
    effects: dict[str, dict[str, float]] = {}
    for r in scoring.driver_effects(spark, sf001).collect():
        effects.setdefault(r["customer_unique_id"], {})[r["feature"]] = r["effect"]
    assert set(effects) == set(persons.index) and set(effects[some.index[0]]) == set(scoring.DRIVERS)
    for driver in ("avg_delay_days", "order_count", "state_group"):
        typical = persons[driver].mode()[0] if driver == "state_group" else persons[driver].astype(float).median()
        swapped = spark.createDataFrame(some.drop(columns="churn_prob").assign(**{driver: typical}).reset_index())
        for r in scoring.probability(model, swapped).collect():
            person = r["customer_unique_id"]
            assert effects[person][driver] == pytest.approx(some["churn_prob"][person] - r["churn_prob"], abs=1e-12)

    for r in scoring.per_customer_top_drivers(spark, sf001).filter(F.col("customer_unique_id").isin(list(some.index))).collect():
        upward = sorted(((-e, f) for f, e in effects[r["customer_unique_id"]].items() if e > 0))[:3]
        assert [r[f"driver_{i}"] for i in (1, 2, 3)] == [f for _, f in upward] + [None] * (3 - len(upward))

    ranking = scoring.churn_driver_importance(spark, sf001).toPandas().set_index("feature")
    assert ranking["split_importance"].sum() == pytest.approx(1.0)
    mean = np.mean([abs(e["state_group"]) for e in effects.values()])
    assert ranking["mean_abs_effect"]["state_group"] == pytest.approx(mean, abs=1e-12)


def test_psi_of_several_columns_equals_numpy(spark):
    rng = np.random.default_rng(21)
    ref = pd.DataFrame({"a": rng.normal(size=300), "b": rng.integers(0, 5, 300).astype(float)})
    cur = pd.DataFrame({"a": rng.normal(0.5, 1.2, size=200), "b": rng.integers(0, 7, 200).astype(float)})
    got = {r["feature"]: r["psi"] for r in scoring.psi(spark.createDataFrame(ref), spark.createDataFrame(cur), ["a", "b"]).collect()}
    for c in ("a", "b"):
        edges = np.quantile(ref[c], [i / 10 for i in range(1, 10)])
        rb = np.array([(edges < v).sum() for v in ref[c]])
        cb = np.array([(edges < v).sum() for v in cur[c]])
        keys = sorted(set(rb) | set(cb))
        pr = np.maximum(np.array([(rb == k).sum() for k in keys]) / len(rb), 1e-6)
        pc = np.maximum(np.array([(cb == k).sum() for k in keys]) / len(cb), 1e-6)
        assert got[c] == pytest.approx(float(((pc - pr) * np.log(pc / pr)).sum()), abs=1e-9)


def test_drift_report_rows_and_alarm_rules(spark, sf001):
    rows = {r["metric"]: r for r in scoring.churn_drift_report(spark, sf001).collect()}
    assert {"recall", "base_rate_pct", "psi_churn_prob"} <= set(rows)
    assert sum(k.startswith("psi_") for k in rows) == 4
    for k, r in rows.items():
        if k.startswith("psi_"):
            assert r["current"] >= 0 and r["alarm"] == (r["current"] > 0.2)
    assert rows["recall"]["alarm"] == (rows["recall"]["current"] is None or rows["recall"]["current"] < 0.85)
    b = rows["base_rate_pct"]
    assert b["alarm"] == (abs(b["current"] - b["reference"]) > 5.0)
