"""Causal estimators recomputed with pandas and numpy from the same per-person rows at sf0.01."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from churnscope.plans import causal, customers, decisions, journey

OUTCOMES = ["Y_churn", "repeat", "high_satisfaction"]


@pytest.fixture(scope="module")
def frame(spark, sf001):
    base = causal.causal_base(spark, sf001).toPandas()
    ps = causal.propensity_scores(spark, sf001).toPandas()
    df = base.merge(ps[["customer_unique_id", "propensity"]], on="customer_unique_id")
    assert len(df) == len(base) == len(ps)
    return df.sort_values("customer_unique_id").reset_index(drop=True)


def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Brute-force 1-NN on propensity with replacement; equal distances go to the smaller id."""
    rs = right["propensity"].to_numpy()
    ids = right["customer_unique_id"].to_numpy()
    picks = []
    for s in left["propensity"].to_numpy():
        dist = np.abs(rs - s)
        best = dist.min()
        picks.append(min(ids[dist == best]))
    return right.set_index("customer_unique_id").loc[picks].reset_index()


def test_psm_att_and_ate_equal_brute_force_matching(spark, sf001, frame):
    treated, control = frame[frame["T_late"] == 1], frame[frame["T_late"] == 0]
    m_t = nearest(treated, control)
    got = {r["outcome"]: r for r in causal.psm_att(spark, sf001).collect()}
    for o in OUTCOMES:
        att = float((treated[o].to_numpy() - m_t[o].to_numpy()).mean())
        raw = float(treated[o].mean() - control[o].mean())
        assert got[o]["n_treated"] == len(treated)
        assert got[o]["att"] == pytest.approx(att, abs=1e-12)
        assert got[o]["raw_gap"] == pytest.approx(raw, abs=1e-12)
    m_c = nearest(control, treated)
    atc = float((m_c["Y_churn"].to_numpy() - control["Y_churn"].to_numpy()).mean())
    att = float((treated["Y_churn"].to_numpy() - m_t["Y_churn"].to_numpy()).mean())
    r = causal.psm_ate(spark, sf001).first()
    assert (r["n_treated"], r["n_control"]) == (len(treated), len(control))
    assert r["atc"] == pytest.approx(atc, abs=1e-12) and r["att"] == pytest.approx(att, abs=1e-12)


def design(frame: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(frame))] + [frame[c].astype(float).to_numpy() for c in cols])


def state_dummies(frame: pd.DataFrame, spark, sf001) -> pd.DataFrame:
    ranks = causal.top_state_ranks(causal.causal_base(spark, sf001)).toPandas()
    order = dict(zip(ranks["customer_state"], ranks["_rank"]))
    out = frame.copy()
    for i in range(causal.TOP_STATES):
        out[f"_st_{i}"] = (out["customer_state"].map(order) == i + 1).astype(float)
    return out


def test_backdoor_and_doubly_robust_equal_numpy(spark, sf001, frame):
    f = state_dummies(frame, spark, sf001)
    dummies = [f"_st_{i}" for i in range(causal.TOP_STATES)]
    covs = ["total_spent", "avg_review"] + dummies
    y = f["Y_churn"].astype(float).to_numpy()
    t = f["T_late"].astype(float).to_numpy()

    X = design(f, ["T_late"] + covs)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    bd = causal.backdoor_linear_ate(spark, sf001).first()
    assert bd["n_rows"] == len(f) and bd["ate"] == pytest.approx(beta[1], abs=1e-9)

    Xc = design(f, covs)
    m = {}
    for arm in (0, 1):
        sel = t == arm
        m[arm] = Xc @ np.linalg.lstsq(Xc[sel], y[sel], rcond=None)[0]
    e = np.clip(f["propensity"].to_numpy(), 0.01, 0.99)
    psi = m[1] - m[0] + t * (y - m[1]) / e - (1 - t) * (y - m[0]) / (1 - e)
    dr = causal.doubly_robust_ate(spark, sf001).first()
    assert dr["n_rows"] == len(f) and dr["ate"] == pytest.approx(float(psi.mean()), abs=1e-9)


def test_treatment_arms_and_propensity_range(frame):
    assert set(frame["T_late"]) <= {0, 1}
    assert ((frame["propensity"] > 0) & (frame["propensity"] < 1)).all()
    # The logistic fit's score equations: mean propensity equals the treated share.
    assert frame["propensity"].mean() == pytest.approx(frame["T_late"].mean(), abs=1e-6)


def test_scenario_and_strategy_roi_equal_pandas(spark, sf001, frame):
    n = len(frame)
    churn = frame["Y_churn"].astype(float).mean()
    n_active = n * (1 - churn)
    repeat_spend = frame.loc[frame["repeat"] == 1, "total_spent"].astype(float).mean()
    got = {r["scenario"]: r for r in decisions.scenario_roi(spark, sf001).collect()}
    sellers = customers.payment_seller_features(spark, sf001).select("customer_unique_id", "n_sellers").toPandas()
    people = frame.merge(sellers, on="customer_unique_id", how="left")
    late, several = people["late_rate"] > 0, people["n_sellers"] > people["order_count"]
    hits = {"late deliveries": late, "purchases from several merchants": several, "all causes": late | several}
    review = people["avg_review"].astype(float)
    gain = {k: max(0.0, (review[~h].mean() - review[h].mean()) * h.mean()) for k, h in hits.items()}
    assert gain["late deliveries"] > 0.05
    scenarios = [(f"no {k}, at {c:g} a person", g, c) for k, g in gain.items() for c in decisions.COSTS]
    assert set(got) == {s[0] for s in scenarios}
    for name, boost, cpc in scenarios:
        gmv = n_active * boost * decisions.ELASTICITY_PP / 100 * 12 * repeat_spend
        cost = n_active * cpc
        assert got[name]["incremental_gmv_12m"] == pytest.approx(gmv, rel=1e-9)
        assert got[name]["cost"] == pytest.approx(cost, rel=1e-9)
        assert got[name]["net_roi"] == (pytest.approx((gmv - cost) / cost, rel=1e-9) if cost > 0 else None)

    pools = {
        "late_rate > 0": frame["late_rate"] > 0,
        "avg_review < 4": frame["avg_review"] < 4,
        "late_rate > 0 OR avg_review < 4": (frame["late_rate"] > 0) | (frame["avg_review"] < 4),
        "avg_review <= 2": frame["avg_review"] <= 2,
    }
    got = {r["strategy"]: r for r in decisions.strategy_roi(spark, sf001).collect()}
    for name, rule, lift, cpc in decisions.STRATEGIES:
        pool = int(pools[rule].sum())
        gmv = pool * lift / 100 * repeat_spend
        assert got[name]["target_customers"] == pool
        assert got[name]["incremental_gmv"] == pytest.approx(gmv, rel=1e-9)
        assert got[name]["net_roi"] == pytest.approx((gmv - pool * cpc) / (pool * cpc), rel=1e-9)


def test_cost_breakdown_counts_persons_once(spark, sf001, frame):
    sellers = customers.payment_seller_features(spark, sf001).select("customer_unique_id", "n_sellers").toPandas()
    people = frame.merge(sellers, on="customer_unique_id", how="left")
    people = people[people["Y_churn"] == 0]
    late, several = people["late_rate"] > 0, people["n_sellers"] > people["order_count"]
    got = {r["item"]: r for r in decisions.intervention_cost_breakdown(spark, sf001, 7.0).collect()}
    assert {k: r["pool_size"] for k, r in got.items()} == {
        "late deliveries": late.sum(), "purchases from several merchants": several.sum(), "all causes": (late | several).sum(),
        "sum of single causes": late.sum() + several.sum(), "saved by one campaign": (late & several).sum(),
    }
    assert all(r["total_cost"] == 7.0 * r["pool_size"] for r in got.values()) and got["sum of single causes"]["share_of_parts_pct"] == 100


def test_benchmarks_flag_what_lies_outside(spark, sf001):
    funnel = {r["node"]: r["step_pct"] for r in journey.funnel_overall(spark, sf001).collect()}
    churn = {r["window_days"]: r["churn_pct"] for r in customers.dormancy_sensitivity(spark, sf001).collect()}
    ranges = [("funnel_step", "N4", funnel["N4"] + 2, None), ("funnel_step", "N5", None, funnel["N5"]), ("churn", "180 days", 0.0, churn[180] - 3), ("churn", "9 days", 0.0, 1.0)]
    given = spark.createDataFrame(ranges, "layer string, key string, benchmark_min double, benchmark_max double")
    got = {(r["layer"], r["key"]): r for r in decisions.benchmark_compare(spark, sf001, given).collect()}
    assert len(got) == 7  # three that exist and four buyer classes
    assert got["funnel_step", "N4"]["gap_pp"] == pytest.approx(2) and not got["funnel_step", "N4"]["meets"]
    assert got["funnel_step", "N5"]["meets"] and got["churn", "180 days"]["gap_pp"] == pytest.approx(3)
    usual = {(r["layer"], r["key"]): r for r in decisions.benchmark_compare(spark, sf001).collect()}
    steps = journey.funnel_by_state(spark, sf001).toPandas()
    large = steps[(steps["node"] == "N1") & (steps["n_reached"] >= 30)]["customer_state"]
    own = steps[(steps["node"] == "N6") & steps["customer_state"].isin(large)]["step_pct"]
    assert usual["funnel_step", "N6"]["benchmark_min"] == pytest.approx(own.quantile(0.25)) and len(usual) == 11
