"""Distributed operators against brute-force computations on small inputs built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from churnscope.operators import linear
from churnscope.operators.matching import nearest_match
from churnscope.operators.ranks import (
    column_medians,
    exact_auc,
    exact_quantiles,
    roc_curve,
    roc_trapezoid_area,
    running_totals,
    tile_of_position,
)
from pyspark.sql import functions as F


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_totals_match_cumsum(spark):
    rng = random.Random(1)
    rows = [(f"id{i:04d}", rng.choice([0.1, 0.2, 0.5, 0.9]), rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, s double, v long")
    got = running_totals(df, [F.col("s").desc(), "id"], ["v"], partitions=7).orderBy("_pos").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = 0
    for pos, (row, exp) in enumerate(zip(got, expected), start=1):
        cum += exp[2]
        assert row["_pos"] == pos and row["id"] == exp[0] and row["cum_v"] == cum


def test_exact_auc_with_ties_equals_pair_count(spark):
    rng = random.Random(2)
    scores = [rng.choice([0.1, 0.3, 0.3, 0.7, 0.9]) for _ in range(200)]
    labels = [rng.randint(0, 1) for _ in range(200)]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y int")
    r = exact_auc(df, "s", "y").first()
    assert r["auc"] == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    # invariant to a strictly increasing transform
    r2 = exact_auc(df.withColumn("s", F.exp(F.col("s") * 3)), "s", "y").first()
    assert r2["auc"] == pytest.approx(r["auc"], abs=1e-12)


def test_exact_auc_by_group_and_empty_class(spark):
    rows = [("a", 0.1, 0), ("a", 0.9, 1), ("a", 0.5, 1), ("b", 0.2, 1), ("b", 0.3, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r for r in exact_auc(df, "s", "y", by="g").collect()}
    assert got["a"]["auc"] == pytest.approx(1.0)
    assert got["b"]["auc"] is None and got["b"]["n_neg"] == 0


def test_roc_curve_area_equals_auc(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0.2, 0.4, 0.6, 0.8]), rng.randint(0, 1)) for _ in range(150)]
    df = spark.createDataFrame(rows, "s double, y int")
    pts = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in roc_curve(df, "s", "y").collect()), key=lambda p: -p[0])
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert pts[0][1:] == (0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    assert area == pytest.approx(brute_auc([r[0] for r in rows], [r[1] for r in rows]), abs=1e-12)


def test_exact_quantiles_equal_numpy_linear(spark):
    rng = random.Random(4)
    vals = [rng.choice([1.0, 2.0, 2.0, 3.5, 10.0]) + rng.random() * (i % 3) for i in range(101)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "v double")
    ps = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", ps).first()
    for i, p in enumerate(ps):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_grouped_quantiles_equal_numpy_per_group(spark):
    rng = random.Random(6)
    # Group "hot" holds most rows; "one" a single row; "gone" only nulls.
    rows = [("hot", rng.choice([0.5, 1.0, 1.0, 7.0]) + rng.random() * (i % 4)) for i in range(700)]
    rows += [("cold", rng.uniform(-3, 3)) for _ in range(37)] + [("one", 4.25), ("gone", None), ("cold", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    ps = [0.0, 0.1, 0.5, 0.9, 1.0]
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r["g"]: r for r in exact_quantiles(df, "v", ps, by=["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert set(got) == {"hot", "cold", "one"}
    for g in ("hot", "cold", "one"):
        vals = [v for k, v in rows if k == g and v is not None and not math.isnan(v)]
        for i, p in enumerate(ps):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_column_medians_in_one_pass(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 9), rng.random(), None) for _ in range(99)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    got = column_medians(df, ["a", "b", "c"]).collect()
    assert len(got) == 1
    assert got[0]["_med_a"] == pytest.approx(float(np.median([r[0] for r in rows])))
    assert got[0]["_med_b"] == pytest.approx(float(np.median([r[1] for r in rows])))
    assert got[0]["_med_c"] is None


def test_tiles_sizes_differ_by_at_most_one(spark):
    n = 23
    df = spark.range(n).select(tile_of_position(F.col("id"), F.lit(n), 10).alias("t"))
    sizes = [r["count"] for r in df.groupBy("t").count().orderBy("t").collect()]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_nearest_match_equals_brute_force(spark):
    rng = random.Random(5)
    left = [(f"l{i:03d}", rng.choice([0.1, 0.25, 0.5, 0.5, 0.77, 0.9])) for i in range(120)]
    right = [(f"r{i:03d}", rng.choice([0.0, 0.2, 0.3, 0.5, 0.6, 1.0]), i % 2) for i in range(40)]
    ldf = spark.createDataFrame(left, "lid string, s double")
    rdf = spark.createDataFrame(right, "rid string, s double, y int")
    got = {r["lid"]: (r["m_rid"], r["m_y"]) for r in nearest_match(ldf, rdf, "s", "lid", "rid", ["y"], partitions=5).collect()}
    for lid, s in left:
        best = min(right, key=lambda r: (abs(r[1] - s), r[0]))
        assert got[lid] == (best[0], best[2])


def test_nearest_match_hot_score_and_outer_rows(spark):
    rng = random.Random(9)
    # A third of the left rows share one score; others fall below and above every right row.
    left = [(f"l{i:04d}", 0.4 if i % 3 == 0 else rng.uniform(-0.5, 1.5)) for i in range(600)]
    right = [(f"r{i:03d}", round(rng.uniform(0.0, 1.0), 3), i) for i in range(25)]
    ldf = spark.createDataFrame(left, "lid string, s double")
    rdf = spark.createDataFrame(right, "rid string, s double, y int")
    got = {r["lid"]: r["m_rid"] for r in nearest_match(ldf, rdf, "s", "lid", "rid", ["y"], partitions=13).collect()}
    assert len(got) == len(left)
    for lid, s in left:
        assert got[lid] == min(right, key=lambda r: (abs(r[1] - s), r[0]))[0]


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 2))
    y = 1.5 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.3, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = linear.ols(df, "y", ["a", "b"])
    X = np.column_stack([np.ones(200), x])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(fit.coef, beta, atol=1e-9)
    sigma2 = rss[0] / (200 - 3)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    assert np.allclose(fit.std_err, se, atol=1e-9)


def test_logit_matches_newton(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2))
    p = 1 / (1 + np.exp(-(0.3 + x @ np.array([1.0, -0.7]))))
    y = (rng.random(400) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    fit = linear.logit(df, "y", ["a", "b"])
    X = np.column_stack([np.ones(400), x])
    b = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (mu * (1 - mu))[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - mu))
    assert np.allclose(fit.coef, b, atol=1e-6)
    mu = 1 / (1 + np.exp(-X @ b))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (mu * (1 - mu))[:, None]))))
    assert np.allclose(fit.std_err, se, rtol=1e-5)


def test_iv_2sls_matches_numpy(spark):
    rng = np.random.default_rng(8)
    n = 500
    z = rng.normal(size=n)
    u = rng.normal(size=n)
    w = rng.normal(size=n)
    t = 0.8 * z + 0.5 * u + rng.normal(scale=0.2, size=n)
    y = 1.0 + 0.5 * w + 2.0 * t + u
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(w, t, z, y)], "w double, t double, z double, y double")
    fit = linear.iv_2sls(df, "y", ["w"], "t", "z")
    Z = np.column_stack([np.ones(n), w, z])
    X = np.column_stack([np.ones(n), w, t])
    Xh = Z @ np.linalg.solve(Z.T @ Z, Z.T @ X)
    beta = np.linalg.solve(Xh.T @ X, Xh.T @ y)
    res = y - X @ beta
    bread = np.linalg.inv(Xh.T @ Xh)
    cov = bread @ (Xh.T * res**2) @ Xh @ bread
    assert np.allclose(fit.coef, beta, atol=1e-8)
    assert np.allclose(fit.robust_se, np.sqrt(np.diag(cov)), rtol=1e-6)


def test_logit_says_when_it_has_not_converged(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(a + e > 0)) for a, e in zip(x, rng.normal(size=200))], "x double, y double")
    assert linear.logit(df, "y", ["x"]).converged
    with pytest.warns(RuntimeWarning, match="did not converge"):
        assert not linear.logit(df, "y", ["x"], max_iter=1).converged


def test_distribution_tails(spark):
    assert linear.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347707, abs=1e-9)
    assert linear.f_upper_p(3.0, 2, 20) == pytest.approx(1.3 ** -10, abs=1e-12)  # closed form for d1 = 2
    assert linear.normal_two_sided_p(1.96) == pytest.approx(0.0499957902, abs=1e-9)
    assert math.isclose(linear.betainc(2.0, 3.0, 0.4), 0.5248, abs_tol=1e-12)


def test_roc_trapezoid_area_equals_pair_count_auc(spark):
    rng = random.Random(12)
    scores = [rng.choice([0.05, 0.2, 0.2, 0.4, 0.6, 0.6, 0.95]) for _ in range(250)]
    labels = [rng.randint(0, 1) for _ in range(250)]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, y int")
    assert roc_trapezoid_area(df, "s", "y").first()["area"] == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    one_class = spark.createDataFrame([(0.3, 1), (0.4, 1)], "s double, y int")
    assert roc_trapezoid_area(one_class, "s", "y").first()["area"] is None
