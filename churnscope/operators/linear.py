"""Linear and logistic models fitted with aggregation passes.

Each pass is one distributed aggregation of cross-products (sums of x_i*x_j),
so the executors do all row work and only a k x k matrix (k = number of
columns, small) reaches the driver, where numpy solves it. Logistic regression
uses Spark ML's IRLS solver over a persisted design frame, then one
aggregation pass for the information matrix.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ---------------------------------------------------------------- distributions


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b), from the statistics library that Spark ships."""
    jvm = SparkSession.active().sparkContext._jvm
    return float(jvm.org.apache.commons.math3.special.Beta.regularizedBeta(float(x), float(a), float(b)))


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with `df` degrees of freedom."""
    if t is None or not math.isfinite(t) or df <= 0:
        return float("nan") if t is None or math.isnan(t) else 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper-tail p-value of the F distribution."""
    if f is None or not math.isfinite(f) or f < 0 or d1 <= 0 or d2 <= 0:
        return float("nan") if f is None or math.isnan(f) else 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


# ---------------------------------------------------------------- cross-products


def cross_products(df: DataFrame, cols: Sequence[str], weight: Column | None = None, by: str | None = None) -> dict:
    """Sum of x_i*x_j (i <= j) and row count in one aggregation; optionally per group `by` (few groups).

    Returns {group: (n, matrix)} with group None when `by` is not given.
    """
    k = len(cols)
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.sum(w).alias("_n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * F.col(cols[i]) * F.col(cols[j])).alias(f"_s_{i}_{j}"))
    rows = (df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        m = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                v = r[f"_s_{i}_{j}"]
                m[i, j] = m[j, i] = 0.0 if v is None else float(v)
        out[r[by] if by else None] = (float(r["_n"] or 0.0), m)
    return out


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def _inv(a: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.inv(a)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(a)


def linear_predictor(names: Sequence[str], coefs: Sequence[float]) -> Column:
    """sum(coef * column) as a native expression (names[0] may be the literal intercept '_one')."""
    expr = F.lit(0.0)
    for n, c in zip(names, coefs):
        expr = expr + F.lit(float(c)) * F.col(n)
    return expr


# ---------------------------------------------------------------- ordinary least squares


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    t: np.ndarray
    p: np.ndarray
    n: int
    r2: float
    adj_r2: float
    f_stat: float
    f_p: float


def with_intercept(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1.0))


def ols(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True) -> OlsFit:
    """Classical OLS: coefficients, standard errors, t, p (t distribution), R2, adjusted R2 and the overall F test.

    Two passes: the cross-product matrix of [X, y], then exact residual and total
    sums of squares with the fitted coefficients (no cancellation from the
    normal-equation identity).
    """
    d = df.select(*[F.col(c).cast("double").alias(c) for c in list(xs) + [y]]).dropna()
    names = (["_one"] if intercept else []) + list(xs)
    if intercept:
        d = with_intercept(d)
    (n, m), = cross_products(d, names + [y]).values()
    k = len(names)
    xtx, xty = m[:k, :k], m[:k, k]
    beta = _solve(xtx, xty)
    ybar = (m[0, k] / n) if intercept and n else 0.0
    fitted = linear_predictor(names, beta)
    r = d.agg(
        F.sum((F.col(y) - fitted) * (F.col(y) - fitted)).alias("rss"),
        F.sum((F.col(y) - F.lit(ybar)) * (F.col(y) - F.lit(ybar))).alias("tss"),
    ).first()
    rss, tss = float(r["rss"] or 0.0), float(r["tss"] or 0.0)
    dof = n - k
    sigma2 = rss / dof if dof > 0 else float("nan")
    cov = _inv(xtx) * sigma2
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        tv = beta / se
    pv = np.array([t_two_sided_p(float(v), dof) for v in tv])
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if dof > 0 else float("nan")
    q = k - 1 if intercept else k
    f = ((tss - rss) / q) / (rss / dof) if q > 0 and dof > 0 and rss > 0 else float("nan")
    return OlsFit(["intercept" if t == "_one" else t for t in names], beta, se, tv, pv, int(n), r2, adj, f, f_upper_p(f, q, dof))


# ---------------------------------------------------------------- logistic regression


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    z: np.ndarray
    p: np.ndarray
    n: int
    iterations: int
    converged: bool


def logit(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True, max_iter: int = 100, tol: float = 1e-10) -> LogitFit:
    """Unpenalised maximum-likelihood logistic regression.

    The fit is Spark ML's iteratively reweighted least squares
    (`GeneralizedLinearRegression`, binomial family, logit link), which runs the
    iterations as JVM aggregations; standard errors come from one more
    aggregation of the observed information X'WX at the fitted coefficients.
    A fit that still moves after `max_iter` iterations, as when a column parts
    the two outcomes, is returned with `converged` false and a warning.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    d = df.select(*[F.col(c).cast("double").alias(c) for c in list(xs) + [y]]).dropna()
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feats = VectorAssembler(inputCols=list(xs), outputCol="_features").transform(d)
        glr = GeneralizedLinearRegression(
            family="binomial", link="logit", featuresCol="_features", labelCol=y, fitIntercept=intercept,
            maxIter=max_iter, tol=tol, regParam=0.0,
        )
        model = glr.fit(feats)
        beta = np.array(([float(model.intercept)] if intercept else []) + [float(v) for v in model.coefficients])
        names = (["_one"] if intercept else []) + list(xs)
        x = with_intercept(d) if intercept else d
        p = logistic_of(names, beta)
        w = p * (F.lit(1.0) - p)
        k = len(names)
        r = x.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(w * F.col(names[i]) * F.col(names[j])).alias(f"_h{i}_{j}") for i in range(k) for j in range(i, k)],
        ).first()
        info = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = float(r[f"_h{i}_{j}"] or 0.0)
        n = int(r["_n"])
        iterations = int(model.summary.numIterations) if model.hasSummary else 0
    finally:
        d.unpersist()
    converged = iterations < max_iter
    if not converged:
        warnings.warn(f"logistic regression of {y} did not converge in {max_iter} iterations", RuntimeWarning, stacklevel=2)
    cov = _inv(info)
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        z = beta / se
    pv = np.array([normal_two_sided_p(float(v)) if math.isfinite(v) else float("nan") for v in z])
    return LogitFit(["intercept" if t == "_one" else t for t in names], beta, se, z, pv, n, iterations, converged)


def logistic_of(names: Sequence[str], coefs: Sequence[float]) -> Column:
    """Fitted probability 1 / (1 + exp(-X b)) as a native expression."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(names, coefs)))


# ---------------------------------------------------------------- two-stage least squares


@dataclass
class IvFit:
    terms: list[str]
    coef: np.ndarray
    robust_se: np.ndarray
    n: int
    first_stage_f: float


def iv_2sls(df: DataFrame, y: str, exog: Sequence[str], endog: str, instrument: str) -> IvFit:
    """Two-stage least squares with one endogenous regressor and one excluded instrument.

    Heteroskedasticity-consistent (HC0) standard errors from a second pass of
    u^2 * xhat xhat'; first-stage F of the excluded instrument (classical).
    """
    cols = list(exog) + [endog, instrument, y]
    d = with_intercept(df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna())
    zn = ["_one"] + list(exog) + [instrument]
    xn = ["_one"] + list(exog) + [endog]
    alln = ["_one"] + list(exog) + [instrument, endog, y]
    (n, m), = cross_products(d, alln).values()
    ix = {c: i for i, c in enumerate(alln)}
    zi, xi, yi = [ix[c] for c in zn], [ix[c] for c in xn], ix[y]
    zz, zx, zy = m[np.ix_(zi, zi)], m[np.ix_(zi, xi)], m[zi, yi]
    zz_inv = _inv(zz)
    pi = zz_inv @ zx  # first-stage coefficients, one column per regressor
    a = zx.T @ zz_inv @ zx
    beta = _solve(a, zx.T @ zz_inv @ zy)
    # second pass: u = y - X b with the actual regressors; xhat = Z pi
    u = F.col(y) - linear_predictor(xn, beta)
    xhat = [linear_predictor(zn, pi[:, j]) for j in range(len(xn))]
    aggs = [F.sum(u * u * xhat[i] * xhat[j]).alias(f"_m{i}_{j}") for i in range(len(xn)) for j in range(i, len(xn))]
    r = d.agg(*aggs).first()
    k = len(xn)
    meat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            meat[i, j] = meat[j, i] = float(r[f"_m{i}_{j}"] or 0.0)
    bread = _inv(a)
    cov = bread @ meat @ bread
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    # first stage: endog on Z (unrestricted) vs on Z without the instrument
    e = ix[endog]
    ee = m[e, e]
    ze = m[zi, e]
    rss_u = ee - ze @ _solve(zz, ze)
    zr = [ix[c] for c in ["_one"] + list(exog)]
    zrzr, zre = m[np.ix_(zr, zr)], m[zr, e]
    rss_r = ee - zre @ _solve(zrzr, zre)
    dof = n - len(zn)
    f = ((rss_r - rss_u) / 1.0) / (rss_u / dof) if dof > 0 and rss_u > 0 else float("nan")
    return IvFit(["intercept" if t == "_one" else t for t in xn], beta, se, int(n), float(f))
