"""Least squares for many small groups at once.

Each group's fit needs only its moments: counts, means and (co)variances for a
model with an intercept, raw cross-product sums for one without.  Those are
mergeable aggregates, computed by one ``groupBy().agg()`` with map-side
partial aggregation, so a group with a third of all rows costs no more than
any other.  Only one moment row per group reaches Python, where a batch of
groups is solved at once with NumPy (``pinv`` gives the least-norm slopes when
they are not unique).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_FIELDS = (
    "n long, intercept double, coef array<double>, r2 double, sse double, rank int, "
    "xtx_inv_diag array<double>, mean_x array<double>, mean_y double"
)


def _pairs(p: int):
    return [(i, j) for i in range(p) for j in range(i, p)]


def group_moments(df: DataFrame, groups: Sequence[str], features: Sequence[str], label: str, intercept: bool = True) -> DataFrame:
    """One row of fit moments per group (rows with any NULL feature or label are skipped)."""
    p = len(features)
    complete = df.filter(F.col(label).isNotNull())
    for f in features:
        complete = complete.filter(F.col(f).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n")]
    if intercept:
        aggs += [F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)]
        aggs += [F.avg(label).alias("_my"), F.var_pop(label).alias("_vy")]
        aggs += [F.covar_pop(features[i], features[j]).alias(f"_c{i}_{j}") for i, j in _pairs(p)]
        aggs += [F.covar_pop(features[i], label).alias(f"_cy{i}") for i in range(p)]
    else:
        aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"_c{i}_{j}") for i, j in _pairs(p)]
        aggs += [F.sum(F.col(features[i]) * F.col(label)).alias(f"_cy{i}") for i in range(p)]
        aggs += [F.sum(F.col(label) * F.col(label)).alias("_vy"), F.lit(None).cast("double").alias("_my")]
        aggs += [F.lit(None).cast("double").alias(f"_m{i}") for i in range(p)]
    return complete.groupBy(*groups).agg(*aggs)


def _solve_batch(pdf: pd.DataFrame, p: int, intercept: bool) -> pd.DataFrame:
    m = len(pdf)
    G = np.zeros((m, p, p))
    for i, j in _pairs(p):
        G[:, i, j] = pdf[f"_c{i}_{j}"].to_numpy(dtype=float)
        G[:, j, i] = G[:, i, j]
    g = np.stack([pdf[f"_cy{i}"].to_numpy(dtype=float) for i in range(p)], axis=1) if p else np.zeros((m, 0))
    n = pdf["_n"].to_numpy(dtype=float)
    vy = pdf["_vy"].to_numpy(dtype=float)
    pinv = np.linalg.pinv(G) if p else np.zeros((m, 0, 0))
    beta = np.einsum("mij,mj->mi", pinv, g)
    quad = np.einsum("mi,mij,mj->m", beta, G, beta)
    cross = np.einsum("mi,mi->m", beta, g)
    rank = np.linalg.matrix_rank(G) if p else np.zeros(m, dtype=int)
    if intercept:
        mx = np.stack([pdf[f"_m{i}"].to_numpy(dtype=float) for i in range(p)], axis=1) if p else np.zeros((m, 0))
        my = pdf["_my"].to_numpy(dtype=float)
        sse = n * np.maximum(vy - 2 * cross + quad, 0.0)
        sst = n * vy
        icpt = my - np.einsum("mi,mi->m", mx, beta)
    else:
        mx = None
        my = np.full(m, np.nan)
        sse = np.maximum(vy - 2 * cross + quad, 0.0)
        sst = vy
        icpt = np.zeros(m)
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = np.where(sst > 0, 1.0 - sse / np.where(sst > 0, sst, 1.0), np.nan)
    out = pdf[[c for c in pdf.columns if not c.startswith("_")]].copy()
    out["n"] = pdf["_n"].astype("int64")
    out["intercept"] = icpt if intercept else np.nan
    out["coef"] = list(beta)
    out["r2"] = r2
    out["sse"] = sse
    out["rank"] = rank.astype("int32")
    diag = np.full((m, p), np.nan)
    full = rank == p
    if full.any():
        diag[full] = np.diagonal(np.linalg.inv(G[full]), axis1=1, axis2=2)
    out["xtx_inv_diag"] = list(diag)
    out["mean_x"] = list(mx) if mx is not None else [None] * m
    out["mean_y"] = my
    out["r2"] = out["r2"].astype(float).where(~np.isnan(out["r2"].astype(float)), None)
    return out


def fit_groups(moments: DataFrame, groups: Sequence[str], features: Sequence[str], intercept: bool = True) -> DataFrame:
    """Solve every group's least-squares problem from its moment row.

    Returns ``groups`` plus ``n, intercept, coef, r2, sse, rank, xtx_inv_diag,
    mean_x, mean_y``.  With an intercept the slopes are ``pinv(Cov(X)) Cov(X, y)``
    (least-norm slopes) and ``r2`` is centred; without one they are
    ``pinv(X'X) X'y`` and ``r2`` is uncentred.  ``r2`` is NULL when its
    denominator is 0.  ``xtx_inv_diag`` is the diagonal of the inverse
    (centred for intercept models) when the matrix has full rank.
    """
    p = len(features)
    group_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moments.schema.fields if f.name in groups)
    schema = f"{group_ddl}, {FIT_FIELDS}"

    def solve(batches):
        for pdf in batches:
            if len(pdf):
                yield _solve_batch(pdf, p, intercept)

    return moments.mapInPandas(solve, schema=schema)


def predict(df: DataFrame, fits: DataFrame, groups: Sequence[str], features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Rows joined to their group's fit with ``intercept + sum(coef * feature)``; NULL feature gives NULL."""
    joined = df.join(fits.select(*groups, F.col("intercept").alias("_icpt"), F.col("coef").alias("_coef")), list(groups), "inner")
    pred = F.coalesce(F.col("_icpt"), F.lit(0.0))
    for i, f in enumerate(features):
        pred = pred + F.col("_coef")[i] * F.col(f)
    return joined.withColumn(out, pred).drop("_icpt", "_coef")


# Student t distribution, for coefficient tests of small models.

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic."""
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc_reg(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(q: float, df: float) -> float:
    """Quantile of the Student t distribution for ``q`` in (0.5, 1), by bisection on the CDF."""
    lo, hi = 0.0, 1.0
    while 1.0 - t_two_sided_p(hi, df) / 2.0 < q:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 1.0 - t_two_sided_p(mid, df) / 2.0 < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
