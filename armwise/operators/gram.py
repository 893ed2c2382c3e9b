"""One moment pass for linear work: correlation, VIF, pruning and OLS.

A single global aggregate returns the count, means and centred second
moments of the chosen columns (Spark's covariance aggregates merge partial
results stably, so there is no cancellation from raw sums of squares).  The
p x p matrix is all that reaches the Spark driver; every fit, VIF and pruning
round afterwards works on it without rescanning the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIORITY_PREFIXES = ("STAI_", "PROMIS_", "PSS_", "PANAS_", "MAAS_", "FFMQ_", "AQ")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Count, means and population covariance matrix of `cols` over complete rows.

    Each partition reduces its rows to (count, mean, co-moment matrix) with
    numpy and the partials are merged with the parallel-variance formula
    (see `linear.moments_frame`), so a wide matrix is one pass and not one
    aggregate expression per pair of columns.
    """
    from armwise.operators.linear import moments_frame
    cols = list(cols)
    p = len(cols)
    rows = moments_frame(df.withColumn("_all", F.lit(0)), ["_all"], cols[:-1], cols[-1]).collect()
    if not rows or int(rows[0]["_n"]) == 0:
        return {"cols": cols, "n": 0, "mean": np.full(p, np.nan), "cov": np.full((p, p), np.nan)}
    r = rows[0]
    mean = np.asarray(r["_mean"], dtype=float)
    cov = np.asarray(r["_cov"], dtype=float).reshape(p, p)
    return {"cols": cols, "n": int(r["_n"]), "mean": mean, "cov": cov}


def correlation(m: dict) -> np.ndarray:
    """Correlation matrix from the moments; NaN rows/columns for constant features."""
    sd = np.sqrt(np.diag(m["cov"]))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = m["cov"] / np.outer(sd, sd)
    const = ~(sd > 0)
    r[const, :] = np.nan
    r[:, const] = np.nan
    np.fill_diagonal(r, np.where(const, np.nan, 1.0))
    return r


def r_squared_each(r: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """R^2 of each feature regressed (with intercept) on all the others.

    Works on the correlation matrix, so scaling does not matter: the diagonal of its inverse is 1 / (1 - R^2).  One
    decomposition serves all features.  A feature that takes part in an exact linear relation, which makes the matrix
    singular, gets R^2 = 1, and a constant feature NaN.
    """
    out = np.full(r.shape[0], np.nan)
    known = np.flatnonzero(~np.isnan(np.diag(r)))
    if not len(known):
        return out
    size, axes = np.linalg.eigh(r[np.ix_(known, known)])
    null = size <= tol
    inverse = (axes[:, ~null] ** 2 / size[~null]).sum(axis=1)
    related = (axes[:, null] ** 2).sum(axis=1) > 1e-8
    r2 = np.clip(1.0 - 1.0 / np.maximum(inverse, 1.0), 0.0, 1.0)
    out[known] = np.where(related | (r2 > 1.0 - tol), 1.0, r2)
    return out


def vif_from_r2(r2: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        v = 1.0 / (1.0 - r2)
    return np.where(r2 >= 1.0, np.inf, v)


def prune_collinear(m: dict, threshold: float = 5.0, exempt: Sequence[str] = ()) -> list[dict]:
    """Drop features one at a time until no VIF exceeds `threshold`.

    Each round: candidates are features with VIF above the threshold; among
    them take the pairs at the largest absolute correlation.  If that is 0,
    drop the candidate with the highest VIF; otherwise drop the member of
    those pairs with the highest VIF, preferring item-level names (prefixes
    STAI_, PROMIS_, PSS_, PANAS_, MAAS_, FFMQ_, AQ).  VIF ties go to the
    smaller name.  Exempt features take no part.  Returns one record per
    feature: feature, dropped, drop_order, vif.
    """
    cols = [c for c in m["cols"] if c not in set(exempt)]
    idx = {c: m["cols"].index(c) for c in cols}
    full_r = correlation(m)
    remaining = list(cols)
    records = {}
    order = 0
    while remaining:
        sub = full_r[np.ix_([idx[c] for c in remaining], [idx[c] for c in remaining])]
        vifs = vif_from_r2(r_squared_each(sub))
        vif_of = dict(zip(remaining, vifs))
        cand = [c for c in remaining if not np.isnan(vif_of[c]) and vif_of[c] > threshold]
        if not cand:
            break
        csub = np.abs(full_r[np.ix_([idx[c] for c in cand], [idx[c] for c in cand])])
        csub = np.nan_to_num(csub, nan=0.0)
        np.fill_diagonal(csub, 0.0)
        top = csub.max() if csub.size else 0.0
        if top == 0.0:
            pool = cand
        else:
            members = set()
            for i in range(len(cand)):
                for j in range(i + 1, len(cand)):
                    if abs(csub[i, j] - top) <= 1e-12:
                        members.update([cand[i], cand[j]])
            preferred = [c for c in members if c.startswith(PRIORITY_PREFIXES)]
            pool = preferred or sorted(members)
        drop = sorted(pool, key=lambda c: (-vif_of[c], c))[0]
        order += 1
        records[drop] = {"feature": drop, "dropped": True, "drop_order": order,
                         "vif": float(vif_of[drop])}
        remaining.remove(drop)
    if remaining:
        sub = full_r[np.ix_([idx[c] for c in remaining], [idx[c] for c in remaining])]
        for c, v in zip(remaining, vif_from_r2(r_squared_each(sub))):
            records[c] = {"feature": c, "dropped": False, "drop_order": None, "vif": float(v)}
    return [records[c] for c in cols]


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> dict:
    """Ordinary least squares with intercept from one moment pass.

    Returns terms (intercept first), coefficients, standard errors (residual
    variance on n - p - 1 degrees of freedom), r2, n and df_resid, plus the
    coefficient covariance matrix.
    """
    m = moments(df, [*xs, y])
    n, p = m["n"], len(xs)
    sxx = m["cov"][:p, :p]
    sxy = m["cov"][:p, p]
    syy = m["cov"][p, p]
    beta = np.linalg.solve(sxx, sxy)
    mx, my = m["mean"][:p], m["mean"][p]
    b0 = my - mx @ beta
    rss = max(n * (syy - sxy @ beta), 0.0)
    df_resid = n - p - 1
    sigma2 = rss / df_resid if df_resid > 0 else np.nan
    sxx_inv = np.linalg.inv(sxx) / n
    cov_b = sigma2 * sxx_inv
    var_b0 = sigma2 / n + mx @ cov_b @ mx
    cov = np.zeros((p + 1, p + 1))
    cov[0, 0] = var_b0
    cov[0, 1:] = cov[1:, 0] = -(cov_b @ mx)
    cov[1:, 1:] = cov_b
    r2 = 1.0 - rss / (n * syy) if syy > 0 else np.nan
    return {"terms": ["intercept", *xs], "coef": [float(b0), *map(float, beta)],
            "se": [float(np.sqrt(max(v, 0.0))) for v in np.diag(cov)],
            "cov": cov, "r2": float(r2), "n": n, "df_resid": df_resid,
            "sigma2": float(sigma2), "mean": m["mean"]}
