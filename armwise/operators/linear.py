"""Linear outcome models fitted from moments, for every fold and candidate at once.

A squared-loss linear model depends on its training rows only through their
count, means and covariance matrix.  So one grouped aggregation over
(group, repeat, fold) blocks yields every training and validation set of a
repeated k-fold search: a training set is the merge of the other folds'
moments, and a candidate's held-out RMSE follows from the held-out fold's
moments without touching the rows again.  What reaches the Spark driver is
one (p+1) x (p+1) matrix per block, bounded by the design (groups x repeats
x folds), never by the number of rows.

Features are standardized with the training set's mean and population
deviation (a constant feature gets scale 1), and the intercept is the
training mean of the outcome, as a scaler fitted inside each fold would do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The elastic-net grid: 20 log-spaced alphas in [1e-3, 1e2] x 10 L1 ratios in [0.05, 1].
ENET_ALPHAS = tuple(float(a) for a in np.logspace(-3, 2, 20))
ENET_L1_RATIOS = tuple(float(r) for r in np.linspace(0.05, 1.0, 10))


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance of features followed by the outcome."""
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if n == 0:
            return self
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cov = (self.n * self.cov + other.n * other.cov + np.outer(d, d) * (self.n * other.n / n)) / n
        return Moments(n, mean, cov)


    def without(self, part: "Moments") -> "Moments":
        """The moments of the other rows, `part` being those of some of them."""
        n = self.n - part.n
        if n == 0:
            return Moments(0, self.mean * 0, self.cov * 0)
        mean = (self.n * self.mean - part.n * part.mean) / n
        d = part.mean - mean
        cov = (self.n * self.cov - part.n * part.cov - np.outer(d, d) * (n * part.n / self.n)) / n
        return Moments(n, mean, cov)


def merge_all(parts: Sequence[Moments]) -> Moments:
    out = parts[0]
    for m in parts[1:]:
        out = out.merge(m)
    return out


def moments_of(x: np.ndarray) -> Moments:
    """The moments of a matrix's rows."""
    # A constant column's own value, as its rounded mean would leave a tiny variance.
    mean = np.where(x.min(axis=0) == x.max(axis=0), x[0], x.mean(axis=0))
    d = x - mean
    return Moments(len(x), mean, d.T @ d / len(x))


def _partial_moments(keys: int):
    """Per partition and group: count, mean and co-moment matrix (flattened), over rows without missing values."""
    import pyarrow as pa

    def run(batches):
        acc: dict[tuple, Moments] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = batch.schema.types[:keys]
            x = batch.column(keys).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            known = ~np.isnan(x).any(axis=1)
            groups = list(zip(*(batch.column(i).to_pylist() for i in range(keys)), strict=True))
            number = {g: i for i, g in enumerate(dict.fromkeys(groups))}
            group = np.array([number[g] for g in groups])
            for key, i in number.items():
                part = x[known & (group == i)]
                if not len(part):
                    continue
                m = moments_of(part)
                acc[key] = acc[key].merge(m) if key in acc else m
        if acc:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*acc), kinds)]
            columns += [pa.array([m.n for m in acc.values()]), pa.array([m.mean for m in acc.values()]),
                        pa.array([m.cov.ravel() for m in acc.values()])]
            yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])
    return run


# Partitions' summaries are merged in this many bunches per group first, so no task holds a matrix from each of them.
MERGE_BUNCHES = 64


def _merge_partials(cols_count: int, keys: list[str]):
    import pandas as pd

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [Moments(int(n), np.asarray(mu, dtype=float),
                         np.asarray(c, dtype=float).reshape(cols_count, cols_count))
                 for n, mu, c in zip(pdf["_n"], pdf["_mean"], pdf["_cov"])]
        m = merge_all(parts)
        return pd.DataFrame([(*key, m.n, m.mean.tolist(), m.cov.ravel().tolist())],
                            columns=[*keys, "_n", "_mean", "_cov"])
    return run


def moments_frame(df: DataFrame, group_cols: Sequence[str], features: Sequence[str],
                  label: str) -> DataFrame:
    """The grouped moments as a DataFrame: (group..., _n, _mean, _cov flattened).

    One row per group; see `group_moments` for how they are computed.
    """
    group_cols = list(group_cols)
    cols = [*features, label]
    # One array instead of a column for each feature keeps the plan small.
    rows = df.select(*group_cols, F.array(*[F.col(c).cast("double") for c in cols]).alias("_x"))
    key_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in rows.schema.fields if f.name in group_cols)
    schema = f"{key_fields}, _n bigint, _mean array<double>, _cov array<double>"
    partials = rows.mapInArrow(_partial_moments(len(group_cols)), schema).withColumn(
        "_bunch", F.spark_partition_id() % MERGE_BUNCHES)
    keys = [*group_cols, "_bunch"]
    bunches = partials.groupBy(*keys).applyInPandas(_merge_partials(len(cols), keys), schema + ", _bunch int")
    return bunches.drop("_bunch").groupBy(*group_cols).applyInPandas(_merge_partials(len(cols), group_cols), schema)


# Tasks that summarize overlapping groups: each sends one matrix per group, whatever the number of its rows.
SHARED_TASKS = 24


def _shared_partials(batches):
    import pyarrow as pa
    acc: dict[int, Moments] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
        group = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(x)), np.diff(batch.column(0).offsets.to_numpy()))
        known = ~np.isnan(x).any(axis=1)[row]
        group, row = group[known], row[known]
        order = np.argsort(group, kind="stable")
        keys, starts = np.unique(group[order], return_index=True)
        for key, at in zip(keys.tolist(), np.split(row[order], starts[1:])):
            m = moments_of(x[at])
            acc[key] = acc[key].merge(m) if key in acc else m
    for key, m in acc.items():
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([m.n]), pa.array([m.mean]),
                                          pa.array([m.cov.ravel()])], ["_group", "_n", "_mean", "_cov"])


def shared_moments(df: DataFrame, groups: str, features: Sequence[str], label: str) -> DataFrame:
    """Moments of groups that overlap: (_group, _n, _mean, _cov flattened).

    The array column `groups` numbers the groups a row belongs to, so a row is read once and never copied for them.
    """
    values = F.array(*[F.col(c).cast("double") for c in [*features, label]])
    schema = "_group int, _n bigint, _mean array<double>, _cov array<double>"
    partials = df.select(F.col(groups).cast("array<int>"), values).coalesce(SHARED_TASKS).mapInArrow(_shared_partials, schema)
    return partials.groupBy("_group").applyInPandas(_merge_partials(len(features) + 1, ["_group"]), schema)


def group_moments(df: DataFrame, group_cols: Sequence[str], features: Sequence[str],
                  label: str) -> dict[tuple, Moments]:
    """Moments of (features..., label) per group, over rows complete in all of them.

    Each partition reduces its rows to one (count, mean, co-moment) summary
    per group with numpy; the summaries are merged per group with the
    parallel-variance formula, so a group's merge sees one row per input
    partition, never the group's rows.  Only the merged (p+1)^2 matrices
    reach the Spark driver.
    """
    merged = moments_frame(df, group_cols, features, label)
    q = len(features) + 1
    return {tuple(r[g] for g in group_cols): Moments(int(r["_n"]), np.asarray(r["_mean"], dtype=float),
                                                      np.asarray(r["_cov"], dtype=float).reshape(q, q))
            for r in merged.collect()}


@dataclass(frozen=True)
class LinearFit:
    """y = intercept + coef . x on the raw feature scale, plus the scaling used."""
    features: tuple[str, ...]
    intercept: float
    coef: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def predict(self) -> Column:
        """The prediction as a column expression over the raw feature columns."""
        expr = F.lit(self.intercept)
        for c, b in zip(self.features, self.coef):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * F.col(c)
        return expr

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The prediction for each row of a matrix of raw features."""
        return x @ self.coef + self.intercept

    @property
    def scaled_coef(self) -> np.ndarray:
        return self.coef * self.scale


def _standardized(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    p = len(m.mean) - 1
    sd = np.sqrt(np.clip(np.diag(m.cov)[:p], 0.0, None))
    scale = np.where(sd > 0, sd, 1.0)
    c_xx = m.cov[:p, :p] / np.outer(scale, scale)
    c_xy = m.cov[:p, p] / scale
    return c_xx, c_xy, scale


def elastic_net(m: Moments, features: Sequence[str], alpha: float, l1_ratio: float,
                tol: float = 1e-7, max_iter: int = 10_000) -> LinearFit:
    """Elastic net on standardized features by cyclic coordinate descent on moments.

    Minimizes (1/2n)|y - b0 - Zw|^2 + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2,
    the objective of the usual elastic net, with Z the training-standardized
    features.  Only the p x p moment matrix is used.
    """
    c_xx, c_xy, scale = _standardized(m)
    p = len(c_xy)
    w = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    diag = np.diag(c_xx) + l2
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = c_xy[j] - c_xx[j] @ w + c_xx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    coef = w / scale
    center = m.mean[:p]
    intercept = float(m.mean[p] - coef @ center)
    return LinearFit(tuple(features), intercept, coef, center, scale)


def ordinary_least_squares(m: Moments, features: Sequence[str]) -> LinearFit:
    """Least squares on standardized features (a pseudo-inverse for collinear columns)."""
    c_xx, c_xy, scale = _standardized(m)
    w = np.linalg.pinv(c_xx) @ c_xy
    coef = w / scale
    center = m.mean[:-1]
    return LinearFit(tuple(features), float(m.mean[-1] - coef @ center), coef, center, scale)


def mse_on(m: Moments, fit: LinearFit) -> float:
    """Mean squared error of `fit` over the rows summarized by `m`."""
    p = len(fit.coef)
    v = fit.coef
    var_res = m.cov[p, p] - 2.0 * v @ m.cov[:p, p] + v @ m.cov[:p, :p] @ v
    bias = m.mean[p] - fit.intercept - v @ m.mean[:p]
    return float(max(var_res, 0.0) + bias * bias)


def enet_candidates(alphas: Sequence[float] = ENET_ALPHAS,
                    l1_ratios: Sequence[float] = ENET_L1_RATIOS) -> list[dict]:
    return [{"alpha": float(a), "l1_ratio": float(r)} for a in alphas for r in l1_ratios]


def _lasso_step(gram: np.ndarray, b: np.ndarray, l1: float, l2: float, w: np.ndarray, at: np.ndarray,
                sign: np.ndarray) -> tuple[np.ndarray, float]:
    """Move the coefficients `at` towards their best values under the given signs; also returns the gain.

    The best values solve a linear system.  On the way there, the objective is lowest at a point where some
    coefficient becomes zero, or at the end.
    """
    part = gram[np.ix_(at, at)] + (l2 + 1e-11) * np.eye(len(at))
    old = w[at]
    step = np.linalg.solve(part, b[at] - l1 * sign[at]) - old
    with np.errstate(divide="ignore", invalid="ignore"):
        stops = -old / step
    stops = np.append(stops[(stops > 0) & (stops < 1)], 1.0)
    slope, bend = step @ (part @ old - b[at]), step @ part @ step
    points = old + stops[:, None] * step
    cost = stops * slope + 0.5 * stops**2 * bend + l1 * (np.abs(points).sum(axis=1) - np.abs(old).sum())
    best = int(np.argmin(cost))
    out = w.copy()
    out[at] = points[best]
    if stops[best] < 1.0:
        out[at[np.argmin(np.abs(points[best]))]] = 0.0
    return out, -float(cost[best])


def _active_set(gram: np.ndarray, b: np.ndarray, l1: float, l2: float, w: np.ndarray,
                tol: float = 1e-8, entering: int = 8) -> np.ndarray:
    """The elastic-net coefficients for one penalty, from a nearby solution `w`.

    Coefficients that would lower the objective enter, a few at a time, and the non-zero ones are solved for exactly.
    With more features than rows this takes a few small solves, where coordinate descent creeps.
    """
    while True:
        slope = gram @ w + l2 * w - b
        sign = np.sign(w)
        excess = np.where(sign == 0, np.abs(slope) - l1, 0.0)
        settled = np.all(np.abs(slope + l1 * sign)[sign != 0] <= tol)
        if settled:
            new = np.argsort(-excess)[:entering]
            new = new[excess[new] > tol]
            if not len(new):
                return w
            sign[new] = -np.sign(slope[new])
        moved, gain = _lasso_step(gram, b, l1, l2, w, np.flatnonzero(sign), sign)
        if gain <= 1e-15 and settled and entering > 1:
            entering = 1  # together they stood in each other's way; one alone always gains
        elif gain <= 1e-15:
            return w
        else:
            w = moved


def fit_candidates(m: Moments, features: Sequence[str], candidates: Sequence[dict]) -> list[LinearFit]:
    """One fit per candidate: elastic net unless the candidate asks for `ols`.

    Elastic nets of one L1 ratio are solved from the largest alpha to the smallest, each from the solution before.
    """
    c_xx, c_xy, scale = _standardized(m)
    fits: dict[int, LinearFit] = {}
    nets = [i for i, c in enumerate(candidates) if c.get("model", "elastic_net") == "elastic_net"]
    ratio, w = None, np.zeros(len(c_xy))
    for i in sorted(nets, key=lambda i: (candidates[i]["l1_ratio"], -candidates[i]["alpha"])):
        alpha = candidates[i]["alpha"]
        if candidates[i]["l1_ratio"] != ratio:
            ratio, w = candidates[i]["l1_ratio"], np.zeros(len(c_xy))
        w = _active_set(c_xx, c_xy, alpha * ratio, alpha * (1.0 - ratio), w)
        coef, center = w / scale, m.mean[:-1]
        fits[i] = LinearFit(tuple(features), float(m.mean[-1] - coef @ center), coef, center, scale)
    return [fits[i] if i in fits else ordinary_least_squares(m, features) for i in range(len(candidates))]


def search_from_blocks(blocks: dict[tuple, Moments], features: Sequence[str],
                       candidates: Sequence[dict]) -> tuple[list[tuple], int]:
    """Score every candidate on every (repeat, fold) block of one search.

    `blocks` maps (repeat, fold) to the fold's moments.  Returns the score
    rows (candidate, repeat, fold, train_rmse, valid_rmse) and the index of
    the candidate with the lowest mean held-out RMSE (the first on ties).
    """
    scores = []
    for r in sorted({r for r, _ in blocks}):
        folds = sorted(f for rr, f in blocks if rr == r)
        for f in folds:
            train = merge_all([blocks[(r, g)] for g in folds if g != f])
            valid = blocks[(r, f)]
            for ci, fit in enumerate(fit_candidates(train, features, candidates)):
                scores.append((ci, r, f, float(np.sqrt(mse_on(train, fit))), float(np.sqrt(mse_on(valid, fit)))))
    return scores, best_candidate(scores, len(candidates))


def best_candidate(scores: Sequence[tuple], n: int) -> int:
    """Of `n` candidates, the one with the lowest mean held-out RMSE in score rows that have all of them for each fold."""
    total = np.zeros(n)
    for ci, _, _, _, valid in scores:
        total[ci] += valid
    return int(np.argmin(total / max(len(scores) // n, 1)))
