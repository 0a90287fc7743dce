"""Regularised linear fare regression from distributed sufficient statistics.

The objective, with squared loss and a free intercept, is

    (1/2n) * sum (y - w.z - b)^2 + alpha * (rho * |w|_1 + (1 - rho) * |w|_2^2 / 2)

over the design z: standardised numeric inputs and 0/1 category indicators.

Every quantity the fit, the scaler and a held-out error need is a moment of
the raw design a = [1, r, y]: n, sums, and the cross-product matrix A = sum a a'.
One Spark pass computes A per group (per cross-validation fold) with NumPy
inside each task over Arrow batches, then sums the per-task matrices with a
small shuffle. The driver receives groups x (p + 2)^2 numbers, independent of
the number of rows, and solves the p x p problem exactly: a linear solve for
ridge, covariance coordinate descent for lasso and elastic net. So thirty
candidates x five folds need a single pass over the data, not 150 fits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.config import MODEL_HOUR_PERIOD, MODEL_WEEKDAY_PERIOD, NUMERIC, TARGET
from cabcast.operators.features import cyclic_columns

PENALTIES = ("l1", "l2", "elasticnet")


def penalty_ratio(penalty: str, l1_ratio: float | None = None) -> float:
    """Share rho of the L1 term: 1 for 'l1', 0 for 'l2', `l1_ratio` for 'elasticnet'."""
    if penalty == "l1":
        return 1.0
    if penalty == "l2":
        return 0.0
    if penalty == "elasticnet":
        return float(l1_ratio or 0.0)
    raise ValueError(f"penalty must be one of {PENALTIES}, not {penalty!r}")


# ---------------------------------------------------------------------------
# Sufficient statistics
# ---------------------------------------------------------------------------

def _design_inputs(df: DataFrame, numeric: Sequence[str], levels: Mapping[str, Sequence[str]],
                   label: str, group: Column | None) -> DataFrame:
    """Numeric inputs, one level index per categorical input, label and group."""
    cols = [F.col(c).cast("double").alias(f"n{i}") for i, c in enumerate(numeric)]
    for i, (c, lv) in enumerate(levels.items()):
        arr = F.array(*[F.lit(x) for x in lv]) if lv else F.array().cast("array<string>")
        cols.append(F.coalesce(F.array_position(arr, F.col(c)).cast("int") - 1, F.lit(-1)).alias(f"c{i}"))
    cols.append(F.col(label).cast("double").alias("y"))
    cols.append((group if group is not None else F.lit(0)).cast("int").alias("g"))
    return df.select(*cols)


def moment_matrices(df: DataFrame, numeric: Sequence[str], levels: Mapping[str, Sequence[str]],
                    label: str = TARGET, group: Column | None = None,
                    shift: Sequence[float] | None = None) -> dict[int, np.ndarray]:
    """A = sum a a' per group, a = [1, r - shift, y - shift_y], r = numerics then indicators.

    `shift` (one value per numeric input plus one for the label) centres values
    near zero before squaring, which keeps the sums well conditioned. Each task
    emits only the upper triangle of its symmetric sums, and the triangles are
    added by a distributed aggregate, so the driver receives one triangle per
    group however many tasks ran.
    """
    n_num = len(numeric)
    sizes = [len(lv) for lv in levels.values()]
    p = n_num + sum(sizes)
    dim = p + 2
    offsets = np.cumsum([n_num] + sizes[:-1]).tolist() if sizes else []
    sh = np.zeros(n_num + 1) if shift is None else np.asarray(shift, dtype=float)
    upper = np.triu_indices(dim)

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            if b.empty:
                continue
            m = len(b)
            a = np.zeros((m, dim))
            a[:, 0] = 1.0
            for i in range(n_num):
                a[:, 1 + i] = b[f"n{i}"].to_numpy(dtype=float) - sh[i]
            for k, off in enumerate(offsets):
                idx = b[f"c{k}"].to_numpy()
                hit = idx >= 0
                a[np.nonzero(hit)[0], 1 + off + idx[hit]] = 1.0
            a[:, dim - 1] = b["y"].to_numpy(dtype=float) - sh[n_num]
            g = b["g"].to_numpy()
            for gv in np.unique(g):
                sub = a[g == gv]
                prod = sub.T @ sub
                key = int(gv)
                acc[key] = acc[key] + prod if key in acc else prod
        for key, mat in acc.items():
            yield pd.DataFrame({"g": [key], "m": [mat[upper].tolist()]})

    parts = _design_inputs(df, numeric, levels, label, group).mapInPandas(
        per_task, "g INT, m ARRAY<DOUBLE>")
    summed = parts.select("g", F.posexplode("m").alias("pos", "v")).groupBy("g", "pos").agg(F.sum("v").alias("v"))
    tri: dict[int, np.ndarray] = {}
    for r in summed.collect():
        tri.setdefault(r["g"], np.zeros(len(upper[0])))[r["pos"]] = r["v"]
    out = {}
    for g, v in tri.items():
        mat = np.zeros((dim, dim))
        mat[upper] = v
        out[g] = mat + np.triu(mat, 1).T
    return out


# ---------------------------------------------------------------------------
# Solver on moments
# ---------------------------------------------------------------------------

@dataclass
class Moments:
    """Moments of one row set, in the shifted raw coordinates."""
    A: np.ndarray
    n_numeric: int

    @property
    def n(self) -> float:
        return float(self.A[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.A + other.A, self.n_numeric)


def _scaler(mom: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Per design entry: centre c and factor d so that z = d * (r - c)."""
    n = mom.n
    p = mom.A.shape[0] - 2
    mean = mom.A[0, 1:p + 1] / n
    var = np.diag(mom.A)[1:p + 1] / n - mean ** 2
    c = np.zeros(p)
    d = np.ones(p)
    k = mom.n_numeric
    c[:k] = mean[:k]
    sd = np.sqrt(np.maximum(var[:k], 0.0))
    # a deviation that is zero up to rounding marks a constant column, which scales to 0; the
    # rounding grows with the squares that cancel when the rows lie away from the shift
    size = np.sqrt(np.diag(mom.A)[1:k + 1] / n)
    tiny = sd <= np.maximum(1e-12 * np.maximum(1.0, np.abs(mean[:k])), 1e-6 * size)
    d[:k] = np.where(tiny, 0.0, 1.0 / np.where(tiny, 1.0, sd))
    return c, d


def _exact_on_support(G: np.ndarray, q: np.ndarray, w: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """The exact minimiser if the support and signs of `w` are the optimal ones, else None.

    On a fixed sign pattern the objective is a convex quadratic, so one linear
    solve gives its minimiser; it is the global one when the signs hold and
    every coordinate outside the support satisfies |q_j - (Gw)_j| <= l1.
    """
    active = np.nonzero(w)[0]
    if len(active) == 0:
        return None
    signs = np.sign(w[active])
    H = G[np.ix_(active, active)] + l2 * np.eye(len(active))
    rhs = q[active] - l1 * signs
    try:
        wa = np.linalg.solve(H, rhs)
    except np.linalg.LinAlgError:
        wa = np.linalg.lstsq(H, rhs, rcond=None)[0]
    if not np.all(np.sign(wa) == signs):
        return None
    cand = np.zeros_like(w)
    cand[active] = wa
    grad = q - G @ cand - l2 * cand
    if not np.allclose(grad[active], l1 * signs, rtol=1e-8, atol=1e-10 * max(1.0, l1)):
        return None
    outside = np.setdiff1d(np.arange(len(w)), active)
    if len(outside) and np.max(np.abs(grad[outside])) > l1 * (1 + 1e-9) + 1e-12:
        return None
    return cand


def _best_towards(H: np.ndarray, q: np.ndarray, l1: float, w: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The lowest of `target` and the points on the way from `w` to it where a coefficient becomes zero."""
    turning = np.flatnonzero(w * target < 0)
    share = np.append(w[turning] / (w[turning] - target[turning]), 1.0)
    points = w + share[:, None] * (target - w)
    points[np.arange(len(turning)), turning] = 0.0
    return points[np.argmin(0.5 * np.einsum("ij,jk,ik->i", points, H, points) - points @ q + l1 * np.abs(points).sum(1))]


def solve_penalised(G: np.ndarray, q: np.ndarray, alpha: float, rho: float, max_steps: int = 10_000) -> np.ndarray:
    """argmin 0.5 w'Gw - q'w + alpha (rho |w|_1 + (1 - rho) |w|^2 / 2) for PSD G.

    Ridge is one linear solve. With an L1 part the penalty falls from the value at which all
    coefficients are zero down to the one asked for, and each solution starts from the one before.
    A step solves exactly for the non-zero coefficients and goes there, or stops where one of
    them becomes zero if that is lower; when they are settled, the coefficient
    whose slope exceeds the penalty most joins them. The effort follows the number of these
    changes, not the conditioning of G, which few rows or indicator groups make singular.
    """
    p = len(q)
    l2 = alpha * (1.0 - rho)
    if p == 0:
        return np.zeros(0)
    H = G + l2 * np.eye(p)
    if rho == 0.0 or alpha == 0.0:
        try:
            return np.linalg.solve(H, q)
        except np.linalg.LinAlgError:
            return np.linalg.lstsq(H, q, rcond=None)[0]
    w, steps = np.zeros(p), 0
    usable, slight = np.diag(H) > 0.0, 1e-11 * np.diag(H).max(initial=0.0)
    least, most = alpha * rho, np.abs(q).max()
    for l1 in [*np.geomspace(most, least, 2 + int(np.log2(most / least)))[1:-1], least] if most > least else []:
        signs = np.sign(w)
        while steps < max_steps:
            steps += 1
            active = np.flatnonzero(signs)
            if len(active):
                own = H[np.ix_(active, active)]
                target = np.linalg.solve(own + slight * np.eye(len(active)), q[active] - l1 * signs[active])
                w[active] = _best_towards(own, q[active], l1, w[active], target)
                if not np.array_equal(np.sign(w), signs):
                    signs = np.sign(w)
                    continue
            slope = np.where((signs == 0) & usable, q - H @ w, 0.0)
            joins = np.argmax(np.abs(slope))
            if abs(slope[joins]) <= l1 * (1 + 1e-9) + 1e-12:
                break
            signs[joins] = np.sign(slope[joins])
    exact = _exact_on_support(G, q, w, least, l2)
    return w if exact is None else exact


@dataclass
class LinearFit:
    """Fitted coefficients in the scaled design plus the scaler that defines it."""
    coef: np.ndarray
    intercept: float
    centre: np.ndarray
    factor: np.ndarray
    shift: np.ndarray

    def raw_coefficients(self) -> tuple[float, np.ndarray]:
        """Intercept and slopes in the shifted coordinates of the moments."""
        beta = self.factor * self.coef
        return self.intercept - float(self.shift[-1]) - float(beta @ self.centre), beta


def fit_moments(mom: Moments, alpha: float, rho: float, shift: np.ndarray) -> LinearFit:
    A = mom.A
    n = mom.n
    p = A.shape[0] - 2
    c, d = _scaler(mom)
    mean_r = A[0, 1:p + 1] / n
    mean_y = A[0, p + 1] / n
    cov_rr = A[1:p + 1, 1:p + 1] / n - np.outer(mean_r, mean_r)
    cov_ry = A[1:p + 1, p + 1] / n - mean_r * mean_y
    G = d[:, None] * cov_rr * d[None, :]
    q = d * cov_ry
    w = solve_penalised(G, q, alpha, rho)
    mean_z = d * (mean_r - c)
    b = mean_y + float(shift[-1]) - float(w @ mean_z)
    return LinearFit(w, b, c, d, shift)


def squared_error_sum(mom: Moments, fit: LinearFit) -> float:
    """Sum of (y - prediction)^2 over the rows behind `mom`."""
    b0, beta = fit.raw_coefficients()
    v = np.concatenate([[-b0], -beta, [1.0]])  # residual = v . a
    return float(max(v @ mom.A @ v, 0.0))


# ---------------------------------------------------------------------------
# The fare model as a reusable, savable unit
# ---------------------------------------------------------------------------

@dataclass
class FareModel:
    """Calendar stage, scaler, indicators and coefficients, applied as one expression."""
    numeric: list[str]
    levels: dict[str, list[str]]
    means: list[float]
    scales: list[float]  # 1 / deviation, or 0 for a constant column
    coefficients: list[float]
    intercept: float
    params: dict = field(default_factory=dict)
    weekday_period: float = MODEL_WEEKDAY_PERIOD
    hour_period: float = MODEL_HOUR_PERIOD

    def feature_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c, lvs in self.levels.items() for lv in lvs]

    def design(self) -> list[Column]:
        """Design entries as expressions of a feature row (scaled numerics, indicators)."""
        cyc = cyclic_columns("dayofweek", "hour", self.weekday_period, self.hour_period)
        out = []
        for c, m, s in zip(self.numeric, self.means, self.scales):
            src = cyc[c] if c in cyc else F.col(c)
            out.append((src - F.lit(m)) * F.lit(s))
        for c, lvs in self.levels.items():
            for lv in lvs:
                out.append(F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0)))
        return out

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for w, e in zip(self.coefficients, self.design()):
            if w != 0.0:
                expr = expr + F.lit(w) * e
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def coefficient_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.feature_names(), [float(w) for w in self.coefficients]))
        rows.append(("(intercept)", float(self.intercept)))
        return spark.createDataFrame(rows, "feature STRING, coefficient DOUBLE")

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FareModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the whole model as one JSON document at `path` (any Hadoop file system)."""
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        return cls.from_json(spark.read.text(path).first()[0])


def model_from_fit(fit: LinearFit, numeric: Sequence[str], levels: Mapping[str, Sequence[str]],
                   params: dict | None = None) -> FareModel:
    k = len(numeric)
    means = [float(fit.centre[i] + fit.shift[i]) for i in range(k)]
    return FareModel(
        numeric=list(numeric), levels={c: list(v) for c, v in levels.items()},
        means=means, scales=[float(x) for x in fit.factor[:k]],
        coefficients=[float(x) for x in fit.coef], intercept=float(fit.intercept),
        params=dict(params or {}),
    )


def model_input_frame(features: DataFrame) -> DataFrame:
    """Feature rows with the model's calendar cycles added (periods 6 and 23)."""
    return features.withColumns(cyclic_columns("dayofweek", "hour"))


def global_shift(df: DataFrame, numeric: Sequence[str], label: str = TARGET) -> np.ndarray:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(list(numeric) + [label])]).first()
    return np.array([row[f"m{i}"] or 0.0 for i in range(len(numeric) + 1)])


def fit_fare_model(model_rows: DataFrame, levels: Mapping[str, Sequence[str]], alpha: float = 0.01,
                   penalty: str = "l2", l1_ratio: float = 0.0, max_iter: int | None = None,
                   numeric: Sequence[str] = NUMERIC) -> FareModel:
    """Fit the whole fare model on model rows (distance, price and means non-null)."""
    data = model_input_frame(model_rows)
    shift = global_shift(data, numeric)
    mats = moment_matrices(data, numeric, levels, shift=shift)
    if not mats:
        raise ValueError("no rows to fit")
    mom = Moments(sum(mats.values()), len(numeric))
    fit = fit_moments(mom, alpha, penalty_ratio(penalty, l1_ratio), shift)
    params = {"alpha": alpha, "penalty": penalty, "l1_ratio": l1_ratio, "max_iter": max_iter}
    return model_from_fit(fit, numeric, levels, params)
