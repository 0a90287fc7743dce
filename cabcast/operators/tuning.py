"""Cross-validation and random search for the fare model.

Folds are contiguous blocks of rows in key order. Their boundaries are found
by exact distributed selection (a few passes of bucket counts that narrow in
on the key at each boundary rank), so no global sort and no single-partition
window is needed. All candidates are then scored from one pass of per-fold
moment matrices (see `regression`).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.config import NUMERIC
from cabcast.operators.regression import (
    Moments, fit_moments, global_shift, model_input_frame, moment_matrices, penalty_ratio,
    squared_error_sum,
)

BUCKETS = 16_384


def keys_at_ranks(df: DataFrame, key: str, ranks: Sequence[int]) -> list[int]:
    """Exact values of an integer key at the given 0-based ranks (keys distinct).

    Each pass counts rows per (target, bucket) over the current candidate
    range of every target with a partial aggregate, then narrows each range to
    the bucket holding its rank. With 16,384 buckets a 64-bit key range
    resolves in at most five passes; typical ids need two or three.
    """
    if not ranks:
        return []
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    state = [[int(bounds["lo"]), int(bounds["hi"]), int(r)] for r in ranks]  # lo, hi, rank within [lo, hi]
    k, row_key = F.col(key), f"`{key}`"
    while any(lo < hi for lo, hi, _ in state):
        parts = []
        widths = []
        for t, (lo, hi, _) in enumerate(state):
            width = max(1, math.ceil((hi - lo + 1) / BUCKETS))
            widths.append(width)
            if lo < hi:
                bucket = F.when((k >= F.lit(lo)) & (k <= F.lit(hi)), F.expr(f"({row_key} - ({lo}L)) div {width}L"))
                parts.append(F.struct(F.lit(t).alias("t"), bucket.cast("long").alias("b")))
        counted = (df.select(F.inline(F.array(*parts))).where(F.col("b").isNotNull())
                   .groupBy("t", "b").count().collect())
        per_target: dict[int, dict[int, int]] = {}
        for r in counted:
            per_target.setdefault(r["t"], {})[r["b"]] = r["count"]
        for t, (lo, hi, rank) in enumerate(state):
            if lo >= hi:
                continue
            seen = 0
            for b in sorted(per_target.get(t, {})):
                c = per_target[t][b]
                if seen + c > rank:
                    new_lo = lo + b * widths[t]
                    state[t] = [new_lo, min(hi, new_lo + widths[t] - 1), rank - seen]
                    break
                seen += c
            else:
                raise ValueError("rank beyond the number of rows")
    return [lo for lo, _, _ in state]


def contiguous_fold(df: DataFrame, key: str = "ride_id", k: int = 5) -> tuple[Column, list[int]]:
    """Fold expression for `k` contiguous blocks in key order, and the block sizes.

    Block sizes differ by at most one; the first (n mod k) blocks are one row larger.
    """
    n = df.count()
    base, extra = divmod(n, k)
    sizes = [base + (1 if i < extra else 0) for i in range(k)]
    starts = list(np.cumsum(sizes)[:-1]) if n else []
    starts = [int(s) for s in starts if s < n]
    cuts = keys_at_ranks(df, key, starts)
    fold = F.lit(0)
    for c in cuts:
        fold = fold + (F.col(key) >= F.lit(c)).cast("int")
    return fold.cast("int"), sizes


def fold_moments(model_rows: DataFrame, levels: Mapping[str, Sequence[str]], k: int = 5,
                 key: str = "ride_id", numeric: Sequence[str] = NUMERIC):
    """Per-fold moment matrices of the model design, from one pass over the rows."""
    data = model_input_frame(model_rows)
    fold, sizes = contiguous_fold(data, key, k)
    shift = global_shift(data, numeric)
    mats = moment_matrices(data, numeric, levels, group=fold, shift=shift)
    moms = {g: Moments(m, len(numeric)) for g, m in mats.items()}
    return moms, shift, sizes


def cv_fold_errors(moms: dict[int, Moments], shift, alpha: float, penalty: str, l1_ratio: float,
                   k: int = 5) -> list[tuple[int, int, float | None]]:
    """(fold, n_test, mse) per fold for one setting."""
    rho = penalty_ratio(penalty, l1_ratio)
    out = []
    for f in range(k):
        test = moms.get(f)
        train = [m for g, m in moms.items() if g != f]
        if test is None or not train:
            out.append((f, int(test.n) if test else 0, None))
            continue
        tr = train[0]
        for m in train[1:]:
            tr = tr + m
        fit = fit_moments(tr, alpha, rho, shift)
        out.append((f, int(test.n), squared_error_sum(test, fit) / test.n))
    return out


def cv_score(errors) -> float | None:
    vals = [e for _, _, e in errors]
    if not vals or any(v is None for v in vals):
        return None
    return float(np.mean([-v for v in vals]))


def sample_candidates(n_trials: int = 30, seed: int = 42) -> list[dict]:
    """Random settings: alpha log-uniform in [1e-4, 1], max_iter in [200, 1000],
    penalty uniform over the three kinds, l1_ratio uniform in [0, 1] for elastic net."""
    rng = np.random.default_rng(seed)
    out = []
    for trial in range(n_trials):
        alpha = float(10 ** rng.uniform(-4.0, 0.0))
        max_iter = int(rng.integers(200, 1001))
        penalty = ("elasticnet", "l1", "l2")[int(rng.integers(0, 3))]
        l1_ratio = float(rng.uniform(0.0, 1.0)) if penalty == "elasticnet" else 0.0
        out.append({"trial": trial, "alpha": alpha, "max_iter": max_iter, "penalty": penalty, "l1_ratio": l1_ratio})
    return out


TRIALS_SCHEMA = "trial INT, alpha DOUBLE, max_iter INT, penalty STRING, l1_ratio DOUBLE, score DOUBLE"


def search(spark: SparkSession, moms, shift, n_trials: int = 30, seed: int = 42, k: int = 5) -> DataFrame:
    """Score the sampled candidates by cross-validation, in parallel tasks.

    Each candidate is its own partition, so the scheduler hands candidates to
    free cores as they finish and a few slow (small L1) solves do not queue
    behind each other in one task. Each task receives the fold moment matrices
    (a few thousand numbers, independent of the row count) and solves its
    candidate's k fits. The scored trials are collected once, so later uses do
    not solve again.
    """
    cands = sample_candidates(n_trials, seed)
    if not cands:
        return spark.createDataFrame([], TRIALS_SCHEMA)
    params = F.create_map(*[x for c in cands for x in (F.lit(c["trial"]), F.struct(
        F.lit(c["alpha"]).alias("alpha"), F.lit(c["max_iter"]).alias("max_iter"),
        F.lit(c["penalty"]).alias("penalty"), F.lit(c["l1_ratio"]).alias("l1_ratio")))])
    frame = spark.range(0, len(cands), 1, numPartitions=len(cands)).select(
        F.col("id").cast("int").alias("trial"), F.element_at(params, F.col("id").cast("int")).alias("c"),
    ).select("trial", "c.alpha", "c.max_iter", "c.penalty", "c.l1_ratio")

    def score(batches):
        for b in batches:
            scores = [cv_score(cv_fold_errors(moms, shift, a, p, r, k))
                      for a, p, r in zip(b["alpha"], b["penalty"], b["l1_ratio"])]
            yield b.assign(score=scores)

    rows = frame.mapInPandas(score, TRIALS_SCHEMA).collect()
    rows = sorted((tuple(r) for r in rows), key=lambda r: r[0])
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def best_trial(trials: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group, the trial with the highest score; the lowest trial number breaks ties.

    A max over a struct ordered (score, -trial) is a partial aggregate, so runs
    with many trials never gather in one task.
    """
    best = F.max(F.struct(
        F.col("score").alias("score"), (-F.col("trial")).alias("neg_trial"),
        "trial", "alpha", "max_iter", "penalty", "l1_ratio",
    )).alias("b")
    return (trials.where(F.col("score").isNotNull()).groupBy(*group).agg(best)
            .select(*group, "b.trial", "b.alpha", "b.max_iter", "b.penalty", "b.l1_ratio", "b.score"))


def trials_needed(trials: DataFrame, registered_runs: DataFrame) -> DataFrame:
    """Per trial number: how far the registered runs were from their final score had tuning stopped there.

    Scores are negated errors, so `mean_excess` is the mean relative excess of the error after that trial, and
    `share_final` the share of runs that had reached their final score. Runs without scores or with a final score of 0
    are left out; a run counts from its first scored trial on.
    """
    scored = (trials.where(F.col("score").isNotNull()).join(registered_runs.select("run_id").distinct(), "run_id", "left_semi")
              .groupBy("run_id", "trial").agg(F.max("score").alias("score")))
    run = Window.partitionBy("run_id")  # a run has a few dozen trials
    scored = scored.select("run_id", "trial", F.max("score").over(run.orderBy("trial")).alias("best"), F.max("score").over(run).alias("final")).where("final != 0")
    # Trial numbers are few; their places make every run's score last until its next trial.
    numbers = scored.select("trial").distinct().select(
        "trial", F.row_number().over(Window.orderBy("trial")).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last"))
    until = F.coalesce(F.lead("place").over(run.orderBy("place")) - 1, F.col("last"))
    lasting = scored.join(numbers, "trial").withColumn("until", until).select("best", "final", F.explode(F.sequence("place", "until")).alias("place"))
    after = lasting.groupBy("place").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg(F.col("best") / F.col("final") - 1).alias("mean_excess"),
        F.avg((F.col("best") == F.col("final")).cast("double")).alias("share_final"))
    return numbers.join(after, "place").select("trial", "n_runs", "mean_excess", "share_final")
