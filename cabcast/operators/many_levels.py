"""Ridge regression whose categorical inputs have too many levels for a dense matrix.

With 50,000 levels the inputs' cross products would take 20 GB. Nearly all of them are zero, since a row has
one level per input, so only the pairs of levels that occur together are counted, by a grouped aggregate. These
counts stay a distributed table. The conjugate-gradient method needs nothing but products of that
table with a vector, one pass each; the driver holds a few numbers per level, never per row or per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.config import TARGET
from cabcast.operators.features import scaled_column, scaling_stats
from cabcast.operators.regression import moment_matrices
from cabcast.storage import cut_lineage


@dataclass
class ManyLevelModel:
    """A fitted model; `effects` is a table with one row per level: input, level, n (its rows) and effect."""
    scaling: dict[str, tuple[float, float]]
    slopes: list[float]  # per standardised numeric input
    intercept: float
    categorical: list[str]
    effects: DataFrame

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """`rows` with their prediction; null and unseen levels have no effect."""
        total: Column = F.lit(self.intercept)
        for slope, (name, stats) in zip(self.slopes, self.scaling.items()):
            total = total + F.lit(slope) * scaled_column(name, *stats)
        columns = rows.columns
        for i, name in enumerate(self.categorical):
            own = self.effects.where(F.col("input") == name).select(F.col("level").alias(f"_level{i}"), F.col("effect").alias(f"_effect{i}"))
            rows = rows.join(own, F.col(name).cast("string") == F.col(f"_level{i}"), "left")
            total = total + F.coalesce(F.col(f"_effect{i}"), F.lit(0.0))
        return rows.select(*columns, total.alias(output))


def _conjugate_gradient(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, diagonal: np.ndarray,
                        tolerance: float, max_steps: int) -> np.ndarray:
    """Solve a positive definite system known by its products with vectors, scaled by its diagonal."""
    found, rest = np.zeros_like(wanted), wanted.copy()
    scaled = rest / diagonal
    direction, size = scaled, rest @ scaled
    goal = size * tolerance ** 2
    for _ in range(max_steps):
        if size <= goal:
            return found
        moved = product(direction)
        step = size / (direction @ moved)
        found = found + step * direction
        rest = rest - step * moved
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        direction = scaled + size / before * direction
    if size <= goal:
        return found
    raise ArithmeticError(f"no solution within {max_steps} steps")


def _level_pairs(rows: DataFrame, categorical: Sequence[str], ids: DataFrame) -> DataFrame | None:
    """How many rows hold levels `a` and `b` of two different inputs, as a written table."""
    if len(categorical) < 2:
        return None
    for i, name in enumerate(categorical):
        rows = rows.join(ids.where(F.col("input") == name).select(F.col("level").alias(f"c{i}"), F.col("at").alias(f"i{i}")), f"c{i}", "left")
    both = F.array(*[F.struct(F.col(f"i{a}").alias("a"), F.col(f"i{b}").alias("b")) for a, b in combinations(range(len(categorical)), 2)])
    pairs = rows.select(F.inline(both)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return cut_lineage(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def _pair_product(pairs: DataFrame | None, vector: np.ndarray) -> np.ndarray:
    """The symmetric table of pair counts times `vector`."""
    total = np.zeros(len(vector))
    if pairs is None:
        return total
    sent = pairs.sparkSession.sparkContext.broadcast(vector)  # one number per level

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, part = sent.value, np.zeros(len(sent.value))
        for rows in batches:
            a, b, n = (rows[c].to_numpy() for c in ("a", "b", "n"))
            part += np.bincount(a, n * v[b], len(v)) + np.bincount(b, n * v[a], len(v))
        at = np.flatnonzero(part)
        yield pd.DataFrame({"at": at, "v": part[at]})

    summed = pairs.mapInPandas(per_task, "at INT, v DOUBLE").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    total[summed["at"].to_numpy(dtype=int)] = summed["v"].to_numpy(dtype=float)
    sent.unpersist()
    return total


def fit_many_levels(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str = TARGET,
                    prior_rows: float = 5.0, tolerance: float = 1e-8, max_steps: int = 1000) -> ManyLevelModel:
    """Least squares on standardised numbers and one 0/1 indicator per level, with a free intercept.

    Every coefficient is drawn towards 0 as if `prior_rows` further rows had shown no effect, so the effect of a
    rare level stays small. Rows with a null number or label are left out; a null level has no effect.
    """
    spark, k = rows.sparkSession, len(numeric)
    for name in (*numeric, label):
        rows = rows.where(F.col(name).isNotNull())
    stats = scaling_stats(rows, [*numeric, label])
    mean_label = stats.pop(label)[0]
    if mean_label is None:
        raise ValueError("no rows to fit")
    numbers, levels = [f"z{i}" for i in range(k)], [f"c{i}" for i in range(len(categorical))]
    data = cut_lineage(rows.select(
        *[scaled_column(c, *stats[c]).alias(z) for c, z in zip(numeric, numbers)],
        *[F.col(c).cast("string").alias(i) for c, i in zip(categorical, levels)], (F.col(label) - F.lit(mean_label)).alias("y")))

    dense = moment_matrices(data, numbers, {}, label="y")[0]  # 1, numbers, label
    n = dense[0, 0]
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("input"), F.col(i).alias("level")) for c, i in zip(categorical, levels)]))
    seen = (data.select(*numbers, "y", each).where(F.col("level").isNotNull()).groupBy("input", "level")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in (*numbers, "y")])
            .toPandas().sort_values(["input", "level"], ignore_index=True))
    ids = spark.createDataFrame(list(zip(seen["input"], seen["level"], range(len(seen)))), "input STRING, level STRING, at INT")
    pairs = _level_pairs(data, categorical, ids)

    counts, sums = seen["n"].to_numpy(dtype=float), seen[numbers].to_numpy(dtype=float)
    means = np.concatenate([dense[0, 1:k + 1], counts]) / n

    def product(v: np.ndarray) -> np.ndarray:
        """(covariance of the design x rows + prior) times v."""
        top = dense[1:k + 1, 1:k + 1] @ v[:k] + sums.T @ v[k:]
        below = sums @ v[:k] + counts * v[k:] + _pair_product(pairs, v[k:])
        return np.concatenate([top, below]) - n * means * (means @ v) + prior_rows * v

    wanted = np.concatenate([dense[1:k + 1, k + 1], seen["y"].to_numpy(dtype=float)]) - means * dense[0, k + 1]
    diagonal = np.concatenate([np.diag(dense)[1:k + 1], counts]) - n * means ** 2 + prior_rows
    found = _conjugate_gradient(product, wanted, diagonal, tolerance, max_steps)
    effects = spark.createDataFrame(list(zip(seen["input"], seen["level"], seen["n"].tolist(), found[k:].tolist())),
                                    "input STRING, level STRING, n BIGINT, effect DOUBLE")
    intercept = mean_label + dense[0, k + 1] / n - means @ found
    return ManyLevelModel(stats, found[:k].tolist(), float(intercept), list(categorical), cut_lineage(effects))
