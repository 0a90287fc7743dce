"""Bootstrap resampling, pooled t-test and the champion-challenger decision.

Every resample draws exactly as many pairs as there are, with replacement. Pairs
lie in ranges of a hash of their id. The draws of each replicate are first split
over the ranges in proportion to their pairs, down a tree whose nodes have up to
256 children; the pairs of one range are then drawn inside one task, for all
replicates at once. Each node and range has its own random numbers, seeded by its
place in the tree, so the draws depend on ids and seed only, never on partitioning.

Only one row per range and replicate leaves a task, whatever the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.hashing import key_hash
from cabcast.functions.stats import t_test_p_value
from cabcast.operators.metrics import squared_error
from cabcast.storage import cut_lineage

PAIRS_PER_RANGE = 10_000
STEP_BITS = 8
HASH_BITS = 40


def _rng(rows: pd.DataFrame) -> np.random.Generator:
    return np.random.default_rng(int(rows["_seed"].iloc[0]) % 2 ** 64)


def _node(bits: int) -> Column:
    """The range that holds a row when the hashes are cut by their first `bits` bits."""
    return F.shiftright("_point", HASH_BITS - bits)


def _draws_per_range(points: DataFrame, keys: list[str], bits: int, replicates: int, seed: int) -> DataFrame:
    """keys, _range and draws: how many pairs each replicate draws from each range of 2^-bits of the hashes."""
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_range")
        share = rows["n"].to_numpy() / rows["n"].sum()
        return rows.assign(draws=list(_rng(rows).multinomial(rows["draws"].iloc[0], share).T))[[*keys, "_range", "draws"]]

    sizes = points.groupBy(*keys, _node(bits).alias("_point")).agg(F.count("*").alias("n"))
    sizes = cut_lineage(sizes.withColumn("_point", F.shiftleft("_point", HASH_BITS - bits)))
    drawn = sizes.groupBy(*keys).agg(F.sum("n").alias("n")).select(
        *keys, F.lit(0).cast("long").alias("_range"), F.array_repeat("n", replicates).alias("draws"))
    for above in range(0, bits, STEP_BITS):
        below = min(above + STEP_BITS, bits)
        children = sizes.groupBy(*keys, _node(above).alias("_above"), _node(below).alias("_range")).agg(F.sum("n").alias("n"))
        same = [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
        joined = children.alias("c").join(drawn.alias("d"), [*same, F.col("c._above") == F.col("d._range")]).select(
            "c.*", "draws", key_hash(f"bootstrap-split-{below}", seed, *(F.col(f"c.{k}") for k in keys), F.col("c._above")).alias("_seed"))
        schema = joined.select(*keys, "_range", "draws").schema
        drawn = joined.groupBy(*keys, "_above").applyInPandas(split, schema)
    return drawn


def resampled(pairs: DataFrame, id_col: str, keys: Sequence[str], replicates: int, seed: int,
              apply: Callable[[pd.DataFrame, list[np.ndarray]], pd.DataFrame], schema: str) -> DataFrame:
    """Draw as many pairs as each group of `keys` has, `replicates` times, and call `apply` for every range of them.

    `apply` gets the pairs of one range and, per replicate, the indexes of those drawn there. Its
    columns, described by `schema`, come after the keys. Groups draw independently.
    """
    keys = list(keys)
    hashed = F.pmod(key_hash("bootstrap-place", seed, id_col), F.lit(2 ** HASH_BITS))
    points = cut_lineage(pairs.withColumn("_point", hashed))
    largest = points.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(largest, 1) / PAIRS_PER_RANGE)))

    def drawn(rows: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_point", id_col], ignore_index=True)
        rng = _rng(rows)
        found = apply(rows, [rng.integers(0, len(rows), n) for n in draws["draws"].iloc[0]])
        for place, key in enumerate(keys):
            found.insert(place, key, [rows[key].iloc[0]] * len(found))
        return found

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pairs.select(*keys).schema)
    ranges = points.withColumn("_range", _node(bits))
    ranges = ranges.withColumn("_seed", key_hash("bootstrap-draw", seed, *keys, "_range"))
    return (ranges.groupBy(*keys, "_range").cogroup(_draws_per_range(points, keys, bits, replicates, seed).groupBy(*keys, "_range"))
            .applyInPandas(drawn, types + schema))


def resample_weights(pairs: DataFrame, id_col: str, replicates: int = 500, seed: int = 42,
                     salt: Sequence[str] = ()) -> DataFrame:
    """salt, replicate, id and `weight`, the times it was drawn, for every pair that a replicate draws.

    Groups of the `salt` columns (for example the model and version) draw independently.
    """
    def weights(rows: pd.DataFrame, draws: list[np.ndarray]) -> pd.DataFrame:
        counts = [np.unique(picked, return_counts=True) for picked in draws]
        return pd.DataFrame({"replicate": np.repeat(np.arange(len(draws), dtype=np.int32), [len(picked) for picked, _ in counts]),
                             id_col: rows[id_col].to_numpy()[np.concatenate([picked for picked, _ in counts])],
                             "weight": np.concatenate([count for _, count in counts]).astype(np.int32)})

    id_type = pairs.schema[id_col].dataType.simpleString()
    return resampled(pairs.select(*salt, id_col), id_col, salt, replicates, seed, weights, f"replicate int, `{id_col}` {id_type}, weight int")


def bootstrap_mse(pairs: DataFrame, id_col: str = "prediction_id", by: Sequence[str] = (),
                  replicates: int = 500, seed: int = 42, label: str = "price",
                  prediction: str = "prediction") -> DataFrame:
    """Mean squared error per (group, replicate) of bootstrap resamples; groups draw independently."""
    def sums(rows: pd.DataFrame, draws: list[np.ndarray]) -> pd.DataFrame:
        error = rows["_error"].to_numpy()
        return pd.DataFrame({"replicate": np.arange(len(draws), dtype=np.int32), "n": [len(picked) for picked in draws],
                             "total": [error[picked].sum() for picked in draws]})

    errors = pairs.select(*by, id_col, squared_error(label, prediction).alias("_error"))
    parts = resampled(errors, id_col, by, replicates, seed, sums, "replicate int, n long, total double")
    return parts.groupBy(*by, "replicate").agg((F.sum("total") / F.sum("n")).alias("mse"))


def pooled_t_test(stats: DataFrame, alternative: str = "less") -> DataFrame:
    """Add t, df and p_value to rows holding n_a, n_b, mean_a, mean_b, var_a, var_b.

    Pooled variance s2 = ((n_a - 1) var_a + (n_b - 1) var_b) / df, df = n_a + n_b - 2.
    With s2 = 0, df < 1 or a side without values, t and p_value are null.
    """
    df_ = F.col("n_a") + F.col("n_b") - 2
    s2 = ((F.col("n_a") - 1) * F.coalesce(F.col("var_a"), F.lit(0.0))
          + (F.col("n_b") - 1) * F.coalesce(F.col("var_b"), F.lit(0.0))) / df_
    ok = (df_ >= 1) & (s2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(s2 * (F.try_divide(F.lit(1.0), F.col("n_a")) + F.try_divide(F.lit(1.0), F.col("n_b")))))
    out = stats.withColumn("df", df_.cast("bigint")).withColumn("t", t)
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_test_p_value(F.col("t"), F.col("df"), alternative)))


def two_sample_stats(values: DataFrame, side: str, value: str, a, b, keys: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of `value` for side == a and side == b, per key, in one aggregate."""
    def part(v, suffix):
        hit = F.col(side) == F.lit(v)
        x = F.when(hit, F.col(value))
        return [F.count(x).alias(f"n_{suffix}"), F.avg(x).alias(f"mean_{suffix}"), F.var_samp(x).alias(f"var_{suffix}")]
    return values.groupBy(*keys).agg(*part(a, "a"), *part(b, "b"))


def compare_versions(pairs: DataFrame, keys: Sequence[str] = ("model_name", "champion", "challenger"), replicates: int = 500,
                     seed: int = 42, level: float = 0.05, id_col: str = "ride_id") -> DataFrame:
    """Bootstrap champion-challenger test for many version pairs at once.

    `pairs` holds, per compared pair of versions and common ride: price and the
    two predictions as `pred_champion` and `pred_challenger`. Each version is
    resampled independently; the pooled t-test asks whether the challenger's mean
    bootstrap MSE is lower. Promoted when p < level. Where all resamples are
    equal, as with a single common ride, p is null and the champion stays.
    """
    keys = list(keys)
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"pred_{side}").alias("prediction")) for side in ("champion", "challenger"))))
    scored = cut_lineage(pairs.select(*keys, id_col, "price", sides.alias("one")).select(*keys, id_col, "price", "one.*"))
    errors = bootstrap_mse(scored, id_col, [*keys, "side"], replicates, seed)
    tested = pooled_t_test(two_sample_stats(errors, "side", "mse", "challenger", "champion", keys), "less")
    own = squared_error("price", "prediction")
    full = scored.groupBy(*keys).agg(
        F.count_if(F.col("side") == "champion").alias("n_pairs"),
        *(F.avg(F.when(F.col("side") == side, own)).alias(f"{side}_mse") for side in ("champion", "challenger")))
    return full.join(tested.select(*keys, "p_value"), keys, "left").withColumn(
        "promoted", F.coalesce(F.col("p_value") < F.lit(level), F.lit(False)))
