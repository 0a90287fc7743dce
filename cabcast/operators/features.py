"""Feature stages of the fare model: calendar cycles, category levels,
indicators, standard scaling and the assembled design vector.

Learned state (levels, means, deviations) is small and bounded by the number
of inputs and category levels, never by the number of rows; it is computed by
distributed aggregation and applied as literal expressions, so applying a
stage is a narrow projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.config import CATEGORICAL, MODEL_HOUR_PERIOD, MODEL_WEEKDAY_PERIOD, NUMERIC
from cabcast.functions.temporal import cyclic_pair


def cyclic_columns(weekday: str | Column = "dayofweek", hour: str | Column = "hour",
                   weekday_period: float = MODEL_WEEKDAY_PERIOD,
                   hour_period: float = MODEL_HOUR_PERIOD) -> dict[str, Column]:
    dow_cos, dow_sin = cyclic_pair(weekday, weekday_period)
    hour_cos, hour_sin = cyclic_pair(hour, hour_period)
    return {"dow_cos": dow_cos, "dow_sin": dow_sin, "hour_cos": hour_cos, "hour_sin": hour_sin}


def cyclic_transform(df: DataFrame, weekday_period: float = MODEL_WEEKDAY_PERIOD,
                     hour_period: float = MODEL_HOUR_PERIOD) -> DataFrame:
    """The model's calendar stage: cos/sin of weekday and hour replace the raw parts."""
    return df.withColumns(cyclic_columns("dayofweek", "hour", weekday_period, hour_period)).drop("dayofweek", "hour")


def _long_categories(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def category_levels(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Sorted distinct non-null values per categorical column.

    Distinct (column, value) pairs are found by a partial hash aggregate first,
    so no task ever holds more than the distinct levels. Strings sort by
    Unicode code point (Spark compares UTF-8 bytes).
    """
    pairs = _long_categories(df, cols).where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("column").agg(
        F.array_sort(F.collect_list("value")).alias("levels"),
    ).withColumn("n_levels", F.size("levels").cast("int"))


def learn_levels(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Sorted levels per column as part of the model: zones and products, whose number does not follow the rows.

    Python sorts strings by code point, the same order as Spark's comparison of UTF-8 bytes.
    """
    found: dict[str, list[str]] = {c: [] for c in cols}
    for r in _long_categories(df, cols).where(F.col("value").isNotNull()).distinct().collect():
        found[r["column"]].append(r["value"])
    return {c: sorted(lv) for c, lv in found.items()}


def indicator_columns(levels: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """One 0/1 double per (column, level), named 'column=level'; null and unseen give 0."""
    out = {}
    for c, lv in levels.items():
        for level in lv:
            out[f"{c}={level}"] = F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0))
    return out


def dummy_columns(df: DataFrame, levels: Mapping[str, Sequence[str]], id_col: str = "ride_id") -> DataFrame:
    """Long-form indicators: one row per (row, column, level) with value 0 or 1.

    The pairs of column and level are one constant of the plan, so each row expands
    locally with `inline` and only the comparison is computed; there is no join.
    """
    pairs = [F.struct(F.lit(c).alias("column"), F.lit(level).alias("level")) for c, lv in levels.items() for level in lv]
    known = F.array(*pairs) if pairs else F.array().cast("array<struct<column:string,level:string>>")
    expanded = df.select(id_col, *[F.col(c).alias(f"_{c}") for c in levels], F.inline(known))
    equal = F.coalesce(*[F.when(F.col("column") == c, F.col(f"_{c}") == F.col("level")) for c in levels], F.lit(False))
    return expanded.select(id_col, "column", "level", equal.cast("int").alias("value"))


def one_hot_indices(df: DataFrame, levels: Mapping[str, Sequence[str]], id_col: str = "ride_id") -> DataFrame:
    """Per (row, column): 0-based position of the value among the levels, null if unseen or null."""
    parts = []
    for c, lv in levels.items():
        arr = F.array(*[F.lit(x) for x in lv]) if lv else F.array().cast("array<string>")
        pos = F.array_position(arr, F.col(c)).cast("int")
        idx = F.when(pos > 0, pos - 1)
        parts.append(F.struct(F.lit(c).alias("column"), idx.alias("level_index"), F.lit(len(lv)).alias("n_levels")))
    return df.select(id_col, F.inline(F.array(*parts)))


def scaling_stats(df: DataFrame, cols: Sequence[str] = NUMERIC) -> dict[str, tuple[float, float]]:
    """(mean, population deviation) per column, from one aggregate pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled_column(c: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, or 0 for a constant column (a deviation that is zero up to rounding)."""
    if mean is None or not sd or sd <= 1e-12 * max(1.0, abs(mean)):
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


def standard_scale(df: DataFrame, stats: Mapping[str, tuple[float, float]], keep: Sequence[str] = ("ride_id",)) -> DataFrame:
    return df.select(*keep, *[scaled_column(c, m, s).alias(c) for c, (m, s) in stats.items()])


def design_columns(stats: Mapping[str, tuple[float, float]], levels: Mapping[str, Sequence[str]]) -> list[tuple[str, Column]]:
    """Named design entries: scaled numerics first, then unscaled indicators."""
    entries = [(c, scaled_column(c, m, s)) for c, (m, s) in stats.items()]
    entries += list(indicator_columns(levels).items())
    return entries


def assemble_features(df: DataFrame, stats, levels, keep: Sequence[str] = ("ride_id",)) -> DataFrame:
    """Each row's design vector as ARRAY<DOUBLE>."""
    return df.select(*keep, F.array(*[e for _, e in design_columns(stats, levels)]).alias("features"))
