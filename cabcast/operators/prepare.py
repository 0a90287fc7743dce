"""Feature preparation: hourly weather context joined to rides.

Plan shape, chosen for large inputs:

* rows repeated under one id are exact copies, removed by a whole-row
  `distinct` of the needed columns: a hash aggregate with a partial step, so
  the copies of a frequent id collapse before the shuffle;
* weather is averaged per (location, date, hour) with a partial aggregate, so
  a hot zone collapses to one row per task before the shuffle;
* the aggregated context is stored before the join, so the planner knows its
  real size: a small one is broadcast and the rides are neither shuffled nor
  sorted for the join; a large one gets a sort-merge join (with skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcast.config import FEATURE_COLUMNS, MEANS, MEASURES, TARGET
from cabcast.functions.columns import float32_rounded, to_float32
from cabcast.functions.temporal import SECONDS_PER_HOUR, date_key, day_of_week, hour_of_day
from cabcast.storage import cut_lineage


def time_range_filter(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with lo < col <= hi; a null time never qualifies.

    Written as two comparisons on the raw column so parquet and JDBC scans
    receive them as pushed filters.
    """
    c = F.col(col)
    return df.where((c > F.lit(float(lo))) & (c <= F.lit(float(hi))))


def cast_columns(df: DataFrame, cols: Sequence[str] = MEASURES, keep: Sequence[str] = ("reading_id",)) -> DataFrame:
    """`keep` columns plus `cols` narrowed to 32-bit float."""
    return df.select(*keep, *[to_float32(c).alias(c) for c in cols])


def with_hour_key(df: DataFrame, ts: str = "time_stamp") -> DataFrame:
    """Adds the UTC `date` ('yyyy-MM-dd') and `hour` of an epoch-seconds column."""
    return df.withColumns({"date": date_key(ts), "hour": hour_of_day(ts)})


def hourly_average(
    weather: DataFrame,
    keys: Sequence[str] = ("location",),
    ts: str = "time_stamp",
    measures: Sequence[str] = MEASURES,
    id_col: str | None = "reading_id",
    count_as: str | None = None,
) -> DataFrame:
    """Mean of each measure per key, UTC date and hour.

    Readings repeated under one id count once; readings without a time are
    left out. Measures pass through 32-bit float before averaging; nulls are
    skipped and an all-null group gives null. `count_as` adds the number of readings.
    """
    if id_col is not None:
        weather = weather.select(id_col, ts, *keys, *measures).distinct()
    timed = with_hour_key(weather.where(F.col(ts).isNotNull()), ts)
    return timed.groupBy(*keys, "date", "hour").agg(
        *[F.avg(float32_rounded(m)).alias(f"avg_{m}") for m in measures],
        *([F.count(F.lit(1)).alias(count_as)] if count_as else []),
    )


def hourly_context_join(
    rides: DataFrame,
    hourly: DataFrame,
    ride_key: str = "source",
    context_key: str = "location",
    ts: str = "time_stamp",
) -> DataFrame:
    """Inner join of rides to the hourly context of their zone, date and hour.

    Many-to-one: each (zone, date, hour) has one context row. Rides with a null
    time or zone, or without context in their hour, drop out. Every reading of
    the hour counts, including those after the ride. The context is computed
    and stored right away, since its size decides how the rides are joined.
    """
    timed = with_hour_key(rides.where(F.col(ts).isNotNull() & F.col(ride_key).isNotNull()), ts)
    ctx = cut_lineage(hourly.withColumnRenamed(context_key, "_ctx_zone").where(F.col("_ctx_zone").isNotNull()))
    cond = [
        timed[ride_key] == ctx["_ctx_zone"],
        timed["date"] == ctx["date"],
        timed["hour"] == ctx["hour"],
    ]
    joined = timed.join(ctx, cond, "inner")
    return joined.select(timed["*"], *[ctx[m] for m in ctx.columns if m not in ("_ctx_zone", "date", "hour")])


def prepare_features(
    rides: DataFrame,
    weather: DataFrame,
    ts: str = "time_stamp",
    extra: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """The model's feature table: each ride with its pickup zone's hourly weather.

    One row per distinct ride that has a time, a zone and readings in its
    zone-hour: ride_id, the twelve predictors and the price (null kept), then
    any `extra` ride columns and, as `count_as`, the number of readings behind the means.
    """
    return features_from_hourly(rides, hourly_average(weather, ts=ts, count_as=count_as), ts, [*extra], count_as)


def features_from_hourly(rides: DataFrame, hourly: DataFrame, ts: str = "time_stamp", extra: Sequence[str] = (),
                         count_as: str | None = None) -> DataFrame:
    """`prepare_features` from hourly means that are there already."""
    extra = list(extra)
    # The hour is all the join needs of the time. Copies are removed before the
    # join, so the one shuffle of the rides carries no weather.
    time = F.col(ts) if ts in extra else (F.floor(F.col(ts) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR).cast("double")
    once = rides.where(F.col(ts).isNotNull() & F.col("source").isNotNull()).select(
        "ride_id", time.alias(ts), "destination", "source", "cab_type", "name", "distance", TARGET,
        *[c for c in extra if c != ts]).distinct()
    return features_of_distinct(once, hourly, ts, extra, count_as)


def features_of_distinct(rides: DataFrame, hourly: DataFrame, ts: str = "time_stamp", extra: Sequence[str] = (),
                         count_as: str | None = None) -> DataFrame:
    """`features_from_hourly` of rides without copies; of their time, only the hour matters."""
    joined = hourly_context_join(rides, hourly, ts=ts)
    return joined.select(
        "ride_id", "destination", "source", "cab_type", "name", "distance",
        "hour", day_of_week(ts).alias("dayofweek"), *MEANS, TARGET, *extra, *([count_as] if count_as else []),
    )


def feature_schema(rides: DataFrame, ts: str = "time_stamp") -> StructType:
    """Names and types of the `prepare_features` columns, without preparing any."""
    return rides.select(
        "ride_id", "destination", "source", "cab_type", "name", "distance", hour_of_day(ts).alias("hour"),
        day_of_week(ts).alias("dayofweek"), *[F.lit(None).cast("double").alias(m) for m in MEANS], TARGET).schema


def feature_projection(features: DataFrame) -> DataFrame:
    """The twelve predictors and the target, in model input order; ids dropped."""
    return features.select(*FEATURE_COLUMNS)


def label_projection(features: DataFrame, target: str = TARGET, label: str = "label") -> DataFrame:
    """Predictors and target in one aligned row: ride_id, predictors, `label`."""
    predictors = [c for c in FEATURE_COLUMNS if c != target]
    return features.select("ride_id", *predictors, F.col(target).alias(label))


def model_rows_filter() -> Column:
    """Rows a model can be fitted on: distance, price and the five means known."""
    cond = F.col("distance").isNotNull() & F.col(TARGET).isNotNull()
    for m in MEANS:
        cond = cond & F.col(m).isNotNull()
    return cond


def scoring_rows_filter() -> Column:
    """Rows a model can score: distance and the five means known; price may be null."""
    cond = F.col("distance").isNotNull()
    for m in MEANS:
        cond = cond & F.col(m).isNotNull()
    return cond


def model_rows(features: DataFrame) -> DataFrame:
    return features.where(model_rows_filter())
