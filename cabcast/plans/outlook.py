"""Studies of how the fare model holds up: retraining policies, the worth of its inputs, their drift, and live scoring.

The fits come from moment matrices: one pass sums them per day or side, and
every model is then solved from a few thousand numbers.
"""

from __future__ import annotations

from itertools import accumulate
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.config import CATEGORICAL, FEATURE_COLUMNS, MEANS, MEASURES, NUMERIC, TARGET
from cabcast.functions.columns import float32_rounded
from cabcast.functions.temporal import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cabcast.operators import features as feat
from cabcast.operators import prepare as prep
from cabcast.operators import regression as reg
from cabcast.plans.modeling import FIT_ALPHA, FIT_CUT, FIT_PENALTY, fit_model_rows, model_rows
from cabcast.plans.preparation import features, readings, rides
from cabcast.storage import cut_lineage

INPUT_GROUPS = {
    "weather": MEANS,
    "calendar": ("dow_cos", "dow_sin", "hour_cos", "hour_sin"),
    "distance": ("distance",),
    "zones": ("source", "destination"),
    "product": ("cab_type", "name"),
}


def _moments(rows: DataFrame, group) -> tuple[dict[int, reg.Moments], np.ndarray, dict[str, list[str]]]:
    """Moment matrices of the model design per group, their shift, and the category levels."""
    data = cut_lineage(reg.model_input_frame(rows))
    levels = feat.learn_levels(data)
    shift = reg.global_shift(data, NUMERIC)
    found = reg.moment_matrices(data, NUMERIC, levels, group=group, shift=shift)
    return {g: reg.Moments(m, len(NUMERIC)) for g, m in found.items()}, shift, levels


def _error(train: reg.Moments, test: reg.Moments, shift: np.ndarray) -> float:
    """Mean squared error on `test` of the default model fitted on `train`.

    A level without train rows has an all-zero column there, so its coefficient is 0.
    """
    fit = reg.fit_moments(train, FIT_ALPHA, reg.penalty_ratio(FIT_PENALTY), shift)
    return reg.squared_error_sum(test, fit) / test.n


def backtest_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's fare error under three policies: a model of the day before, of all days so far, or of the first day.

    The rows are read once, for one moment matrix per day; a policy's training set is a sum of them.
    """
    days, shift, _ = _moments(model_rows(spark, tables_dir, extra=("time_stamp",)), F.floor(F.col("time_stamp") / SECONDS_PER_DAY))
    order = sorted(days)
    so_far = list(accumulate((days[d] for d in order), add))
    out = []
    for i, day in enumerate(order[1:]):
        for policy, train in (("latest", days[order[i]]), ("all", so_far[i]), ("never", days[order[0]])):
            out.append((day, policy, round(train.n), round(days[day].n), _error(train, days[day], shift)))
    return spark.createDataFrame(out, "day INT, policy STRING, n_train BIGINT, n_test BIGINT, mse DOUBLE").select(
        F.date_from_unix_date("day").cast("string").alias("date"), "policy", "n_train", "n_test", "mse")


def input_group_value(spark: SparkSession, tables_dir: str, cut: float = FIT_CUT) -> DataFrame:
    """What each group of inputs is worth: the error on rides from `cut` on, of models fitted before it without the group."""
    later = (F.col("time_stamp") >= F.lit(float(cut))).cast("int")
    sides, shift, levels = _moments(model_rows(spark, tables_dir, extra=("time_stamp",)), later)
    schema = "left_out STRING, n_train BIGINT, n_test BIGINT, mse DOUBLE, mse_ratio DOUBLE"
    if len(sides) < 2:
        return spark.createDataFrame([], schema)
    inputs = [*NUMERIC, *(c for c, lv in levels.items() for _ in lv)]  # the input behind each design entry
    errors = {}
    for name, group in {"none": (), **INPUT_GROUPS}.items():
        kept = [i for i, c in enumerate(inputs) if c not in group]
        numbers = [i for i in kept if i < len(NUMERIC)]
        cells = np.array([0, *(i + 1 for i in kept), len(inputs) + 1])
        train, test = (reg.Moments(sides[s].A[np.ix_(cells, cells)], len(numbers)) for s in (0, 1))
        errors[name] = _error(train, test, shift[[*numbers, -1]])
    n_train, n_test = round(sides[0].n), round(sides[1].n)
    return spark.createDataFrame([(name, n_train, n_test, e, e / errors["none"] if errors["none"] else None)
                                  for name, e in errors.items()], schema)


def input_drift(spark: SparkSession, tables_dir: str, bins: int = 256) -> DataFrame:
    """How far each model input's distribution moved from one week with rides to the next.

    Text inputs: half the summed differences of the levels' shares. Numbers: the
    largest difference of the cumulated shares. Equal values are counted
    before the shuffle. The distinct numbers are then cumulated within `bins` value
    ranges plus the total of the ranges before, so that no task orders a
    whole input; the ranges' bounds don't affect the result.
    """
    inputs = [c for c in FEATURE_COLUMNS if c != TARGET]
    week = F.floor((F.floor(F.col("time_stamp") / SECONDS_PER_DAY) + 3) / 7)  # day 0 was a Thursday
    values = F.inline(F.array(*[F.struct(
        F.lit(c).alias("input"), (F.col(c) if c in CATEGORICAL else F.lit(None).cast("string")).alias("text"),
        (F.lit(None) if c in CATEGORICAL else F.col(c)).cast("double").alias("number")) for c in inputs]))
    counts = cut_lineage(features(spark, tables_dir, extra=("time_stamp",)).select(week.alias("week"), values)
                         .groupBy("week", "input", "text", "number").agg(F.count("*").alias("c")))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    by_input = Window.partitionBy("input").orderBy("week")  # one row per week
    sizes = counts.groupBy("week", "input").agg(F.sum("c").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("c"))), F.lit(0)).alias("n"))
    sizes = sizes.select("*", F.lag("n").over(by_input).alias("n_before"), F.lead("week").over(by_input).alias("next_week"))

    share = F.col("c") / F.col("n")
    sides = F.array(F.struct(F.col("week").alias("to"), share.alias("d")), F.struct(F.col("next_week").alias("to"), (-share).alias("d")))
    moved = (counts.where(known).join(sizes.select("week", "input", "n", "next_week"), ["week", "input"])
             .select("input", "text", "number", F.inline(sides)).where(F.col("to").isNotNull())
             .groupBy("to", "input", "text", "number").agg(F.sum("d").alias("d")))

    bounds = counts.where(F.col("number").isNotNull()).groupBy("input").agg(
        F.percentile_approx("number", [i / bins for i in range(1, bins)]).alias("bounds"))
    placed = moved.where(F.col("number").isNotNull()).join(bounds, "input").withColumn(
        "bin", F.size(F.filter("bounds", lambda b: b < F.col("number")))).drop("bounds")
    before = placed.groupBy("to", "input", "bin").agg(F.sum("d").alias("d")).select("to", "input", "bin", F.coalesce(
        F.sum("d").over(Window.partitionBy("to", "input").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("start"))
    cumulated = F.sum("d").over(Window.partitionBy("to", "input", "bin").orderBy("number"))
    numbers = (placed.select("to", "input", "bin", cumulated.alias("here")).join(before, ["to", "input", "bin"])
               .groupBy("to", "input").agg(F.max(F.abs(F.col("start") + F.col("here"))).alias("drift")))
    texts = moved.where(F.col("text").isNotNull()).groupBy("to", "input").agg((F.sum(F.abs("d")) / 2).alias("drift"))

    drift = F.when((F.col("n") > 0) & (F.col("n_before") > 0), F.least(F.col("drift"), F.lit(1.0)))
    return (sizes.where(F.col("n_before").isNotNull()).join(numbers.union(texts).withColumnRenamed("to", "week"), ["week", "input"], "left")
            .select(F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).cast("string").alias("week_start"), "input", "n",
                    (1 - F.col("n") / F.col("rows")).alias("null_share"), drift.alias("drift")))


def score_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's fare from only the weather that had arrived when it was requested, beside that from its whole hour.

    The readings and rides of a zone's hour are put in order of arrival, and
    running sums over the readings give every ride what was known by
    then, without pairing rides with readings. Where all had arrived, both predictions are the same.
    """
    prepared = cut_lineage(features(spark, tables_dir, extra=("time_stamp",)))
    model = fit_model_rows(prep.model_rows(prepared))
    scored = prepared.where(prep.scoring_rows_filter()).withColumn("prediction", model.prediction())

    hour = F.floor(F.col("time_stamp") / SECONDS_PER_HOUR).alias("at_hour")
    seen = (readings(spark, tables_dir).where(F.col("time_stamp").isNotNull() & F.col("location").isNotNull())
            .select("reading_id", F.col("location").alias("zone"), hour, (F.unix_micros("ingested_at") / 1e6).alias("known_at"),
                    *[float32_rounded(m).alias(m) for m in MEASURES]).distinct())
    asked = scored.select(F.col("source").alias("zone"), hour, F.col("time_stamp").alias("known_at"), F.struct(scored.columns).alias("ride"))
    events = seen.unionByName(asked, allowMissingColumns=True)
    whole = Window.partitionBy("zone", "at_hour")
    so_far = whole.orderBy("known_at")  # equal times count as known
    known = events.select("ride", F.count("reading_id").over(whole).alias("readings_hour"), F.count("reading_id").over(so_far).alias("readings_known"),
                          *[F.avg(m).over(so_far).alias(mean) for m, mean in zip(MEASURES, MEANS)]).where(F.col("ride").isNotNull())
    live = known.select("ride.ride_id", "ride.prediction", "readings_hour", "readings_known", *MEANS,
                        *[f"ride.{c}" for c in ("destination", "source", "cab_type", "name", "distance", "hour", "dayofweek")])
    partial = F.when(prep.scoring_rows_filter(), model.prediction())
    return live.select("ride_id", "readings_hour", "readings_known", "prediction",
                       F.when(F.col("readings_known") == F.col("readings_hour"), F.col("prediction")).otherwise(partial).alias("live_prediction"))
