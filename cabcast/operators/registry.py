"""Model history as tables: versions, promotion decisions, stages and run records.

The registry is append-only data, not a service: a version table (one row per
training run), a decision table (one row per champion-challenger decision)
and a run table. Stages and the production version are derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators.metrics import r2_expr, squared_error

SECONDS_PER_DAY = 86400


def distinct_decisions(decisions: DataFrame) -> DataFrame:
    """Decision rows repeated under one decision_id are copies; keep one."""
    return decisions.distinct()


def latest_versions(versions: DataFrame) -> DataFrame:
    """Largest registered (non-null) version per model."""
    return versions.where(F.col("version").isNotNull()).groupBy("model_name").agg(
        F.max("version").alias("latest_version"))


def production_versions(decisions: DataFrame) -> DataFrame:
    """Challenger of the promoted decision with the largest seq, per model."""
    promoted = distinct_decisions(decisions).where(F.col("promoted"))
    return promoted.groupBy("model_name").agg(
        F.max(F.struct("seq", "challenger_version"))["challenger_version"].alias("production_version"))


def resolve_model_versions(versions: DataFrame, decisions: DataFrame, model_name: str) -> DataFrame:
    """One row: the model's latest version and its production version (null if none)."""
    latest = latest_versions(versions.where(F.col("model_name") == model_name))
    prod = production_versions(decisions.where(F.col("model_name") == model_name))
    names = versions.sparkSession.createDataFrame([(model_name,)], "model_name STRING")
    return (names.join(latest, "model_name", "left").join(prod, "model_name", "left")
            .select("model_name", F.col("latest_version").cast("int"), F.col("production_version").cast("int")))


def promotion_history(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stage of every registered version: 'Production', 'Archived' or 'None'.

    A promoted decision makes its challenger production and archives the one
    before; `archived_at` tells when that first happened to a version, also if
    it has been promoted again since. The window runs over promoted decisions per model: one row per
    training cycle, which grows with time, not with the data volume.
    """
    promoted = distinct_decisions(decisions).where(F.col("promoted")).select(
        "model_name", "seq", F.col("challenger_version").alias("version"), "decided_at")
    w = Window.partitionBy("model_name").orderBy("seq")
    with_next = promoted.withColumn("next_at", F.lead("decided_at").over(w)).withColumn(
        "is_last", F.lead("seq").over(w).isNull())
    per_version = with_next.groupBy("model_name", "version").agg(
        F.min(F.struct("seq", "decided_at", "next_at"))["decided_at"].alias("promoted_at"),
        F.min(F.struct("seq", "decided_at", "next_at"))["next_at"].alias("archived_at"),
        F.max("is_last").alias("is_production"),
    )
    registered = versions.where(F.col("version").isNotNull()).select("model_name", "version").distinct()
    out = registered.join(per_version, ["model_name", "version"], "left")
    stage = (F.when(F.coalesce(F.col("is_production"), F.lit(False)), F.lit("Production"))
             .when(F.col("promoted_at").isNotNull(), F.lit("Archived"))
             .otherwise(F.lit("None")))
    return out.select("model_name", F.col("version").cast("int"), stage.alias("stage"), "promoted_at", "archived_at")


def production_intervals(decisions: DataFrame) -> DataFrame:
    """Half-open [valid_from, valid_to) spans during which each version was in production.

    Decisions are ordered by (decided_at, seq), so among decisions at the same
    instant the larger seq wins and the others get empty spans.
    """
    promoted = distinct_decisions(decisions).where(F.col("promoted")).select(
        "model_name", "seq", F.col("challenger_version").alias("production_version"),
        F.col("decided_at").alias("valid_from"))
    w = Window.partitionBy("model_name").orderBy("valid_from", "seq")
    return promoted.withColumn("valid_to", F.lead("valid_from").over(w)).where(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def production_version_asof(predictions: DataFrame, decisions: DataFrame,
                            bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Production version at each prediction's scoring time, and whether it scored it.

    An as-of lookup written as an equi-join on (model, time bucket): each
    production span is expanded into the buckets it overlaps (spans are few,
    one per promotion), predictions join the spans of their own bucket and keep
    the one containing their time. An open last span reaches up to the bucket
    of the latest prediction. No pair outside a bucket is ever formed.
    """
    micros = bucket_seconds * 1_000_000
    preds = predictions.select("prediction_id", "model_name", "version", "scored_at").distinct()
    preds = preds.withColumn("bucket", F.floor(F.unix_micros("scored_at") / F.lit(micros)))
    last_bucket = preds.agg(F.max("bucket")).first()[0]
    spans = production_intervals(decisions)
    start_b = F.floor(F.unix_micros("valid_from") / F.lit(micros))
    end_b = F.when(F.col("valid_to").isNull(), F.greatest(start_b, F.lit(last_bucket if last_bucket is not None else 0)))
    end_b = end_b.otherwise(F.floor(F.unix_micros("valid_to") / F.lit(micros)))
    # one row per promotion and day it spans: bounded by the decision history, not the predictions
    spans_b = spans.select("*", F.explode(F.sequence(start_b, end_b)).alias("bucket"))
    cond = [
        preds["model_name"] == spans_b["model_name"],
        preds["bucket"] == spans_b["bucket"],
        spans_b["valid_from"] <= preds["scored_at"],
        spans_b["valid_to"].isNull() | (preds["scored_at"] < spans_b["valid_to"]),
    ]
    joined = preds.join(spans_b, cond, "left")
    return joined.select(
        preds["prediction_id"], preds["version"].cast("int").alias("version"),
        spans_b["production_version"].cast("int").alias("production_version"),
        F.coalesce(preds["version"] == spans_b["production_version"], F.lit(False)).alias("is_production"),
    )


def run_params(versions: DataFrame) -> DataFrame:
    """One row per run and parameter entry: run_id, version, key, value."""
    return versions.select("run_id", F.col("version").cast("int"), F.explode("params").alias("key", "value"))


def run_metrics(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per registered run: parsed best parameters and test n, r2_score and mse of its predictions."""
    metrics = pairs.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n"), r2_expr().alias("r2_score"), F.avg(squared_error()).alias("mse"))
    runs = versions.where(F.col("version").isNotNull()).select(
        "run_id", "model_name", F.col("version").cast("int").alias("version"), "batch_id",
        F.try_element_at("params", F.lit("alpha")).try_cast("double").alias("alpha"),
        F.try_element_at("params", F.lit("max_iter")).try_cast("double").try_cast("int").alias("max_iter"),
        F.try_element_at("params", F.lit("penalty")).alias("penalty"),
        F.try_element_at("params", F.lit("l1_ratio")).try_cast("double").alias("l1_ratio"),
    )
    return runs.join(metrics, ["model_name", "version"], "left").select(
        "run_id", "model_name", "version", "batch_id", "alpha", "max_iter", "penalty", "l1_ratio",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r2_score", "mse")


def retrain_cycles(committed: DataFrame, versions: DataFrame, trials: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per committed increment and training run: what the cycle did after the commit.

    Every committed batch is kept; its runs are the versions recorded with its
    batch_id (none when training never ran for it). Each run gets its number
    of tuning trials, and its version the latest decision on it. `outcome` is
    'no run', 'not registered' (a run without a version), 'no decision',
    'promoted' or 'kept production'. All joins are equi-joins on keys that
    grow with the number of cycles; the trial count is a partial aggregate
    before its shuffle, so a run with very many trials is one row per task.
    """
    runs = versions.select("batch_id", "run_id", "model_name", F.col("version").cast("int").alias("version"),
                           "created_at")
    counts = trials.select("run_id", "trial").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("trials"))
    latest = F.max(F.struct("seq", "decided_at", "promoted")).alias("d")
    decided = (distinct_decisions(decisions).groupBy("model_name", F.col("challenger_version").cast("int").alias("version"))
               .agg(latest).select("model_name", "version", "d.decided_at", "d.promoted"))
    out = (committed.join(runs, "batch_id", "left").join(counts, "run_id", "left")
           .join(decided, ["model_name", "version"], "left"))

    def seconds(later: str, earlier: str):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    outcome = (F.when(F.col("run_id").isNull(), F.lit("no run"))
               .when(F.col("version").isNull(), F.lit("not registered"))
               .when(F.col("promoted").isNull(), F.lit("no decision"))
               .when(F.col("promoted"), F.lit("promoted"))
               .otherwise(F.lit("kept production")))
    return out.select(
        "batch_id", "lo", "hi", "committed_at", "run_id", "version",
        F.coalesce(F.col("trials"), F.lit(0)).cast("bigint").alias("trials"),
        "created_at", seconds("created_at", "committed_at").alias("train_seconds"),
        "decided_at", seconds("decided_at", "created_at").alias("decide_seconds"),
        "promoted", outcome.alias("outcome"))
