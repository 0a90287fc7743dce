"""The model life cycle: stored versions, scoring with them, and retraining per increment.

A version's model is stored once and never changes. Each committed increment
gets one training cycle: its rows are split, a fresh model is tuned, fitted
and registered, and the production version, loaded as stored, defends its
place on the increment's test rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.config import MODEL_NAME
from cabcast.operators import batches
from cabcast.operators import bootstrap as boot
from cabcast.operators import prepare as prep
from cabcast.operators.registry import production_versions
from cabcast.operators.regression import FareModel
from cabcast.plans import evaluation, increments, modeling
from cabcast.plans.preparation import features, newest_snapshot, split_column, write_snapshot
from cabcast.storage import append_new, cut_lineage, fresh_path, read_if_exists, table_path


def stored_model(spark: SparkSession, tables_dir: str, model_name: str, version: int) -> FareModel | None:
    """The model stored for a version, or None if there was nothing to fit it on.

    A version known only from the recorded history has no stored model. It is
    rebuilt once, with its recorded parameters, from the train rows that had
    arrived when it was created, whoever asks for it first.
    """
    recorded = modeling.registered_versions(spark, tables_dir).where(
        (F.col("model_name") == model_name) & (F.col("version") == int(version))).select(
        "params", "model_path", F.unix_micros("created_at").alias("created")).first()
    if recorded is None:
        return None
    if recorded["model_path"] is not None:
        return FareModel.load(spark, recorded["model_path"])
    path = table_path(spark, f"models/{model_name}/{int(version)}", tables_dir)
    try:
        return FareModel.load(spark, path)
    except AnalysisException:  # not rebuilt yet
        pass
    arrived = modeling.model_rows(spark, tables_dir, extra=("ingested_at",)).where(
        (F.unix_micros("ingested_at") <= recorded["created"]) & (split_column() == "train"))
    train = cut_lineage(arrived.drop("ingested_at", "ride_id"))
    if train.isEmpty():
        return None
    params = recorded["params"] or {}
    max_iter = params.get("max_iter")
    modeling.fit_model_rows(
        train, float(params.get("alpha", modeling.FIT_ALPHA)), params.get("penalty", modeling.FIT_PENALTY),
        float(params.get("l1_ratio") or 0.0), int(float(max_iter)) if max_iter else None).save(spark, path)
    return FareModel.load(spark, path)


def resolve_versions(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME) -> tuple[int | None, int | None]:
    """(latest, production) over the recorded history and the versions and decisions added to it."""
    latest = modeling.registered_versions(spark, tables_dir).where(F.col("model_name") == model_name).agg(
        F.max("version")).first()[0]
    decisions = evaluation.decisions_table(spark, tables_dir).where(F.col("model_name") == model_name)
    production = production_versions(decisions).first()
    return latest, None if production is None else int(production["production_version"])


def _prediction(model: FareModel | None):
    return F.lit(None).cast("double") if model is None else model.prediction()


def score_with_version(spark: SparkSession, tables_dir: str, model_name: str = MODEL_NAME) -> DataFrame:
    """The newest published test rows scored by the latest and the production version, each as stored.

    Both predictions come from one projection over the test rows. A version
    that does not exist, or had no rows to be fitted on, predicts null.
    """
    latest, production = resolve_versions(spark, tables_dir, model_name)
    models = {v: stored_model(spark, tables_dir, model_name, v) for v in {latest, production} - {None}}
    test = newest_snapshot(spark, tables_dir).where((F.col("split") == "test") & prep.scoring_rows_filter())
    return test.select(
        "ride_id", "price",
        F.lit(latest).cast("int").alias("latest_version"), _prediction(models.get(latest)).alias("latest_prediction"),
        F.lit(production).cast("int").alias("production_version"),
        _prediction(models.get(production)).alias("production_prediction"))


def judge(test: DataFrame, model_name: str, champion: int | None, champion_model: FareModel | None,
          challenger: int, challenger_model: FareModel) -> dict:
    """The decision between two models over test rows with known prices.

    Without a champion that can predict, the challenger is promoted untested;
    without test rows the champion stays.
    """
    decision = {"model_name": model_name, "champion": champion, "challenger": challenger, "champion_mse": None,
                "challenger_mse": None, "p_value": None, "promoted": champion_model is None}
    if champion_model is None:
        return decision | {"champion": None}
    both = test.select(F.lit(model_name).alias("model_name"), F.lit(champion).alias("champion"),
                       F.lit(challenger).alias("challenger"), "ride_id", "price",
                       champion_model.prediction().alias("pred_champion"),
                       challenger_model.prediction().alias("pred_challenger"))
    found = boot.compare_versions(both).first()
    return decision if found is None else decision | {k: found[k] for k in decision}


CYCLE_SCHEMA = ("batch_id BIGINT, lo DOUBLE, hi DOUBLE, feature_rows BIGINT, n_train BIGINT, n_test BIGINT, "
                "version INT, champion INT, challenger_mse DOUBLE, champion_mse DOUBLE, p_value DOUBLE, "
                "promoted BOOLEAN, status STRING")


def run_cycle(spark: SparkSession, tables_dir: str, batch_id: int, lo: float, hi: float, model_name: str = MODEL_NAME,
              feature_root: str | None = None) -> DataFrame:
    """Split, tune, fit, register and evaluate a fresh model on one committed increment.

    Reads the increment's whole stored partition, which is complete once its
    commit row exists. The report is written last and only once per batch_id. A
    repetition after a failure trains the same model again and finds the version and
    the decision that were already stored. An increment with an empty split
    is reported as skipped and registers nothing.
    """
    cycles, decisions = table_path(spark, "cycles", tables_dir), table_path(spark, "decisions", tables_dir)
    done = read_if_exists(spark, cycles)
    if done is not None and not (seen := done.where(F.col("batch_id") == int(batch_id))).isEmpty():
        return seen
    rows = increments.increment_features(spark, tables_dir, batch_id, feature_root)
    snapshot = prep.model_rows(rows).withColumn("split", split_column())
    result = modeling.train_on_snapshot(spark, tables_dir, snapshot, batch_id, run_key=f"increment {int(batch_id)}")
    if result is None:
        sizes = {r["split"]: r["count"] for r in snapshot.groupBy("split").count().collect()}
        outcome = (sizes.get("train", 0), sizes.get("test", 0), None, None, None, None, None, False, "skipped")
    else:
        modeling.record_run(spark, tables_dir, result, batch_id)
        version = result["registered"]["version"]
        decided = evaluation.decisions_on(spark, decisions, model_name, version)
        if not decided:
            _, production = resolve_versions(spark, tables_dir, model_name)
            champion = None if production is None else stored_model(spark, tables_dir, model_name, production)
            decided = [judge(snapshot.where(F.col("split") == "test"), model_name, production, champion, version, result["model"])]
            evaluation.record_decision(spark, tables_dir, decided[0], decisions)
        d = decided[0]
        outcome = (result["n_train"], result["n_test"], version, d["champion"], d["challenger_mse"], d["champion_mse"],
                   d["p_value"], bool(d["promoted"]), "trained")
    report = spark.createDataFrame([(int(batch_id), lo, hi, rows.count(), *outcome)], CYCLE_SCHEMA)
    return append_new(report, cycles, ["batch_id"]).where(F.col("batch_id") == int(batch_id))


def _untrained(spark: SparkSession, tables_dir: str) -> list:
    """Committed increments with stored features and no training cycle yet, oldest first."""
    committed = read_if_exists(spark, table_path(spark, "batch_log", tables_dir))
    if committed is None:
        return []
    waiting = batches.committed_batches(committed)
    done = read_if_exists(spark, table_path(spark, "cycles", tables_dir))
    if done is not None:
        waiting = waiting.join(done.select("batch_id"), "batch_id", "left_anti")
    return waiting.select("batch_id", "lo", "hi").orderBy("batch_id").collect()


def retrain_per_batch(spark: SparkSession, tables_dir: str, now: float | None = None,
                      model_name: str = MODEL_NAME) -> DataFrame:
    """Run the training cycle of every committed increment that has none; report all cycles so far.

    When no increment waits, the next one is prepared and committed first,
    unless the last commit already reaches `now`. So the same increments are
    trained whether or not their preparation ran before.
    """
    waiting = _untrained(spark, tables_dir)
    if not waiting:
        now = increments.data_end(spark, tables_dir) if now is None else now
        _, lo, hi = batches.next_batch(increments.batch_log(spark, tables_dir), now)
        if hi > lo:
            increments.prepare_features_increment(spark, tables_dir, now)
            waiting = _untrained(spark, tables_dir)
    for batch in waiting:
        run_cycle(spark, tables_dir, *batch, model_name)
    cycles = read_if_exists(spark, table_path(spark, "cycles", tables_dir))
    return spark.createDataFrame([], CYCLE_SCHEMA) if cycles is None else cycles


STORED_MODEL_NAME = "snapshot_fare_model"


def evaluate_stored_models(spark: SparkSession, tables_dir: str, cut: float = modeling.FIT_CUT, store: str | None = None) -> DataFrame:
    """Publish the rides before and from `cut` as two snapshots, keep a model of each, and compare them on the newer test rows.

    The older snapshot's model is in production and the newer one's
    challenges it. Snapshots, versions and decisions lie under `store`, by
    default a new folder, so that a rerun starts from the same state. Everything after
    the first write reads only published snapshots and stored models.
    """
    store = store or fresh_path(spark, "stored-models")
    versions, decisions = f"{store}/versions", f"{store}/decisions"
    rows = modeling.model_rows(spark, tables_dir, extra=("time_stamp",))
    batch_id = F.when(F.col("time_stamp") < F.lit(float(cut)), 1).otherwise(2).cast("bigint")
    published = write_snapshot(rows.withColumns({"batch_id": batch_id, "split": split_column()}).drop("time_stamp"), f"{store}/snapshots")
    models: dict[int, FareModel | None] = {1: None, 2: None}
    for version in models:
        train = published.where((F.col("batch_id") == version) & (F.col("split") == "train"))
        if not train.isEmpty():
            row = modeling.register_version(spark, tables_dir, modeling.fit_model_rows(train), train, version, STORED_MODEL_NAME,
                                            versions, f"snapshot {version}", version)
            models[version] = FareModel.load(spark, row["model_path"])
    newest_test = (F.col("batch_id") == 2) & (F.col("split") == "test")
    if models[1] is not None:
        first = judge(published, STORED_MODEL_NAME, None, None, 1, models[1])
        evaluation.record_decision(spark, tables_dir, first, decisions)
    if models[2] is not None:
        second = judge(published.where(newest_test), STORED_MODEL_NAME, 1, models[1], 2, models[2])
        evaluation.record_decision(spark, tables_dir, second, decisions)
    return published.select("ride_id", "batch_id", "split", "price",
                            F.when(newest_test, _prediction(models[1])).alias("production_prediction"),
                            F.when(newest_test, _prediction(models[2])).alias("latest_prediction"))
