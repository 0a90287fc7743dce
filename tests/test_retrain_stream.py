"""Retraining: one cycle per committed increment, on all of its rows, whatever ran before."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabcast.plans import evaluation, increments, lifecycle, modeling
from cabcast.storage import table_path
from cabcast.streaming.retrain import retrain_on_commits

LINKED = ("ride_records", "weather_readings", "fare_predictions", "model_versions", "promotion_events",
          "tuning_trials")


@pytest.fixture
def tables(spark, data_root, tmp_path):
    """The source tables with a made-up log: one committed increment ends 2026-03-20 00:00 UTC, so the next one spans ten days."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in LINKED:
        os.symlink(os.path.join(data_root, "sf0.01", f"{name}.parquet"), folder / f"{name}.parquet")
    spark.createDataFrame([(1, 1773964800.0, 1773965700.0, "committed", 1)],
                          "batch_id BIGINT, lo DOUBLE, hi DOUBLE, status STRING, attempt INT").withColumn(
        "logged_at", F.current_timestamp()).write.parquet(str(folder / "batch_log.parquet"))
    return str(folder)


def new_versions(spark, tables):
    return modeling.registered_versions(spark, tables).where(F.col("model_path").isNotNull()).count()


def test_commits_train_once_from_a_stream(spark, tables, tmp_path):
    assert increments.prepare_features_increment(spark, tables).count() > 100
    log = table_path(spark, "batch_log", tables)
    schema = spark.read.parquet(log).schema
    for _ in range(2):  # the second run restarts over the same commits
        retrain_on_commits(spark, tables, spark.readStream.schema(schema).parquet(log), str(tmp_path / "ckpt")).awaitTermination()
    report, = spark.read.parquet(table_path(spark, "cycles", tables)).collect()
    whole = modeling.prep.model_rows(increments.increment_features(spark, tables, 2)).count()
    assert (report["batch_id"], report["status"], report["n_train"] + report["n_test"]) == (2, "trained", whole)
    assert new_versions(spark, tables) == 1


def test_failed_cycle_is_finished_with_one_version(spark, tables, monkeypatch):
    production = lifecycle.resolve_versions(spark, tables)[1]
    champion = lifecycle.stored_model(spark, tables, "fare_price_model", production)

    def lost(*args):
        raise RuntimeError("made up for the test: storage lost")

    for step in ((modeling, "record_run"), (evaluation, "record_decision"), (lifecycle, "append_new")):
        with monkeypatch.context() as broken:
            broken.setattr(*step, lost)
            with pytest.raises(RuntimeError):
                lifecycle.retrain_per_batch(spark, tables)
    report, = lifecycle.retrain_per_batch(spark, tables).collect()
    assert report["status"] == "trained" and report["champion"] == production
    assert lifecycle.retrain_per_batch(spark, tables).collect() == [report]
    assert new_versions(spark, tables) == 1
    assert len(evaluation.decisions_on(spark, table_path(spark, "decisions", tables), "fare_price_model", report["version"])) == 1
    assert lifecycle.stored_model(spark, tables, "fare_price_model", production) == champion


def test_scoring_uses_the_stored_models(spark, tables):
    scored = lifecycle.score_with_version(spark, tables)
    latest, production = lifecycle.resolve_versions(spark, tables)
    errors = scored.where("price is not null").agg(
        F.count("*"), F.avg(F.pow(F.col("price") - F.col("production_prediction"), 2)), F.var_pop("price")).first()
    assert errors[0] > 50 and errors[1] < errors[2]
    assert scored.select("latest_version", "production_version").distinct().collect() == [(latest, production)]
    assert sorted(lifecycle.score_with_version(spark, tables).collect()) == sorted(scored.collect())


def test_stored_snapshot_models_predict_like_a_refit(spark, tables, tmp_path):
    found = lifecycle.evaluate_stored_models(spark, tables, store=str(tmp_path / "store"))
    rows = found.collect()
    assert len(rows) == len({r["ride_id"] for r in rows}) == modeling.model_rows(spark, tables).count()
    scored = {r["ride_id"]: r for r in rows if r["production_prediction"] is not None}
    assert set(scored) == {r["ride_id"] for r in rows if (r["batch_id"], r["split"]) == (2, "test")}
    known = modeling.model_rows(spark, tables)
    for batch_id, column in ((1, "production_prediction"), (2, "latest_prediction")):
        train = known.join(found.where((F.col("batch_id") == batch_id) & (F.col("split") == "train")).select("ride_id"), "ride_id")
        for r in modeling.fit_model_rows(train).transform(known).select("ride_id", "prediction").collect():
            if r["ride_id"] in scored:
                assert r["prediction"] == pytest.approx(scored[r["ride_id"]][column], rel=1e-4)
    stages = evaluation.registry.promotion_history(
        spark.read.parquet(str(tmp_path / "store" / "versions")), evaluation.decisions_table(spark, tables, str(tmp_path / "store" / "decisions")))
    assert sorted(r["version"] for r in stages.collect()) == [1, 2]
    assert stages.where("stage = 'Production'").count() == 1
