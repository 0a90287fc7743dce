"""Evaluation, history and increment jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabcast.operators import hourly_store
from cabcast.plans import evaluation as E
from cabcast.plans import history as H
from cabcast.plans import increments as I
from tests.oracle import assert_same

CASES = [
    (E.mse, E.MSE_SQL),
    (E.mse_by_product, E.MSE_BY_PRODUCT_SQL),
    (E.r2_by_zone, E.R2_BY_ZONE_SQL),
    (E.residual_by_hour, E.RESIDUAL_BY_HOUR_SQL),
    (E.residual_by_surge, E.RESIDUAL_BY_SURGE_SQL),
    (E.daily_version_mse, E.DAILY_VERSION_MSE_SQL),
    (E.run_metrics_table, E.RUN_METRICS_TABLE_SQL),
    (E.version_drift_by_zone, E.VERSION_DRIFT_BY_ZONE_SQL),
    (H.resolve_model_versions, H.RESOLVE_MODEL_VERSIONS_SQL),
    (H.promotion_history, H.PROMOTION_HISTORY_SQL),
    (H.production_version_asof, H.PRODUCTION_VERSION_ASOF_SQL),
    (H.run_params, H.RUN_PARAMS_SQL),
    (H.best_trial, H.BEST_TRIAL_SQL),
    (H.retrain_cycle_report, H.RETRAIN_CYCLE_REPORT_SQL),
    (I.batch_status, I.BATCH_STATUS_SQL),
    (I.latest_snapshot_scan, I.LATEST_SNAPSHOT_SCAN_SQL),
    (I.incremental_extract, I.INCREMENTAL_EXTRACT_SQL),
    (I.resume_after_failure, I.RESUME_AFTER_FAILURE_SQL),
    (I.increment_sizes, I.INCREMENT_SIZES_SQL),
    (I.late_arrivals, I.LATE_ARRIVALS_SQL),
    (I.late_weather_arrivals, I.LATE_WEATHER_ARRIVALS_SQL),
    (I.replay_increments, I.REPLAY_INCREMENTS_SQL),
    (I.increment_join_loss, I.INCREMENT_JOIN_LOSS_SQL),
    (I.update_hourly_weather, I.UPDATE_HOURLY_WEATHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def test_loads_add_up_in_any_size_and_only_once(spark, data_root, tmp_path):
    readings = I.readings(spark, os.path.join(data_root, "sf0.001"))
    day = readings.selectExpr("*", "cast(floor(time_stamp / 86400) % 5 as string) as load")

    def stored(name):
        found = hourly_store.hourly_weather(spark, str(tmp_path / name))
        return {(r["location"], r["date"], r["hour"]): tuple(round(v, 6) if v is not None else None for v in r[3:8]) + (r["n_readings"],) for r in found.collect()}

    for load in "01234":
        hourly_store.add_loads(day.where(f"load = '{load}'"), str(tmp_path / "daily"))
    once = stored("daily")
    hourly_store.add_loads(day.where("load = '3'"), str(tmp_path / "daily"))
    hourly_store.add_loads(day.selectExpr("* except (load)", "'all' as load"), str(tmp_path / "whole"))
    assert once and once == stored("daily") == stored("whole")
    changed = hourly_store.hourly_weather(spark, str(tmp_path / "daily"), after="3")
    assert 0 < changed.count() < len(once) and changed.where("last_load <= '3'").count() == 0


def test_an_increment_that_loses_its_last_ride_is_emptied(spark, data_root, tmp_path):
    # made-up log: a second run with a smaller number covers the same quarter of an hour
    rides, time = spark.read.parquet(os.path.join(data_root, "sf0.001", "ride_records.parquet")), 1772500000.0
    one = rides.where("source is not null").orderBy("ride_id").limit(1).withColumns(
        {"time_stamp": F.lit(time), "ingested_at": F.timestamp_seconds(F.lit(time))})
    for name, batches in (("before", [2]), ("after", [1, 2])):
        folder = tmp_path / name
        one.write.parquet(str(folder / "ride_records.parquet"))
        zone = spark.read.parquet(str(folder / "ride_records.parquet")).first()["source"]
        spark.createDataFrame([(1, time, zone, 1.0, 0.5, 1000.0, 0.0, 0.5, 2.0)], "reading_id long, time_stamp double, location string, temp double, "
                              "clouds double, pressure double, rain double, humidity double, wind double").selectExpr(
            "*", f"timestamp_seconds({time}) as ingested_at").write.parquet(str(folder / "weather_readings.parquet"))
        spark.createDataFrame([(b, time - 450, time + 450, "committed", 1) for b in batches], "batch_id long, lo double, hi double, status string, attempt int").selectExpr(
            "*", f"timestamp_seconds({time} + 900) as logged_at").write.parquet(str(folder / "batch_log.parquet"))
        found = I.repair_increments(spark, str(folder), str(tmp_path / "store"))
        assert [r["batch_id"] for r in found.collect()] == [batches[0]]
    kept = spark.read.parquet(str(tmp_path / "store")).where("ride_id is not null")
    assert [r["batch_id"] for r in kept.collect()] == [1]
