"""Rides meet their weather with one shuffle and without a sort, whatever the planner knows of the inputs' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from cabcast.operators import batches
from cabcast.operators import prepare as prep
from cabcast.plans import increments, preparation
from cabcast.storage import cut_lineage

HOUR = 1772409600.0


def _tables(spark):
    rides = [(1, HOUR + 60, "Quay", "Mill", "Vela", "Vela XL", 2.5, 11.0, HOUR + 61), (1, HOUR + 60, "Quay", "Mill", "Vela", "Vela XL", 2.5, 11.0, HOUR + 61),
             (2, HOUR + 3700, "Quay", "Mill", "Ondo", "Ondo Lux", 1.0, None, HOUR + 3701), (3, None, "Quay", "Mill", "Ondo", "Ondo Lux", 1.0, 9.0, HOUR)]
    readings = [(1, HOUR, "Mill", 10.0, 0.5, 1000.0, None, 0.5, HOUR + 1), (2, HOUR + 600, "Mill", 12.0, 0.5, 1002.0, 0.25, 0.5, HOUR + 601)]
    ride = "ride_id LONG, time_stamp DOUBLE, destination STRING, source STRING, cab_type STRING, name STRING, distance DOUBLE, price DOUBLE, at DOUBLE"
    reading = "reading_id LONG, time_stamp DOUBLE, location STRING, temp DOUBLE, clouds DOUBLE, pressure DOUBLE, rain DOUBLE, humidity DOUBLE, at DOUBLE"
    return [spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(at) AS ingested_at").drop("at")
            for rows, schema in ((rides, ride), (readings, reading))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rides_are_shuffled_once_and_not_sorted(spark):
    rides, readings = _tables(spark)
    found = prep.prepare_features(rides, readings)
    assert "SortMergeJoin" not in _plan(found) and _plan(found).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [
        (1, "Quay", "Mill", "Vela", "Vela XL", 2.5, 0, 0, 11.0, 0.5, 1001.0, 0.25, 0.5, 11.0)]
    assert [(f.name, f.dataType) for f in prep.feature_schema(rides)] == [(f.name, f.dataType) for f in found.schema]


def test_exact_times_are_kept_when_asked_for(spark):
    found = prep.prepare_features(*_tables(spark), extra=("time_stamp",))
    assert [r["time_stamp"] for r in found.collect()] == [HOUR + 60]


def test_replayed_rides_are_not_sorted_for_their_weather(spark):
    log = spark.createDataFrame([(1, HOUR, HOUR + 900, "committed", 1, HOUR + 1000)], "batch_id LONG, lo DOUBLE, hi DOUBLE, status STRING, attempt INT, at DOUBLE")
    found = batches.replay_increments(*_tables(spark), log.selectExpr("*", "timestamp_seconds(at) AS logged_at").drop("at"))
    assert "BroadcastHashJoin" in _plan(found)
    assert [(r["ride_id"], r["avg_temp"], r["batch_id"]) for r in found.collect()] == [(1, 12.0, 1)]


def test_repaired_rides_are_shuffled_once(spark):
    rides, readings = _tables(spark)
    committed = cut_lineage(spark.createDataFrame([(8, HOUR, HOUR + 7200), (7, HOUR, HOUR + 900)], "batch_id LONG, lo DOUBLE, hi DOUBLE"))
    stored = cut_lineage(spark.createDataFrame([(1, 1, 8)], "ride_id LONG, had LONG, was_in LONG"))
    found = increments.repaired_features(rides, stored, prep.hourly_average(readings, count_as="readings"), committed)
    assert "SortMergeJoin" not in _plan(found) and _plan(found).count("Exchange hashpartitioning") == 1
    assert [(r["ride_id"], r["hour"], r["avg_temp"], r["readings"], r["batch_id"], r["had"], r["was_in"]) for r in found.collect()] == [
        (1, 0, 11.0, 2, 7, 1, 8)]


def test_snapshot_rows_are_prepared_before_they_are_sorted(spark, tmp_path, monkeypatch):
    stored, store = [], preparation.cut_lineage
    monkeypatch.setattr(preparation, "cut_lineage", lambda rows: stored.append(store(rows)) or stored[-1])
    rows = spark.range(20).distinct().selectExpr("id AS ride_id", "1L AS batch_id", "if(id % 5 = 0, 'test', 'train') AS split")
    assert preparation.write_snapshot(rows, str(tmp_path / "snapshot")).where("split = 'test'").count() == 4
    assert len(stored) == 1 and "Exchange" not in _plan(stored[0])


def test_snapshot_parts_are_written_one_at_a_time(spark, tmp_path, monkeypatch):
    writes, save = [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer, *a, **k: writes.append(writer._df) or save(writer, *a, **k))
    rows = spark.range(40).selectExpr("id AS ride_id", "id % 2 AS batch_id", "if(id % 5 = 0, 'test', 'train') AS split")
    for _ in range(2):  # writing again replaces the parts
        found = preparation.write_snapshot(rows, str(tmp_path / "snapshot"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    assert len(writes) == 8 and all(w.select("batch_id", "split").distinct().count() == 1 for w in writes)
    assert preparation.write_snapshot(rows.limit(0), str(tmp_path / "empty")).count() == 0
