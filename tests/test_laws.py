"""Laws and golden cases of jobs whose results are not (only) stated in SQL."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.config import MEANS
from cabcast.operators import bootstrap as boot
from cabcast.operators import registry
from cabcast.operators import prepare as prep
from cabcast.plans import evaluation as E
from cabcast.plans import history as H
from cabcast.plans import increments as I
from cabcast.plans import modeling as M
from cabcast.plans import preparation as P


def _dir(root, name):
    return os.path.join(root, name)


def test_range_filter_splits_at_any_midpoint(spark, data_root):
    tables = _dir(data_root, "sf0.001")
    lo, hi = P.RANGE_LO, P.RANGE_HI
    mid = (lo + hi) / 2
    whole = P.time_range_filter(spark, tables, lo, hi).count()
    parts = P.time_range_filter(spark, tables, lo, mid).count() + P.time_range_filter(spark, tables, mid, hi).count()
    assert whole == parts > 0


def test_split_share_and_partition_independence(spark, data_root):
    tables = _dir(data_root, "sf0.01")
    split = P.train_test_split(spark, tables)
    share = split.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.79 <= share <= 0.81
    shuffled = P.rides(spark, tables).repartition(13).select("ride_id").distinct()
    again = shuffled.select("ride_id", P.split_column().alias("split2"))
    assert split.join(again, "ride_id").where(F.col("split") != F.col("split2")).count() == 0
    other = P.train_test_split(spark, tables, seed=7).withColumnRenamed("split", "other")
    agree = split.join(other, "ride_id").agg(F.avg((F.col("split") == F.col("other")).cast("double"))).first()[0]
    assert abs(agree - (0.8 * 0.8 + 0.2 * 0.2)) < 0.02


def test_float_narrowing_round_trips(spark, data_root):
    out = P.cast_columns(spark, _dir(data_root, "odd"))
    back = out.select(*[(F.col(c).cast("double").cast("float") == F.col(c)) | F.col(c).isNull() for c in
                        ("temp", "clouds", "pressure", "rain", "humidity")])
    assert all(all(r) for r in back.collect())


def test_golden_preparation_case(spark):
    # made-up rides and readings around one interval; see the expected rows below
    rides = spark.createDataFrame([
        (1, 1704067200.0, "A", "B", "x", "basic", 1.0, 5.0), (2, 1704067260.0, "A", "B", "x", "basic", 2.0, 8.0),
        (3, 1704070799.0, "A", "C", "y", "plus", 3.0, None), (4, 1704070800.0, "A", "B", "x", "basic", 1.5, 7.0),
        (5, 1704067260.0, "C", "A", "y", "plus", 1.0, 9.0), (6, 1704669000.0, "B", "A", "y", "plus", 4.0, 20.0),
        (7, 1704669001.0, "B", "A", "y", "plus", 4.0, 21.0), (8, None, "A", "B", "x", "basic", 1.0, 5.0),
        (9, 1704067260.0, None, "B", "x", "basic", 1.0, 5.0)],
        "ride_id BIGINT, time_stamp DOUBLE, source STRING, destination STRING, cab_type STRING, name STRING, "
        "distance DOUBLE, price DOUBLE")
    weather = spark.createDataFrame([
        (1, 1704067200.0, "A", 99.0, 1.0, 900.0, 9.0, 1.0), (2, 1704067260.0, "A", 40.0, 0.5, 1000.0, 0.25, 0.5),
        (3, 1704070799.0, "A", 42.0, 1.0, 1002.0, None, 0.75), (4, 1704668400.0, "B", 30.0, 0.0, 1010.0, None, 0.25),
        (5, 1704067260.0, None, 50.0, 0.5, 1000.0, 0.5, 0.5)],
        "reading_id BIGINT, time_stamp DOUBLE, location STRING, temp DOUBLE, clouds DOUBLE, pressure DOUBLE, "
        "rain DOUBLE, humidity DOUBLE")
    lo, hi = 1704067200.0, 1704669000.0
    out = prep.prepare_features(prep.time_range_filter(rides, "time_stamp", lo, hi),
                                prep.time_range_filter(weather, "time_stamp", lo, hi))
    got = {r["ride_id"]: r for r in out.collect()}
    assert sorted(got) == [2, 3, 6]
    assert (got[2]["hour"], got[2]["dayofweek"], got[2]["avg_temp"], got[2]["avg_rain"]) == (0, 0, 41.0, 0.25)
    assert got[3]["price"] is None and got[3]["avg_humidity"] == 0.625
    assert (got[6]["hour"], got[6]["dayofweek"], got[6]["avg_rain"], got[6]["avg_pressure"]) == (23, 6, None, 1010.0)


def test_t_test_small_case(spark):
    # made-up values: 1, 2, 3 against 4, 5, 6
    vals = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)], "g STRING, v DOUBLE")
    less = boot.pooled_t_test(boot.two_sample_stats(vals, "g", "v", "a", "b"), "less").first()
    assert math.isclose(less["t"], -3.674235, abs_tol=1e-6) and less["df"] == 4
    assert math.isclose(less["p_value"], 0.010656, abs_tol=1e-6)
    greater = boot.pooled_t_test(boot.two_sample_stats(vals, "g", "v", "a", "b"), "greater").first()
    assert math.isclose(greater["p_value"], 0.989344, abs_tol=1e-6)
    two = boot.pooled_t_test(boot.two_sample_stats(vals, "g", "v", "a", "b"), "two-sided").first()
    assert math.isclose(two["p_value"], 2 * 0.010656, abs_tol=1e-6)


@pytest.mark.parametrize("df", [1, 2, 5, 30, 998, 999])
def test_t_distribution_against_numeric_integration(spark, df):
    ts = [-3.0, -1.0, -0.2, 0.0, 0.7, 2.5]
    frame = spark.createDataFrame([(t, df) for t in ts], "t DOUBLE, df BIGINT")
    from cabcast.functions.stats import student_t_cdf
    got = [r[0] for r in frame.select(student_t_cdf(F.col("t"), F.col("df"))).collect()]
    for t, g in zip(ts, got):
        if df == 1:
            ref = 0.5 + math.atan(t) / math.pi
        elif df == 2:
            ref = 0.5 + t / (2 * math.sqrt(2 + t * t))
        else:
            x = np.linspace(-80, t, 400001)
            log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
            dens = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
            ref = np.trapezoid(dens, x)
        assert abs(g - ref) < 2e-4, (t, g, ref)


def test_champion_challenger_direction(spark):
    # made-up prices and predictions: version 2 errs about 20% less than version 1, on 400 rides
    rows = [("m", 1, 2, i, 10.0 + (i % 7), 10.0 + (i % 7) + (1.0 + (i % 5) * 0.25) * (1 if i % 2 else -1),
             10.0 + (i % 7) + 0.9 * (1.0 + (i % 5) * 0.25) * (1 if i % 3 else -1)) for i in range(400)]
    frame = spark.createDataFrame(rows, "model_name STRING, champion INT, challenger INT, ride_id BIGINT, price DOUBLE, "
                                        "pred_champion DOUBLE, pred_challenger DOUBLE")
    better = boot.compare_versions(frame).first()
    assert better["promoted"] and better["challenger_mse"] < better["champion_mse"]
    swapped = frame.select("model_name", "champion", "challenger", "ride_id", "price",
                           F.col("pred_challenger").alias("pred_champion"), F.col("pred_champion").alias("pred_challenger"))
    worse = boot.compare_versions(swapped).first()
    assert not worse["promoted"]


def test_bootstrap_laws(spark, data_root):
    tables = _dir(data_root, "sf0.1")
    challenger = E.pairs(spark, tables).groupBy("version").count().orderBy(F.desc("count")).first()["version"]
    pairs = E.pairs(spark, tables).where(F.col("version") == challenger)
    n = pairs.count()
    assert n >= 1000
    w = E.bootstrap_resample(spark, tables, version=challenger)
    assert [r["t"] for r in w.groupBy("replicate").agg(F.sum("weight").alias("t")).select("t").distinct().collect()] == [n]
    absent = 1 - w.count() / (500 * n)
    assert abs(absent - math.exp(-1)) <= 0.01
    se = pairs.select(((F.col("price") - F.col("prediction")) ** 2).alias("se")).toPandas()["se"].to_numpy()
    reps = E.bootstrap_mse(spark, tables, version=challenger).toPandas()["mse"].to_numpy()
    assert abs(reps.mean() - se.mean()) <= 0.01 * se.mean()
    assert abs(reps.std() - se.std() / math.sqrt(n)) <= 0.15 * se.std() / math.sqrt(n)
    interval = E.bootstrap_mse_interval(spark, tables).where(F.col("version") == challenger).first()
    h = 1.96 * se.std() / math.sqrt(n)
    assert abs(interval["lo"] - (se.mean() - h)) <= 0.3 * h and abs(interval["hi"] - (se.mean() + h)) <= 0.3 * h


def test_at_most_one_production_version(spark, data_root):
    stages = H.promotion_history(spark, _dir(data_root, "sf0.01"))
    counts = stages.where(F.col("stage") == "Production").groupBy("model_name").count().collect()
    assert all(r["count"] == 1 for r in counts)


def test_run_table_appends_once(spark, data_root, tmp_path):
    tables = _dir(data_root, "sf0.001")
    path = str(tmp_path / "runs")
    first = E.run_metrics_table(spark, tables, path).count()
    E.run_metrics_table(spark, tables, path)
    assert spark.read.parquet(path).count() == first


def test_increment_commits_after_write_and_retries_cleanly(spark, data_root, tmp_path):
    tables = _dir(data_root, "sf0.01")
    feats, log = str(tmp_path / "features"), str(tmp_path / "log")
    now = I.data_end(spark, tables)
    first = I.prepare_features_increment(spark, tables, now, feats, log).toPandas()
    given_top = I.batch_log(spark, tables, str(tmp_path / "none")).where("status = 'committed'").agg(
        F.max("batch_id"), F.max("hi")).first()
    assert set(first["batch_id"]) <= {given_top[0] + 1}
    committed = spark.read.parquet(log).collect()
    assert len(committed) == 1 and committed[0]["lo"] == given_top[1] and committed[0]["hi"] == now
    # the next run finds nothing new and still commits its empty increment
    second = I.prepare_features_increment(spark, tables, now, feats, log)
    assert second.count() == 0 and spark.read.parquet(log).count() == 2
    # a rerun of the first batch (as after a failure before its commit) replaces its rows
    rows = spark.read.parquet(feats)
    assert rows.count() == rows.select("ride_id").distinct().count() == len(first)


def test_snapshot_rerun_replaces(spark, data_root, tmp_path):
    tables = _dir(data_root, "sf0.001")
    root = str(tmp_path / "snap")
    a = P.publish_snapshot(spark, tables, 3, root=root).count()
    b = P.publish_snapshot(spark, tables, 3, root=root).count()
    assert a == b == spark.read.parquet(root).count()
    assert set(r[0] for r in spark.read.parquet(root).select("split").distinct().collect()) <= {"train", "test"}


def test_training_beats_least_squares_bound(spark, data_root):
    tables = _dir(data_root, "sf0.01")
    snapshot = M.cut_lineage(M.model_rows(spark, tables).withColumn("split", P.split_column()))
    result = M.train_on_snapshot(spark, tables, snapshot, 1, n_trials=30, register=False)
    assert result is not None
    assert result["mse"] <= 1.05 * M.least_squares_test_mse(snapshot)
    assert result["n_train"] + result["n_test"] == snapshot.count()


def test_increment_replay_keeps_smallest_batch(spark, data_root):
    out = I.replay_increments(spark, _dir(data_root, "odd"))
    assert out.count() == out.select("ride_id").distinct().count()
    assert set(MEANS) <= set(out.columns)


@pytest.mark.parametrize("rejected, later", [(False, False), (True, False), (False, True)])
def test_promotion_follows_the_decisions(spark, tmp_path, rejected, later):
    # made-up history: 1 is in production, 2 may have been rejected, 3 errs least, 4 may be in production already
    tables = str(tmp_path)
    events = [(1, "m", 1, 1, True), (3, "m", 3, 3, False)] + [(2, "m", 2, 2, False)] * rejected + [(4, "m", 4, 4, True)] * later
    spark.createDataFrame(events, "decision_id long, model_name string, seq long, challenger_version int, promoted boolean").withColumn(
        "decided_at", F.current_timestamp()).write.parquet(f"{tables}/promotion_events.parquet")
    spark.createDataFrame([(i, 10.0 + i % 5) for i in range(300)], "ride_id long, price double").write.parquet(f"{tables}/ride_records.parquet")
    versions = [1, 3] + [2] * rejected
    spark.createDataFrame([(1000 * v + i, i, "m", v, 10.0 + i % 5 + (4 - v) * (1 + i % 3)) for v in versions for i in range(300)],
                          "prediction_id long, ride_id long, model_name string, version int, prediction double").withColumn(
        "scored_at", F.current_timestamp()).write.parquet(f"{tables}/fare_predictions.parquet")
    path = f"{tables}/decisions"
    decision = E.evaluate_and_promote(spark, tables, "m", decisions_path=path).first()
    assert (decision["champion"], decision["challenger"], decision["promoted"]) == (1, 3, True)
    production = registry.production_versions(E.decisions_table(spark, tables, path))
    assert [r["production_version"] for r in production.collect()] == [4 if later else 3]
    E.evaluate_and_promote(spark, tables, "m", decisions_path=path)
    assert spark.read.parquet(path).count() == 1


def test_retrain_cycles_cover_every_outcome(spark):
    from datetime import datetime, timezone

    from cabcast.operators import batches as B
    from cabcast.operators import registry

    def at(minute):
        return datetime(2026, 3, 2, 0, minute, tzinfo=timezone.utc)

    # made-up log: batch 1 commits twice (copies), 2 commits on its second attempt, 3 only fails
    log = spark.createDataFrame([
        (1, 0.0, 900.0, "committed", 1, at(15)), (1, 0.0, 900.0, "committed", 1, at(15)),
        (2, 900.0, 1800.0, "failed", 1, at(30)), (2, 900.0, 1800.0, "committed", 2, at(31)),
        (3, 1800.0, 2700.0, "failed", 1, at(45)),
        (4, 1800.0, 2700.0, "committed", 1, at(46)), (5, 2700.0, 3600.0, "committed", 1, at(50)),
        (6, 3600.0, 4500.0, "committed", 1, at(55)),
    ], "batch_id BIGINT, lo DOUBLE, hi DOUBLE, status STRING, attempt INT, logged_at TIMESTAMP")
    versions = spark.createDataFrame([
        (11, "m", 1, 1, at(20)), (12, "m", 2, 2, at(33)), (14, "m", None, 4, at(48)), (15, "m", 3, 5, at(52)),
    ], "run_id BIGINT, model_name STRING, version INT, batch_id BIGINT, created_at TIMESTAMP")
    trials = spark.createDataFrame([(11, 0), (11, 1), (11, 1), (12, 0), (15, 0)], "run_id BIGINT, trial INT")
    # version 2 was first kept, then promoted by a later decision; version 3 has none
    decisions = spark.createDataFrame([
        (1, "m", 1, 1, True, at(25)), (1, "m", 1, 1, True, at(25)),
        (2, "m", 2, 2, False, at(35)), (3, "m", 3, 2, True, at(40)),
    ], "decision_id BIGINT, model_name STRING, seq INT, challenger_version INT, promoted BOOLEAN, decided_at TIMESTAMP")
    out = registry.retrain_cycles(B.committed_batches(log), versions, trials, decisions)
    got = {r["batch_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6]
    assert {b: got[b]["outcome"] for b in got} == {
        1: "promoted", 2: "promoted", 4: "not registered", 5: "no decision", 6: "no run"}
    assert [got[b]["trials"] for b in sorted(got)] == [2, 1, 0, 1, 0]
    assert got[1]["train_seconds"] == 300.0 and got[1]["decide_seconds"] == 300.0
    assert got[2]["committed_at"] == at(31).replace(tzinfo=None) and got[2]["decided_at"] == at(40).replace(tzinfo=None)
    assert got[2]["decide_seconds"] == 420.0


def test_bootstrap_weights_ignore_partitioning(spark):
    rows = [(i, "m", 1 + i % 2, 10.0 + i, 9.0 + i) for i in range(300)]
    frame = spark.createDataFrame(rows, "prediction_id BIGINT, model_name STRING, version INT, price DOUBLE, prediction DOUBLE")

    def weights(df):
        w = boot.resample_weights(df, "prediction_id", replicates=20, seed=3, salt=("model_name", "version"))
        return sorted(tuple(r) for r in w.select("replicate", "prediction_id", "weight").collect())

    one = weights(frame.coalesce(1))
    assert one == weights(frame.repartition(7)) == weights(frame.orderBy(F.desc("prediction_id")).repartition(3))
    assert sum(r[2] for r in one) == 20 * 300


@pytest.mark.parametrize("step", [1, 8])
def test_draws_over_many_ranges_are_exact_and_even(spark, monkeypatch, step):
    monkeypatch.setattr(boot, "PAIRS_PER_RANGE", 50)
    monkeypatch.setattr(boot, "STEP_BITS", step)
    sizes = {1: 1, 2: 2, 3: 7, 4: 900, None: 60}
    frame = spark.createDataFrame([(i, version) for version, n in sizes.items() for i in range(n)], "id BIGINT, version INT")
    drawn = boot.resample_weights(frame, "id", replicates=300, salt=("version",)).toPandas()
    drawn["version"] = drawn["version"].fillna(0)
    totals = drawn.groupby(["version", "replicate"])["weight"].sum().unstack()
    assert totals.shape == (5, 300) and all((totals.loc[version or 0] == n).all() for version, n in sizes.items())
    own = drawn[drawn["version"] == 4].groupby("id")["weight"].sum()
    assert abs(own.mean() - 300) < 1e-9 and 14 < own.std() < 21  # each pair is drawn about 300 times, give or take 17
    assert abs(1 - len(drawn[drawn["version"] == 4]) / (300 * 900) - math.exp(-1)) < 0.01


@pytest.mark.parametrize("n", [0, 1, 2, 7])
def test_comparison_with_few_common_rides(spark, n):
    # made-up fares: version 2 is nearer to the price on every ride
    frame = spark.createDataFrame([("m", 1, 2, i, 10.0, 14.0 + i, 10.5 + i / 10) for i in range(n)],
                                  "model_name STRING, champion INT, challenger INT, ride_id BIGINT, price DOUBLE, pred_champion DOUBLE, pred_challenger DOUBLE")
    rows = boot.compare_versions(frame).collect()
    assert [r["n_pairs"] for r in rows] == [n] * (n > 0)
    if n == 1:
        assert rows[0]["p_value"] is None and not rows[0]["promoted"]
    elif n:
        assert rows[0]["promoted"] and rows[0]["champion_mse"] > rows[0]["challenger_mse"]


def test_t_test_with_an_empty_side(spark):
    values = spark.createDataFrame([(1, 2.0), (1, 3.0), (1, 5.0)], "version INT, se DOUBLE")
    row = boot.pooled_t_test(boot.two_sample_stats(values, "version", "se", 1, 2)).first()
    assert (row["n_a"], row["n_b"], row["t"], row["p_value"]) == (3, 0, None, None)


@pytest.mark.parametrize("job", [E.evaluate_and_promote, E.compare_all_version_pairs, E.two_sample_ttest])
def test_promotion_jobs_on_the_smallest_tables(spark, data_root, job):
    assert job(spark, _dir(data_root, "sf0.001")).count() > 0
