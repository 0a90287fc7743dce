"""Empty increments, reordered CSV headers, repeated promotions and small p-values, on made-up rows."""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.functions.stats import student_t_cdf
from cabcast.operators.registry import promotion_history
from cabcast.plans import evaluation, increments, preparation
from cabcast.storage import claimed_number


@pytest.fixture
def no_rows(spark, data_root, tmp_path):
    """The source tables without any row."""
    for name in ("ride_records", "weather_readings", "batch_log"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_empty_first_increment_commits(spark, no_rows, tmp_path):
    log = str(tmp_path / "log")
    assert increments.prepare_features_increment(spark, no_rows, None, str(tmp_path / "features"), log).count() == 0
    assert [r["status"] for r in spark.read.parquet(log).collect()] == ["committed"]


def test_validation_of_nothing(spark, no_rows):
    assert preparation.validate_ride_records(spark, no_rows).count() == 0
    assert preparation.validate_weather_readings(spark, no_rows).count() == 0


def test_version_promoted_twice_keeps_its_first_end(spark):
    decisions = spark.createDataFrame([(s, "m", s, v, True, datetime(2026, 1, s)) for s, v in ((1, 1), (2, 2), (3, 1))],
                                      "decision_id long, model_name string, seq long, challenger_version int, promoted boolean, decided_at timestamp")
    versions = spark.createDataFrame([("m", 1), ("m", 2)], "model_name string, version int")
    found = {r["version"]: r for r in promotion_history(versions, decisions).collect()}
    assert (found[1]["stage"], found[1]["archived_at"]) == ("Production", datetime(2026, 1, 2))
    assert (found[2]["stage"], found[2]["archived_at"]) == ("Archived", datetime(2026, 1, 3))


@pytest.mark.parametrize("df", [1_001, 50_000, 10_000_000])
def test_small_p_values_are_exact_for_large_samples(spark, df):
    ts = [0.3, 1.0, 2.9, 3.1, 6.0, 8.0]
    frame = spark.createDataFrame([(t, df) for t in ts], "t double, df long")
    found = frame.select(student_t_cdf(-F.col("t"), F.col("df")), student_t_cdf(F.col("t"), F.col("df"))).collect()
    nodes, weights = np.polynomial.legendre.leggauss(400)
    half = df / 2  # ln gamma(half) - ln gamma(half + 1/2) by its asymptotic series
    gammas = -0.5 * math.log(half) + 1 / (8 * half) - 1 / (192 * half ** 3) + 1 / (640 * half ** 5)
    for t, (lower, upper) in zip(ts, found):
        x = t + (nodes + 1) * 12.5
        tail = (weights * 12.5 * np.exp(-gammas - 0.5 * math.log(df * math.pi) - (df + 1) / 2 * np.log1p(x * x / df))).sum()
        assert math.isclose(lower, tail, rel_tol=1e-10) and math.isclose(upper, 1 - tail, rel_tol=1e-12)


def test_simultaneous_writers_get_different_numbers(spark, tmp_path):
    path = str(tmp_path / "versions")
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda _: claimed_number(spark, path, "version", 5), range(24)))
    assert sorted(numbers) == list(range(5, 29))
    assert claimed_number(spark, path, "run", 5) == 5


def test_simultaneous_decisions_are_numbered_apart(spark, data_root, tmp_path):
    # made-up decisions on eight challengers
    tables, path = os.path.join(data_root, "sf0.001"), str(tmp_path / "decisions")
    decisions = [{"model_name": "m", "champion": None, "challenger": i, "promoted": False, "champion_mse": None, "challenger_mse": None,
                  "p_value": None} for i in range(8)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda decision: evaluation.record_decision(spark, tables, decision, path), decisions))
    rows = spark.read.parquet(path)
    assert rows.count() == rows.select("seq").distinct().count() == rows.select("decision_id").distinct().count() == 8
