"""Model studies, repaired increments and database preparation against plain pandas and NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabcast.config import CATEGORICAL, FEATURE_COLUMNS, MEANS, NUMERIC
from cabcast.operators.regression import model_input_frame
from cabcast.plans import increments, modeling, outlook, preparation


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture
def known(spark, tables):
    """Model rows with their calendar inputs, in pandas."""
    return model_input_frame(modeling.model_rows(spark, tables, extra=("time_stamp",))).toPandas()


def refit_error(train: pd.DataFrame, test: pd.DataFrame, numeric=NUMERIC, categorical=CATEGORICAL) -> float:
    """Test error of a ridge fit on the dense design; constant inputs and unseen levels count as 0."""
    numeric = [c for c in numeric if train[c].nunique() > 1]
    levels = [(c, v) for c in categorical for v in train[c].dropna().unique()]

    def design(rows):
        scaled = [(rows[c] - train[c].mean()) / train[c].std(ddof=0) for c in numeric]
        return np.column_stack([np.ones(len(rows)), *scaled, *[(rows[c] == v).astype(float) for c, v in levels]])

    x, penalty = design(train), modeling.FIT_ALPHA * len(train) * np.eye(1 + len(numeric) + len(levels))
    penalty[0, 0] = 0
    w = np.linalg.lstsq(x.T @ x + penalty, x.T @ train["price"], rcond=None)[0]
    return float(((test["price"] - design(test) @ w) ** 2).mean())


def test_backtest_equals_refits(spark, tables, known):
    known["date"] = pd.to_datetime(known["time_stamp"] // 86400, unit="D").dt.strftime("%Y-%m-%d")
    dates = sorted(known["date"].unique())
    found = {(r["date"], r["policy"]): r for r in outlook.backtest_retraining(spark, tables).collect()}
    assert len(found) == 3 * (len(dates) - 1)
    for i, date in enumerate(dates[1:], 1):
        for policy, days in (("latest", dates[i - 1:i]), ("all", dates[:i]), ("never", dates[:1])):
            train, test, row = known[known["date"].isin(days)], known[known["date"] == date], found[date, policy]
            assert (row["n_train"], row["n_test"]) == (len(train), len(test))
            assert row["mse"] == pytest.approx(refit_error(train, test), rel=1e-5)


def test_input_groups_equal_refits(spark, tables, known):
    train, test = (known[(known["time_stamp"] < modeling.FIT_CUT) == early] for early in (True, False))
    found = {r["left_out"]: r for r in outlook.input_group_value(spark, tables).collect()}
    assert set(found) == {"none", *outlook.INPUT_GROUPS}
    for name, row in found.items():
        group = outlook.INPUT_GROUPS.get(name, ())
        error = refit_error(train, test, [c for c in NUMERIC if c not in group], [c for c in CATEGORICAL if c not in group])
        assert row["mse"] == pytest.approx(error, rel=1e-6)
        assert row["mse_ratio"] == pytest.approx(row["mse"] / found["none"]["mse"])
    assert outlook.input_group_value(spark, tables, cut=0.0).count() == 0


@pytest.mark.parametrize("bins", [2, 256])
def test_drift_equals_full_distributions(spark, tables, bins):
    rows = preparation.features(spark, tables, extra=("time_stamp",)).toPandas()
    rows["week"] = (rows["time_stamp"] // 86400 + 3) // 7
    weeks = sorted(rows["week"].unique())
    found = {(r["week_start"], r["input"]): r for r in outlook.input_drift(spark, tables, bins).collect()}
    assert len(found) == 12 * (len(weeks) - 1)
    for before, week in zip(weeks, weeks[1:]):
        for c in FEATURE_COLUMNS[:-1]:
            all_new, old = rows.loc[rows["week"] == week, c], rows.loc[rows["week"] == before, c].dropna()
            new = all_new.dropna()
            row = found[pd.to_datetime(week * 7 - 3, unit="D").strftime("%Y-%m-%d"), c]
            assert row["n"] == len(new) and row["null_share"] == pytest.approx(1 - len(new) / len(all_new))
            moved = new.value_counts(normalize=True).sub(old.value_counts(normalize=True), fill_value=0).sort_index()
            expected = moved.abs().sum() / 2 if c in CATEGORICAL else moved.cumsum().abs().max()
            assert row["drift"] == pytest.approx(expected, abs=1e-9) if len(new) and len(old) else row["drift"] is None


def test_live_scores_use_only_known_readings(spark, tables):
    found = {r["ride_id"]: r for r in outlook.score_at_request(spark, tables).collect()}
    prepared = preparation.features(spark, tables, extra=("time_stamp",))
    scored = prepared.where(modeling.prep.scoring_rows_filter())
    model = modeling.fit_model_rows(modeling.model_rows(spark, tables))
    w = preparation.readings(spark, tables).withColumn("at", F.unix_micros("ingested_at") / 1e6).drop("ingested_at").toPandas().drop_duplicates()
    by_hour = {k: g for k, g in w.dropna(subset=["time_stamp", "location"]).assign(h=w["time_stamp"] // 3600).groupby(["location", "h"])}
    rides, partly = scored.toPandas(), []
    assert set(found) == set(rides["ride_id"]) and len(found) == len(rides)
    for r in rides.to_dict("records"):
        hour = by_hour[r["source"], r["time_stamp"] // 3600]
        here = hour[hour["at"] <= r["time_stamp"]]
        row = found[r["ride_id"]]
        assert (row["readings_hour"], row["readings_known"]) == (len(hour), len(here))
        if len(here) == len(hour):
            assert row["live_prediction"] == row["prediction"]
            continue
        means = [here[m].astype("float32").astype("float64").mean() for m in ("temp", "clouds", "pressure", "rain", "humidity")]
        if np.isnan(means).any():
            assert row["live_prediction"] is None
        else:
            partly.append((r["ride_id"], *map(float, means)))
    if partly:
        live = spark.createDataFrame(partly, ["ride_id", *MEANS]).join(scored.drop(*MEANS), "ride_id")
        for r in model.transform(live).select("ride_id", "prediction").collect():
            assert found[r["ride_id"]]["live_prediction"] == pytest.approx(r["prediction"], rel=1e-6)


def test_repair_adds_late_rows_once(spark, tables, tmp_path):
    store = str(tmp_path / "store")
    replayed = {r["ride_id"] for r in increments.replay_increments(spark, tables).select("ride_id").collect()}
    first = {r["ride_id"]: r for r in increments.repair_increments(spark, tables, store).collect()}
    assert replayed <= set(first)
    assert {i for i, r in first.items() if r["change"] == "added"} == set(first) - replayed
    whole = {r["ride_id"]: r for r in preparation.features(spark, tables).collect()}
    for i, r in first.items():
        assert all(r[c] == pytest.approx(whole[i][c]) for c in MEANS) and r["price"] == whole[i]["price"]
    again = increments.repair_increments(spark, tables, store)
    assert {r["ride_id"] for r in again.collect()} == set(first) and again.where("change <> 'same'").count() == 0
