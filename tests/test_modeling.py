"""Feature stages and fits: SQL statements where they exist, NumPy for the full model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.config import NUMERIC
from cabcast.operators import features as feat
from cabcast.operators import regression as reg
from cabcast.plans import modeling as M
from tests.oracle import assert_same

CASES = [
    (M.cyclic_transformer, M.CYCLIC_TRANSFORMER_SQL),
    (M.category_levels, M.CATEGORY_LEVELS_SQL),
    (M.dummy_columns, M.DUMMY_COLUMNS_SQL),
    (M.one_hot_encode, M.ONE_HOT_ENCODE_SQL),
    (M.standard_scale, M.STANDARD_SCALE_SQL),
    (M.linear_regression, M.LINEAR_REGRESSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def _dense_design(spark, tables):
    rows = M.model_rows(spark, tables)
    inputs = reg.model_input_frame(rows)
    stats = feat.scaling_stats(inputs, NUMERIC)
    levels = feat.learn_levels(rows)
    design = feat.assemble_features(inputs, stats, levels, keep=("ride_id", "price")).toPandas()
    x = np.array(design["features"].tolist())
    y = design["price"].to_numpy()
    return x, y, levels


@pytest.mark.parametrize("penalty,rho", [("l2", 0.0), ("l1", 1.0), ("elasticnet", 0.5)])
def test_full_model_matches_numpy(spark, data_root, penalty, rho):
    tables = os.path.join(data_root, "sf0.001")
    x, y, levels = _dense_design(spark, tables)
    alpha = 0.05
    model = M.fit_model_rows(M.model_rows(spark, tables), alpha, penalty, rho, levels=levels)
    # independent solution: proximal gradient on the dense design, run to convergence
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    g = xc.T @ xc / n
    q = xc.T @ yc / n
    step = 1.0 / (np.linalg.eigvalsh(g).max() + alpha * (1 - rho))
    w = np.zeros(p)
    for _ in range(200000):
        grad = g @ w - q + alpha * (1 - rho) * w
        z = w - step * grad
        new = np.sign(z) * np.maximum(np.abs(z) - step * alpha * rho, 0.0)
        if np.max(np.abs(new - w)) < 1e-13:
            w = new
            break
        w = new
    b = ym - xm @ w

    def objective(wv, bv):
        r = y - x @ wv - bv
        return (r @ r) / (2 * n) + alpha * (rho * np.abs(wv).sum() + (1 - rho) * (wv @ wv) / 2)

    got_w = np.array(model.coefficients)
    assert objective(got_w, model.intercept) <= objective(w, b) + 1e-9
    pred_ref = x @ w + b
    pred_got = x @ got_w + model.intercept
    assert np.max(np.abs(pred_ref - pred_got)) < 1e-4


def test_fit_saved_and_reloaded_predicts_the_same(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "model")
    first = M.batch_predict(spark, tables, model_path=path).toPandas().sort_values("ride_id")
    loaded = reg.FareModel.load(spark, path)
    rows = M.features(spark, tables)
    again = loaded.transform(rows.where(M.prep.scoring_rows_filter())).select("ride_id", "prediction")
    again = again.toPandas().sort_values("ride_id")
    assert len(first) > 0
    assert np.allclose(first["prediction"].to_numpy(), again["prediction"].to_numpy())


def test_cross_validation_folds_are_contiguous(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = M.cross_validate(spark, tables).toPandas().sort_values("fold")
    n = M.model_rows(spark, tables).count()
    sizes = out["n_test"].tolist()
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_search_scores_equal_cross_validation(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    trials = M.hyperparameter_search(spark, tables, n_trials=4, seed=7).collect()
    again = M.hyperparameter_search(spark, tables, n_trials=4, seed=7).collect()
    assert [tuple(r) for r in trials] == [tuple(r) for r in again]
    for t in trials[:2]:
        folds = M.cross_validate(spark, tables, t["alpha"], t["penalty"], t["l1_ratio"]).collect()
        score = float(np.mean([-r["mse"] for r in folds]))
        assert abs(score - t["score"]) <= 1e-4 * abs(score)


def test_levels_are_sorted_and_complete(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", None), ("c", "x"), ("a", "y"), ("é", "x")], "u STRING, v STRING")
    assert feat.learn_levels(rows, ["u", "v"]) == {"u": ["a", "b", "c", "é"], "v": ["x", "y"]}
    many = spark.range(12_000).select(F.format_string("%05d", "id").alias("u"))
    assert feat.learn_levels(many, ["u"]) == {"u": [f"{i:05d}" for i in range(12_000)]}


def test_moment_triangles_rebuild_the_full_sums(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 2))
    y = x @ [1.5, -2.0] + rng.normal(size=40)
    cats = rng.choice(["p", "q", "r"], size=40)
    rows = spark.createDataFrame([(float(a), float(b), str(c), float(t)) for (a, b), c, t in zip(x, cats, y)],
                                 "n1 DOUBLE, n2 DOUBLE, k STRING, price DOUBLE").repartition(4)
    mats = reg.moment_matrices(rows, ["n1", "n2"], {"k": ["p", "q", "r"]})
    design = np.column_stack([np.ones(40), x, (cats[:, None] == np.array(["p", "q", "r"])).astype(float), y])
    np.testing.assert_allclose(mats[0], design.T @ design, rtol=1e-12, atol=1e-9)


@pytest.mark.parametrize("rows", [5, 30, 2000])
@pytest.mark.parametrize("rho", [1.0, 0.4])
def test_solver_meets_the_optimality_conditions(rows, rho):
    rng = np.random.default_rng(rows)
    x = np.column_stack([rng.normal(size=(rows, 8)), *(np.eye(k)[rng.integers(0, k, rows)] for k in (12, 2, 11))])
    x, y = x - x.mean(0), rng.normal(size=rows) * 5
    G, q = x.T @ x / rows, x.T @ (y - y.mean()) / rows
    for alpha in (1e-4, 0.01, 0.3, 100.0):
        w = reg.solve_penalised(G, q, alpha, rho)
        slope, l1 = q - G @ w - alpha * (1 - rho) * w, alpha * rho
        assert np.abs(slope[w == 0]).max(initial=0.0) <= l1 + 1e-8
        assert np.abs(slope[w != 0] - l1 * np.sign(w[w != 0])).max(initial=0.0) <= 1e-8


def test_indicators_compare_each_row_with_constant_levels(spark):
    rows = spark.createDataFrame([(1, "Quay", None), (1, "Quay", None), (2, "Mill", "Vela"), (None, "", "quay")], "ride_id LONG, source STRING, name STRING")
    found = feat.dummy_columns(rows, {"source": ["", "Mill", "Quay"], "name": ["Vela"]})
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
    quay = [(1, "source", "", 0), (1, "source", "Mill", 0), (1, "source", "Quay", 1), (1, "name", "Vela", 0)]
    assert [tuple(r) for r in found.collect()] == [
        *quay, *quay, (2, "source", "", 0), (2, "source", "Mill", 1), (2, "source", "Quay", 0), (2, "name", "Vela", 1),
        (None, "source", "", 1), (None, "source", "Mill", 0), (None, "source", "Quay", 0), (None, "name", "Vela", 0)]
    none = feat.dummy_columns(rows, {"source": [], "name": []})
    assert none.collect() == [] and none.dtypes == found.dtypes
