"""The regression for many category levels against dense least squares and its own optimality conditions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabcast.operators.many_levels import fit_many_levels


def dense_fit(rows: pd.DataFrame, numeric, categorical, prior: float):
    """Predictions of the same objective on the dense design."""
    columns = [np.ones(len(rows))]
    columns += [(rows[c] - rows[c].mean()) / (rows[c].std(ddof=0) or 1.0) for c in numeric]
    columns += [(rows[c] == v).astype(float) for c in categorical for v in rows[c].dropna().unique()]
    x = np.column_stack(columns)
    penalty = prior * np.eye(x.shape[1])
    penalty[0, 0] = 0
    return x @ np.linalg.solve(x.T @ x + penalty, x.T @ rows["price"])


def test_equals_dense_solution(spark):
    draw = np.random.default_rng(3)
    rows = pd.DataFrame({"distance": draw.gamma(2, 2, 600), "same": 7.0, "zone": draw.choice([*"abcdefgh", None], 600),
                         "name": draw.choice(["x", "y", "z"], 600)})
    rows["price"] = 5 + 2 * rows["distance"] + (rows["name"] == "x") * 3 + draw.normal(size=600)
    sent = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(),
                                 "distance DOUBLE, same DOUBLE, zone STRING, name STRING, price DOUBLE")
    for categorical in (["zone", "name"], ["zone"]):
        model = fit_many_levels(sent, ["distance", "same"], categorical, prior_rows=2.0, tolerance=1e-11)
        found = model.transform(sent).toPandas().sort_values("distance")["prediction"]
        expected = pd.Series(dense_fit(rows, ["distance", "same"], categorical, 2.0), rows["distance"]).sort_index()
        np.testing.assert_allclose(found, expected, rtol=1e-6)


def test_fifty_thousand_levels(spark):
    """At the optimum a level's summed residuals equal its effect times the prior."""
    rows = spark.range(200_000).select(
        (F.col("id") % 50_000).alias("driver"), (F.hash("id") % 20).alias("area"), (F.abs(F.hash("id", F.lit(1))) % 100 / 10).alias("distance"))
    rows = rows.withColumn("price", 4 + 2 * F.col("distance") + F.col("driver") % 7 + F.col("area") / 10)
    model = fit_many_levels(rows, ["distance"], ["driver", "area"], prior_rows=1.0)
    left = model.transform(rows).groupBy(F.col("driver").cast("string").alias("level")).agg(F.sum(F.col("price") - F.col("prediction")).alias("rest"))
    joined = model.effects.where("input = 'driver'").join(left, "level")
    assert joined.count() == 50_000
    assert joined.agg(F.max(F.abs(F.col("rest") - F.col("effect")))).first()[0] < 1e-3


def test_no_rows(spark):
    with pytest.raises(ValueError):
        fit_many_levels(spark.createDataFrame([], "distance DOUBLE, name STRING, price DOUBLE"), ["distance"], ["name"])
