"""Prediction error metrics: pairs of actual and predicted fares, MSE, R^2 and residuals.

Pairs join stored predictions to rides on ride_id. Both inputs carry exact
duplicate rows. Copies are removed by a distinct whose partial aggregate
runs before the shuffle, so even an id repeated in a large share of all
rows collapses to one row per task before any exchange; after it every
ride_id is unique on the ride side, so the join on ride_id has no hot key.
All metrics are grouped partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scored_pairs(predictions: DataFrame, rides: DataFrame,
                 ride_cols: Sequence[str] = ("price",),
                 prediction_cols: Sequence[str] = ("prediction_id", "model_name", "version", "prediction")) -> DataFrame:
    """One row per distinct prediction whose ride has a known price."""
    ride_cols = list(dict.fromkeys(["ride_id", *ride_cols, "price"]))
    preds = predictions.select("ride_id", *prediction_cols).distinct()
    known = rides.select(*ride_cols).distinct().where(F.col("price").isNotNull())
    return preds.join(known, "ride_id", "inner")


def squared_error(label: str = "price", prediction: str = "prediction") -> Column:
    return F.pow(F.col(label) - F.col(prediction), 2)


def mse_by(pairs: DataFrame, by: Sequence[str], label: str = "price", prediction: str = "prediction") -> DataFrame:
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(squared_error(label, prediction)).alias("mse"),
    )


def r2_expr(label: str = "price", prediction: str = "prediction") -> Column:
    """1 - SSE/SST about the group's own mean; a zero SST gives 1 for a perfect fit, else 0.

    SST is n * var_pop(label), the numerically stable form of sum (y - mean)^2.
    """
    sse = F.sum(squared_error(label, prediction))
    sst = F.var_pop(label) * F.count(F.lit(1))
    return (F.when(sst > 0, F.lit(1.0) - sse / sst)
            .when(sse == 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def r2_by(pairs: DataFrame, by: Sequence[str], label: str = "price", prediction: str = "prediction") -> DataFrame:
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), r2_expr(label, prediction).alias("r2"))


def residual_stats_by(pairs: DataFrame, by: Sequence[str], label: str = "price",
                      prediction: str = "prediction") -> DataFrame:
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label) - F.col(prediction)).alias("mean_residual"),
        F.avg(squared_error(label, prediction)).alias("mse"),
    )
