"""Hourly weather kept as sums, which late readings add to without reading the earlier ones again.

The store is a folder of partial sums, one part per load: for each zone-hour that the load
brought readings for, the sum and the number of every measure. Adding a load writes its own part
only, so repeating it replaces the same rows, and the means of an hour follow from the sums of its parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.config import MEASURES
from cabcast.functions.columns import float32_rounded
from cabcast.operators.prepare import with_hour_key

HOUR = ("location", "date", "hour")


def add_loads(readings: DataFrame, store: str, load: str = "load", measures: Sequence[str] = MEASURES) -> None:
    """Add readings to the store, each under the load that its column `load` names.

    A load must come whole: its part replaces an earlier one of the same name. Readings repeated
    within a load count once; those without a time are left out.
    """
    once = with_hour_key(readings.where("time_stamp is not null").select(load, "reading_id", "time_stamp", "location", *measures).distinct())
    sums = once.groupBy(F.col(load).alias("load"), *HOUR).agg(
        F.countDistinct("reading_id").alias("n_readings"),
        *(F.sum(float32_rounded(m)).alias(f"sum_{m}") for m in measures), *(F.count(float32_rounded(m)).alias(f"n_{m}") for m in measures))
    sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(store)


def hourly_weather(spark: SparkSession, store: str, after: str | None = None, measures: Sequence[str] = MEASURES) -> DataFrame:
    """location, date, hour, the means, n_readings, n_loads and last_load of every stored zone-hour.

    With `after`, only zone-hours that a later load than that one changed; other parts are read for these hours alone.
    """
    columns = ", ".join(f"sum_{m} double, n_{m} long" for m in measures)
    parts = spark.read.schema(f"location string, date string, hour int, n_readings long, {columns}, load string").parquet(store)
    if after is not None:
        new = parts.where(F.col("load") > after).select(*(F.col(c).alias(f"_{c}") for c in HOUR)).distinct()
        parts = parts.join(new, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in HOUR], "left_semi")
    means = [F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"avg_{m}") for m in measures]
    return parts.groupBy(*HOUR).agg(*means, F.sum("n_readings").alias("n_readings"), F.count("*").alias("n_loads"), F.max("load").alias("last_load"))
