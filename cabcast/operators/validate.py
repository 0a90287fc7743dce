"""Input checks that route raw rows to a clean table or a quarantine table with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failed check, or null when all pass. Each check is (name, passes)."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def ride_checks() -> list[tuple[str, Column]]:
    """What preparation needs of a ride, in reporting order; a null price is fine."""
    return [
        ("time_stamp", F.col("time_stamp").isNotNull()),
        ("source", F.col("source").isNotNull()),
        ("destination", F.col("destination").isNotNull()),
        ("distance", F.col("distance") > 0),
    ]


def reading_checks() -> list[tuple[str, Column]]:
    """What averaging needs of a reading: a time and a place; null measures are skipped later."""
    return [
        ("time_stamp", F.col("time_stamp").isNotNull()),
        ("location", F.col("location").isNotNull()),
    ]


def with_reason(df: DataFrame, checks) -> DataFrame:
    """Distinct rows with `reason` (first failed check or null) and `valid`."""
    reason = first_failure(checks)
    return df.distinct().withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def write_checked(checked: DataFrame, path: str) -> tuple[str, str]:
    """Write clean and quarantined rows in one pass; return (clean path, quarantine path).

    The checked rows are written once, partitioned by `valid`: the `valid=true`
    folder is the clean table and `valid=false` the quarantine table (with its
    reason), so each row is written exactly once and the input is read once.
    A rerun overwrites both.
    """
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return f"{path}/valid=true", f"{path}/valid=false"
