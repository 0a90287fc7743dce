"""Written tables in a fixed global order, and running totals and as-of values along that order.

Range-sorted files give every row a stable place, the file's number and the row's index
in it. Sums and last values then need one window per file plus one small row per file, so
no key, however frequent, meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.storage import fresh_path

FILE, ROW = "__file", "__row"
EARLIER = (Window.unboundedPreceding, -1)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that later passes start from the files."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(df: DataFrame) -> DataFrame:
    """Add each row's place to a table read from files Spark wrote: FILE, the number of its file, and ROW, its index there."""
    numbers = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)-.*-c(\d+)", 1).cast("long")
    parts = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)-.*-c(\d+)", 2).cast("long")
    return df.select("*", (numbers * 1000 + parts).alias(FILE), F.col("_metadata.row_index").alias(ROW))


def placed(df: DataFrame, purpose: str) -> DataFrame:
    """`stored(df)` with each row's place."""
    return with_places(stored(df, purpose))


def in_order(df: DataFrame, order: Sequence[str], purpose: str) -> DataFrame:
    """`placed(df)` sorted by the columns `order` within and across files."""
    return placed(df.repartitionByRange(*order).sortWithinPartitions(*order), purpose)


def with_total_before(rows: DataFrame, value: Column, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add `name`: the sum of `value` over all earlier rows of a placed table that share the non-null `keys`.

    With `value` 1 it numbers the rows of each key from 0 without a gap.
    """
    keys = list(keys)
    start = (rows.groupBy(FILE, *keys).agg(F.sum(value).alias("__sum"))
             .select(FILE, *keys, F.sum("__sum").over(
                 Window.partitionBy(*keys).orderBy(FILE).rowsBetween(*EARLIER)).alias("__start")))
    here = F.sum(value).over(Window.partitionBy(FILE, *keys).orderBy(ROW).rowsBetween(*EARLIER))
    return (rows.withColumn("__here", here).join(start, [FILE, *keys])
            .withColumn(name, F.coalesce("__here", F.lit(0)) + F.coalesce("__start", F.lit(0)))
            .drop("__here", "__start"))


def with_latest(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add `name`: the last non-null `value` at or before each row of a placed table."""
    rows = rows.withColumn("__value", value)
    tails = rows.groupBy(FILE).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col(ROW))).alias("__tail"))
    carried = tails.select(FILE, F.last("__tail", ignorenulls=True).over(
        Window.orderBy(FILE).rowsBetween(*EARLIER)).alias("__carried"))
    here = F.last("__value", ignorenulls=True).over(Window.partitionBy(FILE).orderBy(ROW))
    return (rows.withColumn("__here", here).join(carried, FILE)
            .withColumn(name, F.coalesce("__here", "__carried")).drop("__value", "__here", "__carried"))
