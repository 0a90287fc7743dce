"""Counts over the whole corpus for work done block by block.

A task turns its texts into blocks of bounded size. Each lists its different items once, with
arrays of their keys and counts, so a frequent key costs one row a block, however often it
occurs. The keys' totals come back to the blocks that hold them.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext


def block_number(count: int) -> int:
    """A number for the task's block `count` that no other task of the stage gives."""
    return (TaskContext.get().partitionId() << 32) + count


def items(blocks: DataFrame, *arrays: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of each block: block, the columns `keep`, item (its index) and its value in each of `arrays`."""
    return (blocks.select("block", *keep, F.posexplode(F.arrays_zip(*arrays)).alias("item", "__value"))
            .select("block", *keep, "item", *(F.col(f"__value.{name}").alias(name) for name in arrays)))


def with_items(blocks: DataFrame, found: DataFrame, apply: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call `apply` for each block with its row and its rows of `found` (block, item and what was found for it)."""
    found = found.withColumnRenamed("block", "in_block")
    return blocks.groupBy("block").cogroup(found.groupBy("in_block")).applyInPandas(apply, schema)
