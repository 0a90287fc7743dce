"""Reproducible per-key random numbers.

A uniform value in [0, 1) is derived from a 64-bit hash of a purpose string,
a seed and key columns. It depends only on those inputs, never on
partitioning or row order, and different purposes (split, fold, bootstrap)
give independent streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def key_hash(purpose: str, seed: int, *keys: str | Column) -> Column:
    """64-bit hash of (purpose, seed, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *cols)


def unit_interval(h: Column) -> Column:
    """Uniform [0, 1) double from a 64-bit hash."""
    # keep the low 53 bits so the quotient is an exact double below 1
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def uniform(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Uniform [0, 1) double determined by (purpose, seed, keys)."""
    return unit_interval(key_hash(purpose, seed, *keys))


def md5_uniform(purpose: str, seed: int, key: str | Column) -> Column:
    """Uniform [0, 1) double from the first 32 bits of md5('purpose:seed:key').

    Slower than `uniform` but reproducible in any SQL engine with md5, which
    lets assignments such as the train/test split be checked outside Spark.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
