"""Scalar column rewrites: narrowing casts, value mappings and lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_float32(c: str | Column) -> Column:
    """Nearest 32-bit float (round half to even); text that is not a number gives null."""
    return _col(c).try_cast("float")


def float32_rounded(c: str | Column) -> Column:
    """A double rounded through 32-bit float and widened back, as averaging sees it."""
    return to_float32(c).cast("double")


def value_replace(c: str | Column, mapping: Mapping) -> Column:
    """Apply all pairs of `mapping` at once; unmapped values stay as they are.

    Every value is looked up in the original column, so mappings never chain
    (1->2 and 2->3 send 1 to 2, not to 3).
    """
    src = _col(c)
    expr = None
    for old, new in mapping.items():
        cond = src == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return src if expr is None else expr.otherwise(src)


def lookup_remap(c: str | Column, mapping: Mapping) -> Column:
    """Look each value up in `mapping`; a value that is not a key becomes null."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
