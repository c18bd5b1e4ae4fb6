"""Vectors as whole numbers, for operators that must add and compare them exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite entries."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), good), F.lit(False))


def scaled(vector: Column, scale: int, most: int) -> Column:
    """``floor(scale * x)`` of each entry, held between ``-most`` and ``most``."""
    whole = lambda x: F.floor(F.greatest(F.lit(float(-most)), F.least(F.lit(float(most)), x * scale))).cast("int")
    return F.transform(vector.cast("array<double>"), whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def exact_sum(values: np.ndarray, axis: int | None = None) -> np.ndarray | int:
    """The sum of 64-bit integers as Python integers, which don't overflow."""
    high, low = (values >> 32).sum(axis=axis), (values & 0xFFFFFFFF).sum(axis=axis)
    return (np.asarray(high, dtype=object) << 32) + np.asarray(low, dtype=object)


def sums(parts: DataFrame, *keys: str) -> dict[tuple, int]:
    """The total of ``value`` for each key.  Only for keys whose number doesn't grow with the data."""
    return {tuple(r)[:-1]: int(r["value"]) for r in parts.groupBy(*keys).agg(F.sum("value").alias("value")).collect()}
