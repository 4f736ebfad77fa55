"""Vectors in Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_rows(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers each as the rows of an array."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in getattr(column, "chunks", [column])]
    return np.concatenate(parts).reshape(len(column), size)
