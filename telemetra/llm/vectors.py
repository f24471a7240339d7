"""Helpers for columns of float vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
            F.abs(x) < F.lit(float("inf")).cast("double"), F.lit(False))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a float64 matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
