"""Vectors as rows of whole numbers, 256 steps to one, rounded down."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256


def longest(rows: DataFrame, vector_col: str) -> int:
    """The number of components of the longest vector."""
    return rows.agg(F.max(F.size(vector_col))).first()[0] or 0


def whole_numbers(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are complete, and those as rows of ``width`` whole numbers.

    A null vector and one with a null or non-finite component are not complete.
    Vectors with fewer components end in zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    missing = np.append(0, np.cumsum(~np.isfinite(values)))
    starts, ends = offsets[:-1], offsets[1:]
    complete = column.is_valid().to_numpy(zero_copy_only=False) & (missing[ends] == missing[starts])
    places = starts[complete][:, None] + np.arange(width)
    inside = places < ends[complete][:, None]
    rows = np.zeros(places.shape, np.int64)
    rows[inside] = np.floor(values[places[inside]] * STEPS)
    return complete, rows
