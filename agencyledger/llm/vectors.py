"""Reading columns of vectors inside Arrow functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to here doubles tell whole numbers apart.
LARGEST = 2.0 ** 53


def usable_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``column``, and ``floor(scale * vector)`` of each.

    Null vectors and those that hold null or non-finite entries are left out.
    A vector shorter than the longest is filled up with zeros.  Whole numbers
    beyond ``LARGEST`` are taken as that.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    grid = np.zeros((len(column), lengths.max(initial=0)))
    grid[np.arange(grid.shape[1]) < lengths[:, None]] = entries
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(grid).all(axis=1)
    return np.flatnonzero(usable), np.clip(np.floor(scale * grid[usable]), -LARGEST, LARGEST).astype(np.int64)
