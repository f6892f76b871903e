"""Vectors of Arrow list columns as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with whole vectors and those vectors in double precision, one matrix for each length that occurs.

    Null and empty vectors, and those that hold a null, NaN or infinite entry, are left out.
    """
    starts = column.offsets.to_numpy()
    values, sizes = column.values.to_numpy(zero_copy_only=False), np.diff(starts)
    present = column.is_valid().to_numpy(zero_copy_only=False) & (sizes > 0)
    for size in np.unique(sizes[present]):
        rows = np.flatnonzero(present & (sizes == size))
        x = values[starts[rows][:, None] + np.arange(size)].astype(float)
        finite = np.isfinite(x).all(1)
        if finite.any():
            yield rows[finite], x[finite]
