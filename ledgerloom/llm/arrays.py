"""Arrow arrays of one value list per row, built from flat numpy values without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts_of(batch: pa.Array) -> Iterator[str]:
    """The texts of a batch one by one, so that a worker never holds all of them twice; a null text
    reads as an empty one."""
    return (text.as_py() or "" for text in batch)


def list_array(rows: list[np.ndarray], value_type: pa.DataType) -> pa.Array:
    """One list per numpy array in ``rows``."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(row) for row in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=value_type))
