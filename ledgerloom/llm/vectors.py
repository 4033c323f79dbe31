"""Vectors in array columns: which ones count, and a coarse partition of their space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
BLOCK = 4096


def usable(vector: Column) -> Column:
    """True for a vector that is there and holds no null, NaN or infinite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd, F.lit(False))


def matrix(rows: pd.Series, width: int | None = None) -> np.ndarray:
    """The vectors as rows of a double matrix; shorter ones are filled up with zeros."""
    width = width or max((len(row) for row in rows), default=0)
    if len(rows) and all(len(row) == width for row in rows):
        return np.stack(rows.to_list()).astype(np.float64)
    out = np.zeros((len(rows), width))
    for place, row in enumerate(rows):
        out[place, : len(row)] = row
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1; zero vectors stay."""
    scale = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = np.divide(vectors, scale, out=np.zeros_like(vectors), where=scale > 0)
    length = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return np.divide(scaled, length, out=scaled, where=length > 0)


def centres(vectors: DataFrame, column: str, count: int, width: int, per_centre: int = 32) -> np.ndarray:
    """Directions that split the vectors into ``count`` regions, fitted on a sample of at most
    ``per_centre`` vectors for each; the sample follows a hash of the vectors."""
    sample = vectors.select(column).orderBy(F.xxhash64(column)).limit(count * per_centre).toPandas()
    return fitted_centres(unit(matrix(sample[column], width)), count)


def nearest_centre(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The centre most like each point, compared block by block."""
    blocks = [np.argmax(points[first : first + BLOCK] @ found.T, axis=1) for first in range(0, len(points), BLOCK)]
    return np.concatenate([*blocks, np.empty(0, dtype=np.int64)])


def fitted_centres(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` directions, each the mean of the points nearest to it."""
    found = points[:count]
    for _ in range(ROUNDS if count > 1 else 0):
        nearest = nearest_centre(points, found)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        found = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, unit(sums), found)
    return found


def with_regions(vectors: DataFrame, column: str, found: np.ndarray, overlap: int) -> DataFrame:
    """Add ``regions``: the ``overlap`` nearest centres of each vector, in ascending order."""
    overlap, width = max(1, min(overlap, len(found))), found.shape[1] if len(found) else 0

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            scores = unit(matrix(rows, width)) @ found.T
            near = np.argpartition(-scores, overlap - 1, axis=1)[:, :overlap]
            yield pd.Series(list(np.sort(near, axis=1).astype(np.int32)))

    return vectors.withColumn("regions", nearest(column))
