"""Exact top-k search by inner product, block by block.

Each component of a vector is a term with an integer weight.  Vectors are ordered so that similar
ones stand side by side and cut into ranges, each with the largest and smallest weight per term.
The sum of what these could give a query bounds every score in the range.  A query takes ranges by
falling bound, scores their vectors from the range's forward index, and stops once the next bound is
below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import centres, usable, with_regions
from ledgerloom.session import cut_lineage

RANGE_ROWS = 128
CELLS = 16
MIN_ROWS, MAX_ROWS = 4096, 65536
QUERY_ROWS = 16384
MAX_REGIONS = 256
LOWEST = np.iinfo(np.int64).min


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _weights(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.int64)
    for place, row in enumerate(rows):
        out[place, : len(row)] = row
    return out


class RangeIndex:
    """Vectors in ranges of neighbours, each with its terms' extremes and a forward index."""

    def __init__(self, weights: np.ndarray, names: np.ndarray):
        self.names = names
        self.starts = np.arange(0, len(weights), RANGE_ROWS)
        self.highest = np.maximum.reduceat(weights, self.starts)
        self.lowest = np.minimum.reduceat(weights, self.starts)
        self.weights = weights

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``k`` best: (place of the query, name, score), ties to the smaller name."""
        largest = np.abs(queries).sum(axis=1).max() * float(np.abs(self.weights).max())
        kind = np.float64 if largest < 2.0**53 else np.int64  # doubles add up exactly below this
        queries, weights = queries.astype(kind), self.weights.astype(kind)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = up @ self.highest.T.astype(kind) + down @ self.lowest.T.astype(kind)
        order = np.argsort(-bounds, axis=1, kind="stable")
        least = np.full(len(queries), LOWEST)
        best = (np.empty(0, dtype=np.int64),) * 3
        for step in range(len(self.starts)):
            ranges = order[:, step]
            asked = np.flatnonzero(bounds[np.arange(len(queries)), ranges] >= least)
            if not len(asked):
                break
            asked = asked[np.argsort(ranges[asked], kind="stable")]
            groups = np.split(asked, np.flatnonzero(np.diff(ranges[asked])) + 1)
            found = [best]
            for group in groups:
                first = self.starts[ranges[group[0]]]
                scores = (queries[group] @ weights[first : first + RANGE_ROWS].T).astype(np.int64)
                names = self.names[first : first + RANGE_ROWS]
                row, column = np.nonzero((scores >= least[group][:, None]) & (names != own[group][:, None]))
                found.append((group[row], names[column], scores[row, column]))
            best = self._best(*(np.concatenate(part) for part in zip(*found)), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        return best

    @staticmethod
    def _best(places: np.ndarray, names: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        order = np.lexsort((names, ~scores, places))  # ~score falls as the score rises
        places, names, scores = places[order], names[order], scores[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        return places[rank < k], names[rank < k], scores[rank < k]


def top_matches(
    table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` marks, the ``k`` other rows
    with the highest inner product of integer weights, ties to the smaller id.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without an
    id; an empty vector scores 0 with all.  Rows equal in id and vector count once.  Fewer than ``k`` other
    rows give fewer results.  Scores are 64-bit integers.
    """
    vector = F.col(f"`{vector_column}`")
    sound = table.where(usable(vector) & F.col(f"`{id_column}`").isNotNull())
    rows = sound.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), integer_weights(vector).alias("weights"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = cut_lineage(rows.distinct())
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("weights")), F.lit(0))).first()
    chunks = max(min(CELLS, -(-total // MIN_ROWS)), -(-total // MAX_ROWS), 1)
    parts = max(1, -(-asking // QUERY_ROWS))
    regions = min(MAX_REGIONS, 1 + total // (4 * RANGE_ROWS))
    ordered = with_regions(rows, "weights", centres(rows, "weights", regions, width), 1)

    def deal(own: str, own_count: int, other: str, other_count: int) -> list[Column]:
        return [
            F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
        ]

    held = ordered.select("id", "weights", F.col("regions")[0].alias("region"), *deal("chunk", chunks, "part", parts))
    asked = rows.where("asks").select("id", "weights", *deal("part", parts, "chunk", chunks))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values(["region", "id"])
        index = RangeIndex(_weights(candidates["weights"], max(1, width)), candidates["id"].to_numpy())
        own = queries["id"].to_numpy()
        places, names, scores = index.top(_weights(queries["weights"], max(1, width)), own, k)
        return pd.DataFrame({"query_id": own[places], "vec_id": names, "score": scores})

    cell = ["chunk", "part"]
    found = held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
