"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are turned at random, projected to a few axes and shifted, and a Hilbert curve through the
resulting grid puts them in a line where neighbours in space often stand close.  Several such lines
make up for what one of them tears apart.  Each line is cut into blocks of about equal size; a query
looks through its own block and those within reach on every line, and the candidates of all lines are
merged and ranked by their true distance.

The reach isn't guessed: a sample of queries is compared with all vectors, and the smallest reach that
finds enough of their true neighbours is taken.  Axes are measured in ranks of a sample, so a crowded
part of the space gets as many cells as it has vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import matrix, usable
from ledgerloom.session import cut_lineage

CURVES = 12
AXES = 8
BITS = 7
BLOCK_ROWS = 2048
# A cell that holds more rows than this is searched in parts.
PART_ROWS = 65536
SAMPLED = 32768
MAX_BLOCKS = SAMPLED // 8
AUDITED = 96
RECALL = 0.96
# Candidates kept per cell for each wanted neighbour, as their stored codes are rounded.
SPARE = 3
SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of ``cells``) on the Hilbert curve through the grid, by the
    exclusive-or scheme of Skilling, "Programming the Hilbert curve" (2004)."""
    axes = [axis.astype(np.int64) for axis in cells.T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for place, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & lower)
            axes[0] = axes[0] ^ np.where(high, lower, swapped)
            if place:
                axes[place] = axis ^ swapped
    for place in range(1, len(axes)):
        axes[place] = axes[place] ^ axes[place - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> bit & 1
    return keys


class Curves:
    """Several shifted curves, fitted to a sample, and the cuts that part each into blocks."""

    def __init__(self, sample: np.ndarray, count: int, blocks: int):
        random = np.random.default_rng(SEED)
        width = sample.shape[1]
        axes = min(AXES, width)
        self.turns = [np.linalg.qr(random.normal(size=(width, axes)))[0] for _ in range(count)]
        self.shifts = random.random((count, axes))
        self.marks = np.linspace(0, 1, 1024)
        self.scales = [np.quantile(sample @ turn, self.marks, axis=0) for turn in self.turns]
        shares = np.arange(1, blocks) / blocks
        self.cuts = [np.quantile(self._keys(sample, k), shares, method="lower") for k in range(count)]

    def _keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        along = vectors @ self.turns[curve]
        ranks = np.stack([np.interp(a, s, self.marks) for a, s in zip(along.T, self.scales[curve].T)], axis=1)
        cells = (ranks + self.shifts[curve]) * (1 << (BITS - 1))
        return hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS)

    def blocks(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Each vector's block on every curve.  Where one key fills several blocks, ids part it."""
        out = np.empty((len(vectors), len(self.turns)), dtype=np.int32)
        for curve, cuts in enumerate(self.cuts):
            keys = self._keys(vectors, curve)
            first, last = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
            out[:, curve] = first + ids % (last - first + 1)
        return out


def _true_neighbours(rows: DataFrame, asked: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a few queries, compared with all rows where these lie."""
    queries, names = matrix(asked["vector"], width), asked["id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, ids = matrix(batch["vector"], width), batch["id"].to_numpy()
            far = np.einsum("ij,ij->i", vectors, vectors)[None, :] - 2 * queries @ vectors.T
            far[names[:, None] == ids[None, :]] = np.inf
            near = np.argsort(far, axis=1)[:, :k]
            place = np.repeat(np.arange(len(names)), near.shape[1])
            near = near.ravel()
            kept = np.isfinite(far[place, near])
            place, near = place[kept], near[kept]
            yield pd.DataFrame({"query": place, "far": far[place, near], "id": ids[near], "vector": batch["vector"].iloc[near].to_numpy()})

    found = rows.select("id", "vector").mapInPandas(nearest, "query int, far double, id long, vector array<double>")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("far", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).toPandas()


def _reach(curves: Curves, asked: pd.DataFrame, truth: pd.DataFrame, width: int, recall: float) -> int:
    """The smallest number of blocks to either side that finds ``recall`` of the true neighbours."""
    if truth.empty:
        return 0
    own = curves.blocks(matrix(asked["vector"], width), asked["id"].to_numpy())[truth["query"]]
    theirs = curves.blocks(matrix(truth["vector"], width), truth["id"].to_numpy())
    return int(np.quantile(np.abs(own - theirs).min(axis=1), recall, method="higher"))


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as two bytes per component, and the size of each one's step."""
    steps = np.abs(vectors).max(axis=1, initial=0) / 32767
    return np.rint(vectors / steps[:, None]).astype(np.int16), steps


def nearest_vectors(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` marks, the ``k`` nearest other
    rows found, nearest first, ties to the smaller id; ``score`` is their Euclidean distance.

    Vectors that are null, empty or zero, or hold null or non-finite components, take no part, nor do
    rows without an id.  Rows equal in id and vector count once.  Of many equal vectors only the
    ``k + 1`` smallest ids can be results, so the others are asked for but not searched.  Fewer than
    ``k`` other rows give fewer results.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    sound = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(f"`{id_column}`").isNotNull()
    rows = table.where(sound).select(
        F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = rows.distinct()
    queries = cut_lineage(rows.where("asks").select("id", "vector"))
    rows = cut_lineage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector"))
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0])
    blocks = max(1, min(MAX_BLOCKS, total // BLOCK_ROWS))
    parts = max(1, -(-total // (blocks * PART_ROWS)))
    count = CURVES if blocks > 1 else 1

    def some(of: DataFrame, among: int, wanted: int) -> pd.DataFrame:
        return of.where(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(max(1, among // wanted))) == 0).toPandas()

    sample = some(rows, total, SAMPLED)
    curves = Curves(matrix(sample["vector"], width) if len(sample) else np.zeros((1, width)), count, blocks)
    reach = 0
    if blocks > 1:
        asked = some(queries, queries.count(), AUDITED)
        reach = _reach(curves, asked, _true_neighbours(rows, asked, k, width), width, recall)

    @F.pandas_udf("struct<blocks:array<int>,code:binary,step:double>")
    def placed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, vectors in batches:
            vectors = matrix(vectors, width)
            codes, steps = _coded(vectors)
            found = curves.blocks(vectors, ids.to_numpy())
            yield pd.DataFrame({"blocks": list(found), "code": [code.tobytes() for code in codes], "step": steps})

    held = rows.select("id", placed("id", "vector").alias("at")).select(
        "id", "at.code", "at.step", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.posexplode("at.blocks").alias("curve", "block")
    )
    visits = F.sequence(F.greatest(F.col("own") - reach, F.lit(0)), F.least(F.col("own") + reach, F.lit(blocks - 1)))
    asking = (
        queries.select("id", placed("id", "vector").alias("at"))
        .select("id", "at.code", "at.step", F.posexplode("at.blocks").alias("curve", "own"))
        .select("id", "code", "step", "curve", F.explode(visits).alias("block"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )

    def decoded(coded: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(coded["code"]), dtype=np.int16).reshape(len(coded), width) * coded["step"].to_numpy()[:, None]

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "far": []}).astype({"query_id": "int64", "vec_id": "int64"})
        candidates = candidates.sort_values("id")
        names, vectors = candidates["id"].to_numpy(), decoded(candidates)
        lengths, kept = np.einsum("ij,ij->i", vectors, vectors), []
        for first in range(0, len(asked), 256):
            some_asked = asked.iloc[first : first + 256]
            own, points = some_asked["id"].to_numpy(), decoded(some_asked)
            far = lengths[None, :] - 2 * points @ vectors.T + np.einsum("ij,ij->i", points, points)[:, None]
            far[own[:, None] == names[None, :]] = np.inf
            near = np.argsort(far, axis=1, kind="stable")[:, : SPARE * k]
            kept.append(
                pd.DataFrame({"query_id": np.repeat(own, near.shape[1]), "vec_id": names[near].ravel(), "far": np.take_along_axis(far, near, 1).ravel()})
            )
        found = pd.concat(kept)
        return found[np.isfinite(found["far"])]

    cell = ["curve", "block", "part"]
    found = held.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, far double")
    first = F.row_number().over(Window.partitionBy("query_id").orderBy("far", "vec_id"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("far").alias("far")).withColumn("first", first)
    pairs = cut_lineage(best.where(F.col("first") <= SPARE * k).select("query_id", "vec_id"))
    squares = F.zip_with("asked", "vector", lambda a, b: (F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))) ** 2)
    measured = (
        pairs.join(rows.withColumnRenamed("id", "vec_id"), "vec_id")
        .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
        .select("query_id", "vec_id", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return measured.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
