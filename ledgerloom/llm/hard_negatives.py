"""Hard negatives for contrastive training, found exactly by filtering on angles.

For each anchor, the positives are the rows of its own label that score highest with it.  The hard
negatives of a positive are the best rows of other labels whose score lies within set shares of the
positive's.  A score is the inner product of integer weights.

Every row stores its angles to a few reference directions.  By the triangle inequality on the sphere,
the angle between two rows is at least the difference of their angles to any reference and at most
their sum.  That bounds the cosine, and with both lengths the score.  Rows are kept in blocks and,
inside these, in runs of similar rows; a run is scored only if its bounds overlap the wanted window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vector_search import integer_weights
from ledgerloom.llm.vectors import centres, matrix, unit, usable
from ledgerloom.session import cut_lineage

REFERENCES = 16
BLOCK_ROWS = 8192
# Blocks grow rather than become more numerous than this, as every task knows the bounds of all.
MAX_BLOCKS = 16384
RUN_ROWS = 256
VISITORS = 65536
AT_ONCE = 512
# Stored angles have single precision; bounds are widened by more than their error.
ANGLE_ERROR = 1e-5
LOWEST, HIGHEST = -(2**62), 2**62


def score_bounds(
    angles: np.ndarray, lengths: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, shortest: np.ndarray, longest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each row (first two arguments) can have with each group, given the
    group's range of angles to every reference and of lengths."""
    apart = np.zeros((len(angles), len(nearest)))
    within = np.full(apart.shape, np.pi)
    for k in range(angles.shape[1]):
        own, low, high = angles[:, k : k + 1], nearest[None, :, k], farthest[None, :, k]
        np.maximum(apart, np.maximum(low - own, own - high), out=apart)
        # The sum of both angles, or what it leaves of the full turn, is largest where they make a half turn.
        most = np.where(own + high < np.pi, own + high, np.where(own + low > np.pi, 2 * np.pi - own - low, np.pi))
        np.minimum(within, most, out=within)
    top = np.cos(np.maximum(apart - 2 * ANGLE_ERROR, 0))
    bottom = np.cos(np.minimum(within + 2 * ANGLE_ERROR, np.pi))
    highest = lengths[:, None] * np.where(top > 0, longest, shortest) * top
    lowest = lengths[:, None] * np.where(bottom > 0, shortest, longest) * bottom
    margin = 1 + 1e-9 * lengths[:, None] * longest
    return lowest - margin, highest + margin


def _ranges(angles: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of angles and lengths of the runs that begin at ``starts``."""
    return (
        np.minimum.reduceat(angles, starts),
        np.maximum.reduceat(angles, starts),
        np.minimum.reduceat(lengths, starts),
        np.maximum.reduceat(lengths, starts),
    )


def _search(k: int, same_label: bool, width: int):
    """Find each visitor's ``k`` best rows of one block within its window of scores."""

    def visit(block: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "positive_id", "id", "score")})]
        if block.empty or visitors.empty:
            return found[0]
        block = block.assign(nearest=[int(np.argmin(a)) for a in block["angles"]], angle=[min(a) for a in block["angles"]])
        block = block.sort_values(["nearest", "angle", "id"])
        weights, names, labels = matrix(block["weights"], width), block["id"].to_numpy(), block["label"].to_numpy()
        starts = np.arange(0, len(block), RUN_ROWS)
        runs = _ranges(matrix(block["angles"]), block["length"].to_numpy(), starts)
        for first in range(0, len(visitors), AT_ONCE):
            some = visitors.iloc[first : first + AT_ONCE]
            low, high = some["low"].to_numpy().astype(float), some["high"].to_numpy().astype(float)
            lowest, highest = score_bounds(matrix(some["angles"]), some["length"].to_numpy(), *runs)
            asked, own, label = matrix(some["weights"], width), some["anchor_id"].to_numpy(), some["label"].to_numpy()
            for run in np.argsort(-highest.sum(axis=0)):
                alive = np.flatnonzero((highest[:, run] >= low) & (lowest[:, run] <= high))
                if not len(alive):
                    continue
                rows = slice(starts[run], starts[run] + RUN_ROWS)
                scores = asked[alive] @ weights[rows].T
                fits = (labels[rows][None, :] == label[alive][:, None]) == same_label
                fits &= (scores >= low[alive][:, None]) & (scores <= high[alive][:, None]) & (names[rows][None, :] != own[alive][:, None])
                scores[~fits] = -np.inf
                if scores.shape[1] > k:
                    least = np.partition(scores, -k, axis=1)[:, -k]
                    low[alive] = np.maximum(low[alive], least)
                    fits &= scores >= least[:, None]
                row, column = np.nonzero(fits)
                at = alive[row]
                found.append(
                    pd.DataFrame(
                        {
                            "anchor_id": own[at],
                            "positive_id": some["positive_id"].to_numpy()[at],
                            "id": names[rows][column],
                            "score": scores[row, column].astype(np.int64),
                        }
                    )
                )
        out = pd.concat(found).sort_values(["anchor_id", "positive_id", "score", "id"], ascending=[True, True, False, True])
        return out.groupby(["anchor_id", "positive_id"]).head(k)

    return visit


class AngleIndex:
    """Rows in blocks of similar direction, with the range of angles and lengths of each block."""

    def __init__(self, rows: DataFrame):
        """``rows``: ``id``, ``label``, ``weights`` and ``asks``."""
        total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("weights")), F.lit(1))).first()
        self.width = max(1, width)
        found = centres(rows, "weights", max(1, min(REFERENCES, total // 64)), self.width)
        references = found if len(found) else np.zeros((1, self.width))

        @F.pandas_udf("struct<angles:array<float>,length:double>")
        def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for weights in batches:
                vectors = matrix(weights, references.shape[1])
                angles = np.arccos(np.clip(unit(vectors) @ references.T, -1, 1))
                yield pd.DataFrame({"angles": list(angles.astype(np.float32)), "length": np.linalg.norm(vectors, axis=1)})

        placed = rows.withColumn("at", measured("weights")).select("*", "at.angles", "at.length").drop("at")
        placed = cut_lineage(placed.withColumn("region", F.array_position("angles", F.array_min("angles")).cast("int")))
        held = max(BLOCK_ROWS, -(-total // MAX_BLOCKS))
        parts = placed.groupBy("region").agg(F.ceil(F.count("*") / held).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
        self.rows = placed.join(F.broadcast(parts), "region").withColumn("block", F.col("region") * (MAX_BLOCKS + 1) + part)
        ranges = [f(F.col("angles")[k]).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(len(references))]
        summary = self.rows.groupBy("block").agg(*ranges, F.min("length").alias("short"), F.max("length").alias("long")).toPandas()
        self.names = summary["block"].to_numpy()
        nearest, farthest = (summary[[f"{f}{k}" for k in range(len(references))]].to_numpy(float) for f in ("min", "max"))
        self.ranges = nearest, farthest, summary["short"].to_numpy(float), summary["long"].to_numpy(float)

    def _visit(self, visitors: DataFrame, k: int, same_label: bool, number: int) -> DataFrame:
        copies = max(1, -(-number // VISITORS))
        blocks = self.rows.select("block", "id", "label", "weights", "angles", "length").withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )
        dealt = visitors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(copies)).cast("int"))
        dealt = dealt.toDF(*dealt.columns)  # columns of its own, as both sides stem from one table
        cell = ["block", "part"]
        found = blocks.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInPandas(
            _search(k, same_label, self.width), "anchor_id long, positive_id long, id long, score long"
        )
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
        return cut_lineage(found.withColumn("rank", rank).where(F.col("rank") <= k))

    def best(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``(anchor_id, positive_id, id, score, rank)``: the ``k`` best rows for each of ``windows``
        (``anchor_id``, ``positive_id``, ``low``, ``high``), of the anchor's label or of others."""
        anchors = self.rows.where("asks").select(F.col("id").alias("anchor_id"), "label", "weights", "angles", "length", "block")
        visitors = cut_lineage(windows.join(anchors, "anchor_id"))
        number = visitors.count()
        # Each anchor's own block gives a first lower limit, which keeps it out of most others.
        near = self._visit(visitors, k, same_label, number)
        least = near.where(F.col("rank") == k).select("anchor_id", "positive_id", F.col("score").alias("least"))
        names, ranges = self.names, self.ranges

        @F.pandas_udf("array<int>")
        def overlapping(angles: pd.Series, length: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            found = []
            for first in range(0, len(angles), AT_ONCE):
                part = slice(first, first + AT_ONCE)
                lowest, highest = score_bounds(matrix(angles.iloc[part]), length.to_numpy()[part], *ranges)
                overlap = (highest >= low.to_numpy()[part, None]) & (lowest <= high.to_numpy()[part, None])
                found += [names[row] for row in overlap]
            return pd.Series(found)

        limited = visitors.join(least, ["anchor_id", "positive_id"], "left").withColumn("low", F.greatest("low", "least"))
        routed = limited.withColumn("block", F.explode(overlapping("angles", "length", "low", "high"))).drop("least")
        return self._visit(routed, k, same_label, number)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    For each row that ``is_anchor`` marks and each of its ``positives`` best rows of the same label: the
    ``negatives`` best rows of other labels whose score is within ``shares`` per cent of the positive's.
    Ties go to the smaller id; fewer rows give fewer results, and a positive with a negative score has none.

    Rows take no part if their id, label or vector is null or the vector holds a null or non-finite
    component.  Rows equal in id, label and vector count once; ids are expected to name one row.  Scores
    are exact as long as they stay below 2^53.
    """
    vector, label = F.col(f"`{vector_column}`"), F.col(f"`{label_column}`")
    sound = usable(vector) & F.col(f"`{id_column}`").isNotNull() & label.isNotNull()
    rows = table.where(sound).select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        label.alias("label"),
        integer_weights(vector).alias("weights"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    index = AngleIndex(cut_lineage(rows.distinct()))
    everything = index.rows.where("asks").select(
        F.col("id").alias("anchor_id"), F.lit(0).cast("long").alias("positive_id"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")
    )
    best = index.best(everything, positives, same_label=True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = best.where("positive_score >= 0").select(
        "anchor_id",
        "positive_id",
        F.expr(f"(positive_score * {shares[0]} + 99) div 100").alias("low"),
        F.expr(f"(positive_score * {shares[1]}) div 100").alias("high"),
    )
    found = index.best(wanted, negatives, same_label=False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
