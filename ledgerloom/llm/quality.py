"""Text quality by logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Words and runs of signs are hashed with their neighbours into a fixed number of slots.  A text is
the unit vector of its slot counts, and its score the logistic of one sparse dot product.  A word
that repeats one of the two before it counts as a repeat, whichever word it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import texts_of

SLOT_BITS = 18
MAX_TRAINING_TEXTS = 16_000
PACKED_TEXTS = 500
EPOCHS = 3
LEARNING_RATE = 0.5
SMOOTHING = 1.0
L1 = 0.02
L2 = 0.1
BLOCK_BYTES = 1 << 20

SPACE, WORD, SIGN = 0, 1, 2
BYTE_KIND = np.full(256, SIGN, dtype=np.uint8)
BYTE_KIND[list(b" \t\n\r\x0b\x0c")] = SPACE
BYTE_KIND[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = WORD
BYTE_KIND[128:] = WORD
BASE = 0x9E3779B97F4A7C15
REPEAT = np.uint64(0x2545F4914F6CDD1D)


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class NgramHasher:
    """Hashes a text's words and sign runs, and pairs of neighbours, into slots."""

    def __init__(self, slot_bits: int = SLOT_BITS):
        self.shift = np.uint64(64 - slot_bits)
        self.powers = _powers(BASE, BLOCK_BYTES + 1)
        self.inverses = _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES + 1)

    def _word_hashes(self, data: bytes) -> np.ndarray:
        """One hash per word or sign run; the same word has the same hash anywhere."""
        codes = np.frombuffer(data, dtype=np.uint8)
        kinds = BYTE_KIND[codes]
        edges = np.flatnonzero(np.diff(kinds, prepend=SPACE, append=SPACE))
        starts = edges[:-1][kinds[edges[:-1]] != SPACE]
        ends = edges[1:][kinds[edges[:-1]] != SPACE]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.powers[: len(codes)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def slots(self, text: str) -> np.ndarray:
        """A slot for each word and each pair of neighbours in the whole text."""
        data = text.encode()
        words = [self._word_hashes(data[a : a + BLOCK_BYTES]) for a in range(0, len(data), BLOCK_BYTES)]
        if not words:
            return np.empty(0, dtype=np.int64)
        words = np.concatenate(words)
        words = (words ^ (words >> np.uint64(29))) * np.uint64(BASE)
        pairs = np.where(words[1:] == words[:-1], REPEAT, words[:-1] * np.uint64(3) + words[1:])
        again = np.full(np.count_nonzero(words[2:] == words[:-2]), REPEAT + np.uint64(1))
        grams = np.concatenate([words, pairs, again])
        return (((grams ^ (grams >> np.uint64(32))) * np.uint64(BASE)) >> self.shift).astype(np.int64)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's slots and their weights, a unit vector."""
        slots, counts = np.unique(self.slots(text), return_counts=True)
        return slots, counts / max(1.0, float(np.sqrt(np.dot(counts, counts))))


@lru_cache(maxsize=1)
def _hasher() -> NgramHasher:
    """One hasher per Python worker."""
    return NgramHasher()


def _logistic(value: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(value, -35, 35))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], slot_bits: int = SLOT_BITS) -> np.ndarray:
    """Weights by slot, then the intercept.

    Each example moves only its own slots.  A slot's weight follows from the sum of its gradients,
    with a learning rate that falls as its squared gradients add up, and stays zero under ``L1``.
    """
    totals, squares = np.zeros((1 << slot_bits) + 1), np.zeros((1 << slot_bits) + 1)

    def weights(slots: np.ndarray) -> np.ndarray:
        total = totals[slots]
        pull = np.sign(total) * np.maximum(np.abs(total) - L1, 0)
        return -pull / ((SMOOTHING + np.sqrt(squares[slots])) / LEARNING_RATE + L2)

    for _ in range(EPOCHS):
        for (slots, values), label in zip(rows, labels):
            slots, values = np.append(slots, len(totals) - 1), np.append(values, 1.0)
            current = weights(slots)
            gradient = (_logistic(current @ values) - label) * values
            rate_change = (np.sqrt(squares[slots] + gradient**2) - np.sqrt(squares[slots])) / LEARNING_RATE
            totals[slots] += gradient - rate_change * current
            squares[slots] += gradient**2
    return weights(np.arange(len(totals))).astype(np.float32)


def _packed(vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same vectors as parts of two large arrays, whose memory goes back to the system when they go."""
    cuts = np.cumsum([len(slots) for slots, _ in vectors])[:-1]
    slots, values = (np.concatenate(column) for column in zip(*vectors))
    return list(zip(np.split(slots.astype(np.int32), cuts), np.split(values, cuts)))


def fit(examples: DataFrame, text: str = "text", label: str = "label") -> bytes:
    """Train on labelled texts (label 0 or 1) in one task; returns the weights, a fixed 1 MB.

    The caller bounds the number of examples; see :func:`training_sample`.  Rows with a null label
    are left out.  Without any example every score is one half.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, marks = [], []
        for batch in batches:
            for first in range(0, len(batch), PACKED_TEXTS):
                vectors += _packed([_hasher().vector(value or "") for value in batch["text"].iloc[first : first + PACKED_TEXTS]])
            marks += [int(mark) for mark in batch["label"]]
        yield pd.DataFrame({"weights": [train(vectors, marks).tobytes()]})

    one = examples.select(F.col(text).alias("text"), F.col(label).alias("label")).where("label is not null")
    found = one.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label").mapInPandas(run, "weights binary")
    rows = found.collect()
    return bytes(rows[0][0]) if rows else np.zeros((1 << SLOT_BITS) + 1, dtype=np.float32).tobytes()


def training_sample(
    docs: DataFrame, labels: DataFrame, id_column: str, label_column: str, max_texts: int = MAX_TRAINING_TEXTS
) -> DataFrame:
    """Texts and labels of at most ``max_texts`` labelled documents, chosen by a hash of their ids."""
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("chosen_id"), F.col(label_column).alias("label"))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id", "label")
        .limit(max_texts)
    )
    return docs.join(F.broadcast(chosen), docs[id_column] == chosen["chosen_id"]).select(docs["text"], chosen["label"])


def score(text: Column, weights: bytes) -> Column:
    """The chance that each whole text has label 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, learned = _hasher(), np.frombuffer(weights, dtype=np.float32)
        for batch in batches:
            vectors = map(hasher.vector, texts_of(batch))
            yield pa.array([_logistic(learned[slots] @ values + learned[-1]) for slots, values in vectors], pa.float64())

    return scored(text)
