"""Byte-level BPE of whole texts as a tree reduction, and back.

The encoding of a text is a monoid element: a long text is halved until the parts are short, the
parts are encoded on their own, and neighbours are joined.  Only tokens near the seam can change
in a join, so a window around it is encoded again.  The window grows on both sides until it ends
where a token boundary is certain: before a space or line feed that follows a visible character.
The split pattern never matches across such a place and never looks past it, so all tokens outside
the window are the ones that encoding the whole text would give.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import list_array, texts_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CERTAIN_BOUNDARY = re.compile(r"\S(?=[ \n])")
LEAF_CHARS = 1 << 15
FIRST_REACH = 64
LEAF_TOKENS = 1 << 16


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes: a vocabulary of fixed size, from any file system Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class ByteBpe:
    """Encodes texts by the ranks of a vocabulary and decodes ids to bytes."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.leaf_chars = max(1, leaf_chars)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as encoding it in one piece gives them."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, concatenated up the tree."""
        if len(ids) <= LEAF_TOKENS:
            return self.encoding.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _encode_piece(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._encode_piece(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        opened, closed = self._boundary_before(text, start, seam), self._boundary_after(text, seam, end)
        if opened == closed:
            return np.concatenate([left, right])
        kept = len(left) - self._tokens_in(left[::-1], text[opened:seam])
        dropped = self._tokens_in(right, text[seam:closed])
        return np.concatenate([left[:kept], self._encode_piece(text[opened:closed]), right[dropped:]])

    def _boundary_before(self, text: str, start: int, seam: int) -> int:
        """The last certain boundary up to the seam, or the start of the left part."""
        reach = FIRST_REACH
        while True:
            opened = max(start, seam - reach)
            found = [m.end() for m in CERTAIN_BOUNDARY.finditer(text[opened : seam + 1])]
            if found:
                return opened + found[-1]
            if opened == start:
                return start
            reach *= 2

    def _boundary_after(self, text: str, seam: int, end: int) -> int:
        """The first certain boundary from the seam on, or the end of the right part."""
        reach = FIRST_REACH
        while True:
            closed = min(end, seam + reach)
            found = CERTAIN_BOUNDARY.search(text[seam - 1 : closed])
            if found:
                return seam - 1 + found.end()
            if closed == end:
                return end
            reach *= 2

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` cover exactly the bytes of ``text``."""
        size = len(text.encode())
        reached = 0
        while reached < len(ids):
            block = np.cumsum(self.token_bytes[ids[: max(64, 2 * reached)]])
            if block[-1] >= size:
                return int(np.searchsorted(block, size)) + 1 if size else 0
            reached = len(block)
        return reached


@lru_cache(maxsize=2)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    """One codec per Python worker and vocabulary."""
    return ByteBpe(rank_file)


def encode_text(text: Column, rank_file: bytes) -> Column:
    """The ids of each whole text as ``array<int>``; a null text gives no ids."""

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        codec = byte_bpe(rank_file)
        return list_array([codec.encode(text) for text in texts_of(batch)], pa.int32())

    return encode(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that ``ids`` stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        codec = byte_bpe(rank_file)
        values = batch.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([codec.decode(row) for row in np.split(values, ends[:-1])] if len(batch) else [], pa.binary())

    return decode(ids)


def encode_and_verify(text: Column, rank_file: bytes) -> Column:
    """``struct<ids, exact>``: the ids of each whole text, and whether they decode to its very bytes.
    A null text counts as empty."""

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encode(batch: pa.Array) -> pa.Array:
        codec = byte_bpe(rank_file)
        ids, exact = [], []
        for value in texts_of(batch):
            ids.append(codec.encode(value))
            exact.append(codec.decode(ids[-1]) == value.encode())
        return pa.StructArray.from_arrays([list_array(ids, pa.int32()), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(text)
