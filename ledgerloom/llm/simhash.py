"""Near-duplicate texts by SimHash, linked through a Gray-order hierarchical index.

Fingerprints within ``max_bits`` of each other agree on at least one of ``max_bits + 1`` bit
blocks.  For every block, fingerprints are dealt by its leading bits, turned so that it stands at
the top, and sorted by Gray rank, which puts similar ones side by side.  Runs of neighbours share
many bits: the shared pattern goes to a node above them, and what several nodes share to a node
above those.  A search adds up differences from the top and drops a whole run once they exceed the
limit.  Each group reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import texts_of
from ledgerloom.llm.components import component_roots, join_by_key
from ledgerloom.session import cut_lineage

SEED = 42
GROUP_ROWS = 4096
MAX_GROUP_ROWS = 32768
RUN = 16
PAIRS_AT_ONCE = 1 << 21
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    set_bits = np.flatnonzero(2 * ones > len(hashes))
    return int(sum(1 << int(bit) for bit in set_bits))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each whole text as a signed long.

    Words are parted by ASCII white space and lower-cased in A-Z only.  A text with fewer words
    than a shingle counts as one shingle; a null text, or one without words, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(batch: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(text, shingle_words) for text in texts_of(batch)], dtype=np.uint64)
        return pa.array(values.view(np.int64), pa.int64())

    return prints(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _run_starts(segments: np.ndarray, run: int) -> np.ndarray:
    """Where runs of up to ``run`` equal neighbours in ``segments`` begin."""
    heads = np.flatnonzero(np.concatenate([[True], segments[1:] != segments[:-1]]))
    place = np.arange(len(segments)) - np.repeat(heads, np.diff(np.append(heads, len(segments))))
    return np.flatnonzero(place % run == 0)


def _shared(patterns: np.ndarray, masks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits on which all members of a run agree, and their pattern."""
    sizes = np.diff(np.append(starts, len(patterns)))
    differing = np.bitwise_or.reduceat(patterns ^ np.repeat(patterns[starts], sizes), starts)
    common = np.bitwise_and.reduceat(masks, starts) & ~differing
    return patterns[starts] & common, common


class GrayIndex:
    """Distinct fingerprints under levels of shared bit patterns, for search within ``max_bits``.

    ``block_bits`` leading bits must agree between a query and its matches, so each top node
    covers fingerprints of one block value.
    """

    def __init__(self, values: np.ndarray, block_bits: int, max_bits: int):
        self.order = np.argsort(gray_rank(values), kind="stable")
        self.values = values[self.order]
        self.max_bits = max_bits
        block = self.values >> np.uint64(64 - block_bits)
        masks, patterns, segments = np.full(len(values), ALL_BITS), self.values, block
        self.levels = []  # from the fingerprints upwards: pattern and mask of what a node adds
        while True:
            starts = _run_starts(segments, RUN)
            if len(starts) == len(segments):
                break
            above, common = _shared(patterns, masks, starts)
            sizes = np.diff(np.append(starts, len(segments)))
            own = masks & ~np.repeat(common, sizes)
            self.levels.append((patterns & own, own, np.append(starts, len(segments))))
            patterns, masks, segments = above, common, segments[starts]
        self.levels.append((patterns, masks, None))
        self.top_of = np.cumsum(np.concatenate([[0], block[1:] != block[:-1]]))

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``values`` that differ in at most ``max_bits`` bits, in portions."""
        for first in range(0, len(self.values), PAIRS_AT_ONCE // 64):
            queries = np.arange(first, min(len(self.values), first + PAIRS_AT_ONCE // 64))
            yield from self._below(len(self.levels) - 1, queries, self.top_of[queries], np.zeros(len(queries), np.uint8))

    def _below(self, level: int, queries: np.ndarray, nodes: np.ndarray, so_far: np.ndarray) -> Iterator:
        patterns, masks, _ = self.levels[level]
        so_far = so_far + np.bitwise_count((self.values[queries] ^ patterns[nodes]) & masks[nodes])
        near = so_far <= self.max_bits
        queries, nodes, so_far = queries[near], nodes[near], so_far[near]
        if level == 0:
            yield queries, nodes
            return
        starts = self.levels[level - 1][2]
        sizes = starts[nodes + 1] - starts[nodes]
        portions = np.cumsum(sizes) // PAIRS_AT_ONCE
        for cut in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(portions)) + 1) if len(nodes) else []:
            size = sizes[cut]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            children = np.repeat(starts[nodes[cut]], size) + within
            yield from self._below(level - 1, np.repeat(queries[cut], size), children, np.repeat(so_far[cut], size))


def merge_roots(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Join the trees of linked places; every place then points at its tree's smallest one."""
    while True:
        a, b = roots[first], roots[second]
        apart = a != b
        if not apart.any():
            return roots
        first, second = first[apart], second[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """Start and width of ``max_bits + 1`` bit blocks that cover 64 bits."""
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints (column ``print``) that differ in at most
    ``max_bits`` bits: enough of them to connect whatever is connected.

    The number of dealing bits follows the table's size, so groups keep their size as it grows.
    A group that is still too large is dealt into parts, and every pair of parts is compared.
    """
    blocks = _blocks(max_bits)
    total = prints.count()
    bits = min(min(width for _, width in blocks), max(0, int(total // GROUP_ROWS).bit_length()))
    turned = F.array(
        *(
            F.struct(
                F.lit(k).alias("block"),
                F.shiftrightunsigned(F.col("print"), 64 - start - bits).bitwiseAND((1 << bits) - 1).alias("lead"),
            )
            for k, (start, _) in enumerate(blocks)
        )
    )
    dealt = prints.select("print", F.inline(turned))
    # One row for each block and lead value: max_bits + 1 times 2 ** bits rows at most.
    parts = dealt.groupBy("block", "lead").agg(F.ceil(F.count("*") / MAX_GROUP_ROWS).cast("int").alias("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (
        dealt.join(F.broadcast(parts), ["block", "lead"])
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")))
        .select("block", "lead", "print", "part", other.alias("with"))
        .select("block", "lead", "print", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    )

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        start, width = blocks[int(key[0])]
        values = group["print"].to_numpy().view(np.uint64)
        if start:
            values = (values << np.uint64(start)) | (values >> np.uint64(64 - start))
        index = GrayIndex(values, width, max_bits)
        roots = np.arange(len(values))
        for first, second in index.matches():
            roots = merge_roots(roots, first, second)
        linked = np.flatnonzero(roots != np.arange(len(values)))
        own = group["print"].to_numpy()[index.order]
        return pd.DataFrame({"a": own[linked], "b": own[roots[linked]]})

    return cells.groupBy("block", "lead", "low", "high").applyInPandas(link, "a long, b long")


def simhash_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id (``doc_id``), ``print`` and ``component_id``, the smallest id that
    links of at most ``max_bits`` differing bits reach, its own included.

    Null and empty texts share fingerprint 0 and are linked like any other.  A row without an id is
    linked too but never names a component; alone, its component is null.  Repeated rows each come back.
    """
    prints = cut_lineage(
        docs.select(F.col(f"`{id_column}`").alias("doc_id"), fingerprint(F.col(f"`{text_column}`"), shingle_words).alias("print"))
    )
    named = _first_of_components(prints, F.col("doc_id"), max_bits)
    return prints.join(named, "print").select("doc_id", "print", F.col("first").alias("component_id"))


def _first_of_components(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``(print, first)`` for each distinct fingerprint: the least ``order`` in its component."""
    distinct = cut_lineage(prints.groupBy("print").agg(F.min(order).alias("first")))
    roots = component_roots(fingerprint_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("members"))
    return cut_lineage(join_by_key(rooted.drop("first"), smallest, "root", distinct.count()).select("print", "first"))


def drop_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One document of each group of linked texts: the one with the smallest id.

    All columns stay as they are.  Rows that share an id are told apart by their texts, so a text of its own
    is never lost; of rows that repeat both id and text any one stays.  Rows without an id come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    text_key = F.xxhash64(docs[f"`{text_column}`"])
    texts = docs.select(
        docs[f"`{id_column}`"].alias("doc_id"), text_key.alias("text_key"), fingerprint(F.col(f"`{text_column}`"), shingle_words).alias("print")
    )
    texts = cut_lineage(texts.groupBy("doc_id", "text_key", "print").agg(F.count("*").alias("rows")))
    placed = texts.join(_first_of_components(texts, row, max_bits), "print").withColumn("stays", row == F.col("first"))
    settled = cut_lineage(placed.where("not stays or rows > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "stays"))

    same = docs[f"`{id_column}`"].eqNullSafe(settled["_id"]) & (text_key == settled["_text"])
    kept = docs.join(settled.hint("shuffle_hash"), same, "left_anti")
    repeated = settled.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated.hint("shuffle_hash"), same, "left_semi").dropDuplicates([id_column, text_column]))
