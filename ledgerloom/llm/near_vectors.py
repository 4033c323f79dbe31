"""Near-duplicate vectors through a robust-pruned neighbour graph.

The space is cut into regions several times over, each time around other centres, so that close vectors
share a region in one of these partitions.  The regions of different partitions overlap; the work grows
in proportion to the vectors.  Each region builds a graph in which a
vector keeps an edge only if no kept neighbour is much closer to the far end, and a few edges to
members anywhere, which hold separate groups together.  The edges of all regions are united per
vector.  Each region then searches from its medoid and from the member itself greedily towards every
member and, once there, widens over all members within reach.  A region where this misses a link of
some sampled member compares all its members instead.  Links are verified in double precision, and a
sample is audited against all vectors.

Equal vectors are one node, so a thousand copies cost as much as one.  A region that is too large is
dealt into parts, and each pair of parts builds and searches its own graph.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import component_roots
from ledgerloom.llm.simhash import merge_roots
from ledgerloom.llm.vectors import fitted_centres, matrix, nearest_centre, unit, usable
from ledgerloom.session import cut_lineage

REGION_ROWS = 2000
MAX_CENTRES = 1024
CENTRE_SAMPLE = 32
PART_ROWS = 4000
CANDIDATES = 48
EDGES = 16
FAR_EDGES = 2
PRUNE_FACTOR = 1.2
BLOCK = 512
PAIRS_AT_ONCE = 1 << 18
SAMPLED = 128
ROUNDING = 1e-5
# Partitions and beam of each search.  Every partition adds the same work per vector, however many there are.
SEARCHES = [(2, 12), (4, 24), (8, 48)]
# The audited sample grows until it holds so many links, or so many vectors.
AUDITED = 256
AUDITED_LINKS = 200
MAX_AUDITED = 16384


def nearest_candidates(points: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` members nearest to each member, nearest first, itself left out."""
    count = min(count, len(points) - 1)
    found = np.empty((len(points), count), dtype=np.int64)
    for first in range(0, len(points), BLOCK):
        scores = points[first : first + BLOCK] @ points.T
        scores[np.arange(len(scores)), np.arange(first, first + len(scores))] = -np.inf
        near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(scores, near, axis=1), axis=1, kind="stable")
        found[first : first + BLOCK] = np.take_along_axis(near, order, axis=1)
    return found


def robust_prune(points: np.ndarray, candidates: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """Keep at most ``edges`` candidates per member so that none is far closer to a nearer kept one
    than to the member; free places hold -1."""
    kept = np.full((len(points), edges), -1)
    for first in range(0, len(points), BLOCK):
        near = candidates[first : first + BLOCK]
        vectors = points[near]
        own = 1 - np.einsum("nkd,nd->nk", vectors, points[first : first + BLOCK])
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        open_, count, rows = np.ones(near.shape, dtype=bool), np.zeros(len(near), dtype=int), np.arange(len(near))
        for place in range(near.shape[1]):
            taken = open_[:, place] & (count < edges)
            kept[first + rows[taken], count[taken]] = near[taken, place]
            count += taken
            open_ &= ~(taken[:, None] & (PRUNE_FACTOR * between[:, place] <= own))
    return kept


def far_members(count: int) -> np.ndarray:
    """For each of ``count`` members ``FAR_EDGES`` others, wherever they are."""
    steps = np.random.default_rng(count).integers(1, count, size=(count, FAR_EDGES))
    return (np.arange(count)[:, None] + steps) % count


def both_ways(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges in both directions, as pairs."""
    start, place = np.nonzero(kept >= 0)
    end = kept[start, place]
    return np.concatenate([start, end]), np.concatenate([end, start])


class RegionGraph:
    """A region's members and their edges, searched from the medoid and from the member asked for."""

    def __init__(self, points: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.points = points
        order = np.argsort(start, kind="stable")
        self.ends = end[order]
        self.firsts = np.searchsorted(start[order], np.arange(len(points) + 1))
        self.medoid = int(np.argmax(points @ points.mean(axis=0))) if len(points) else 0

    def _steps(self, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.firsts[nodes + 1] - self.firsts[nodes]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(queries, sizes), self.ends[np.repeat(self.firsts[nodes], sizes) + within]

    def _visit(self, block: np.ndarray, seen: np.ndarray, queries: np.ndarray, nodes: np.ndarray):
        """The edges' ends that a query meets for the first time, with their similarity."""
        queries, nodes = self._steps(queries, nodes)
        new = np.unique((queries * len(self.points) + nodes)[~seen[queries, nodes]])
        queries, nodes = np.divmod(new, max(1, len(self.points)))
        seen[queries, nodes] = True
        return queries, nodes, np.einsum("ij,ij->i", block[queries], self.points[nodes])

    def compared(self, members: np.ndarray, least: float) -> np.ndarray:
        """Which members are of similarity ``least`` or more to each of ``members``, by comparing all."""
        return self.points[members] @ self.points.T >= least

    def searched(self, members: np.ndarray, least: float, beam: int) -> np.ndarray:
        """The same by a search of the graph, which may miss some."""
        block = self.points[members]
        n = len(block)
        rows = np.arange(n)
        seen = np.zeros((n, len(self.points)), dtype=bool)
        near = np.zeros_like(seen)
        best = np.full((n, beam), -np.inf)
        nodes, done = np.full((n, beam), self.medoid), np.ones((n, beam), dtype=bool)
        for place, start in enumerate((np.full(n, self.medoid), members)):
            nodes[:, place], done[:, place] = start, False
            best[:, place] = np.einsum("ij,ij->i", block, self.points[start])
            seen[rows, start] = True
            near[rows, start] = best[:, place] >= least
        while not done.all():
            active = np.flatnonzero(~done.all(axis=1))
            place = np.argmax(np.where(done, -np.inf, best)[active], axis=1)
            done[active, place] = True
            queries, found, scores = self._visit(block, seen, active, nodes[active, place])
            near[queries[scores >= least], found[scores >= least]] = True
            self._merge(best, nodes, done, queries, found, scores)
        frontier = np.nonzero(near)
        while len(frontier[0]):
            queries, found, scores = self._visit(block, seen, *frontier)
            close = scores >= least
            near[queries[close], found[close]] = True
            frontier = queries[close], found[close]
        return near

    def links(self, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (member, other) of similarity ``least`` or more, in portions.  All members are compared
        if ``beam`` is 0 or the search misses a link of a sampled member."""
        sample = np.unique(np.linspace(0, len(self.points) - 1, SAMPLED).astype(int)) if len(self.points) else np.arange(0)
        # Similarities as close to the limit as rounding don't count as missed.
        whole = not beam or (self.compared(sample, least + ROUNDING) & ~self.searched(sample, least, beam)).any()
        for first in range(0, len(self.points), BLOCK):
            members = np.arange(first, min(len(self.points), first + BLOCK))
            member, other = np.nonzero(self.compared(members, least) if whole else self.searched(members, least, beam))
            apart = member + first != other
            yield member[apart] + first, other[apart]

    @staticmethod
    def _merge(best: np.ndarray, nodes: np.ndarray, done: np.ndarray, queries: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        """Put newly met members into each query's beam where they beat what it holds."""
        better = scores > best[queries].min(axis=1)
        queries, found, scores = queries[better], found[better], scores[better]
        order = np.lexsort((-scores, queries))
        queries, found, scores = queries[order], found[order], scores[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        for step in range(best.shape[1]):
            row, node, score = (x[rank == step] for x in (queries, found, scores))
            if not len(row):
                return
            worst = np.argmin(best[row], axis=1)
            wins = score > best[row, worst]
            row, worst = row[wins], worst[wins]
            best[row, worst], nodes[row, worst], done[row, worst] = score[wins], node[wins], False


class Partitions:
    """Several independent ways to part the vectors into regions around centres, fitted on a sample.

    Beyond ``MAX_CENTRES`` regions, each is parted again by what sets its members apart from its centre."""

    def __init__(self, nodes: DataFrame, width: int, partitions: int, regions: int):
        total, first = nodes.count(), min(regions, MAX_CENTRES)
        portion = max(1, total // (2 * first * CENTRE_SAMPLE))
        sample = nodes.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(portion)) == 0).select("vector").toPandas()
        points, random = unit(matrix(sample["vector"], width)), np.random.default_rng(1)
        self.width, self.levels = width, []
        for _ in range(partitions):
            chosen = points[random.permutation(len(points))[: first * CENTRE_SAMPLE]]
            centres = fitted_centres(chosen, first)
            rest = unit(chosen - centres[nearest_centre(chosen, centres)]) if len(chosen) else chosen
            self.levels.append((centres, fitted_centres(rest, -(-regions // first))))

    def regions(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's region in every partition."""
        found = np.zeros((len(vectors), len(self.levels)), dtype=np.int64)
        for place, (centres, finer) in enumerate(self.levels):
            nearest = nearest_centre(vectors, centres)
            within = nearest_centre(unit(vectors - centres[nearest]), finer) if len(finer) > 1 else 0
            found[:, place] = nearest * len(finer) + within
        return found


def with_regions(nodes: DataFrame, partitions: Partitions) -> DataFrame:
    """Add ``regions``, one for each partition."""

    @F.pandas_udf("array<long>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(list(partitions.regions(unit(matrix(rows, partitions.width)))))

    return nodes.withColumn("regions", near("vector"))


def _cells(members: DataFrame) -> DataFrame:
    """Each member once for each cell it takes part in: a region, or a pair of a large region's parts."""
    rows = members.select("*", F.posexplode("regions").alias("partition", "region"))
    # Large regions are few: each takes more than PART_ROWS rows.
    parts = rows.groupBy("partition", "region").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(F.broadcast(parts), ["partition", "region"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("with", "parts")


def vector_links(nodes: DataFrame, width: int, least: float, partitions: int, beam: int) -> DataFrame:
    """``(node, links, root)`` per cell: how many vectors each node links to, counted in exactly one
    cell per pair, and a node of its group there.  ``nodes`` has ``node``, ``vector`` and ``copies``.

    With ``beam`` 0 there is one region and all its members are compared, so that no link is missed."""
    count = 1 + nodes.count() // REGION_ROWS if beam else 1
    members = cut_lineage(with_regions(nodes, Partitions(nodes, width, partitions, count)))
    cell = ["partition", "region", "low", "high"]

    def build(group: pd.DataFrame) -> pd.DataFrame:
        points = unit(matrix(group["vector"], width)).astype(np.float32)
        names = group["node"].to_numpy()
        if len(points) < 2:
            return pd.DataFrame({"node": names[:0], "other": names[:0]})
        kept = robust_prune(points, nearest_candidates(points, CANDIDATES))
        start, end = both_ways(np.hstack([kept, far_members(len(points))]))
        return pd.DataFrame({"node": names[start], "other": names[end]})

    def search(key: tuple, group: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        exact = unit(matrix(group["vector"], width))
        names, copies, part = group["node"].to_numpy(), group["copies"].to_numpy(), group["part"].to_numpy()
        earlier = matrix(group["regions"])[:, : int(key[0])]
        order = np.argsort(names)
        start, end = (order[np.searchsorted(names[order], edges[c].to_numpy())] for c in ("node", "other"))
        graph = RegionGraph(exact.astype(np.float32), start, end)
        links, roots = np.zeros(len(names), dtype=np.int64), np.arange(len(names))
        for members, others in graph.links(least - ROUNDING, beam):
            for first in range(0, len(members), PAIRS_AT_ONCE):
                a, b = members[first : first + PAIRS_AT_ONCE], others[first : first + PAIRS_AT_ONCE]
                true = np.einsum("ij,ij->i", exact[a], exact[b]) >= least
                a, b = a[true], b[true]
                roots = merge_roots(roots, a, b)
                # A pair counts in the first partition that holds it in one region.
                owner = (np.minimum(part[a], part[b]) == key[2]) & (np.maximum(part[a], part[b]) == key[3])
                owner &= ~(earlier[a] == earlier[b]).any(axis=1)
                np.add.at(links, a[owner], copies[b[owner]])
        some = (links > 0) | (roots != np.arange(len(names)))
        return pd.DataFrame({"node": names[some], "links": links[some], "root": names[roots[some]]})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return search(key, group, pd.DataFrame({"node": group["node"][:0], "other": group["node"][:0]}))

    cells, found = cut_lineage(_cells(members)), "node long, links long, root long"
    if not beam:
        return cut_lineage(cells.groupBy(*cell).applyInPandas(compare, found))
    united = cells.groupBy(*cell).applyInPandas(build, "node long, other long").distinct()
    places = cells.select(*cell, "node")
    edges = united.join(places, "node").join(places.withColumnRenamed("node", "other"), [*cell, "other"])
    edges = edges.toDF(*edges.columns)  # fresh columns, apart from those of the cells
    return cut_lineage(cells.groupBy(*cell).cogroup(edges.groupBy(*cell)).applyInPandas(search, found))


def audited_links(nodes: DataFrame, width: int, least: float) -> tuple[DataFrame, int, bool]:
    """``(node, expected)``: how many vectors each node of a sample links to, by comparison with all
    vectors; their sum; and whether that is enough to judge a search by.

    The sample grows until it holds ``AUDITED_LINKS`` links.  Links too rare for ``MAX_AUDITED`` nodes
    leave it undecided, unless these are all there are."""
    total, size = nodes.count(), AUDITED
    while True:
        sample = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(size).select("node", "vector").toPandas()
        asked, names = unit(matrix(sample["vector"], width)), sample["node"].to_numpy()

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            expected = np.zeros(len(names), dtype=np.int64)
            for batch in batches:
                vectors, others, copies = unit(matrix(batch["vector"], width)).T, batch["node"].to_numpy(), batch["copies"].to_numpy()
                for first in range(0, len(names), AUDITED):
                    part = slice(first, first + AUDITED)
                    expected[part] += ((asked[part] @ vectors >= least) & (names[part, None] != others)) @ copies
            yield pd.DataFrame({"node": names, "expected": expected})

        true = nodes.mapInPandas(compare, "node long, expected long").groupBy("node").agg(F.sum("expected").alias("expected"))
        true = cut_lineage(true.where("expected > 0"))
        seen = true.agg(F.coalesce(F.sum("expected"), F.lit(0))).first()[0]
        if seen >= AUDITED_LINKS or size >= min(total, MAX_AUDITED):
            return true, seen, seen >= AUDITED_LINKS or size >= total
        size *= 8


def audited_recall(true: DataFrame, links: DataFrame) -> float:
    """The share of a sample's true links that were found."""
    met = true.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    row = met.agg(F.sum("expected"), F.sum(F.least("expected", F.coalesce("links", F.lit(0))))).first()
    return row[1] / row[0]


def near_duplicate_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9, min_recall: float = 0.95
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of cosine ``least`` or more),
    ``component_id`` (the smallest id that links reach), ``kept`` (whether that is its own) and the
    ``recall`` measured on the audited sample, null where a large table's sample holds no link.

    Null, empty and zero vectors, and vectors with null or non-finite components, link with nothing
    and keep their own id.  Rows without an id link with nothing and have no component.  Vectors of
    different length compare as if filled up with zeros.  If the audit finds less than
    ``min_recall``, there are more partitions and the search is wider; if that isn't enough, all vectors are
    compared.  Where links are too rare for the audit to decide, the widest search is used.
    """
    rows = table.select(F.col(f"`{id_column}`").alias("vec_id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    sound = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    nodes = cut_lineage(sound.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    width = nodes.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    true, seen, decided = audited_links(nodes, width, least)
    for partitions, beam in [*(SEARCHES if decided else SEARCHES[-1:]), (1, 0)]:
        links = vector_links(nodes, width, least, partitions, beam)
        recall = audited_recall(true, links) if seen else 1.0 if decided else None
        if recall is None or recall >= min_recall:
            break
        logging.getLogger(__name__).info("near-duplicate vectors: recall %.3f with %d partitions and beam %d", recall, partitions, beam)
    roots = component_roots(links.select("node", "root")).withColumnRenamed("node", "linked")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counts, "node", "left").join(roots, F.col("node") == F.col("linked"), "left")
    named = cut_lineage(
        named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )
    result = rows.join(named, (rows["vector"] == named["vector"]) & rows["vec_id"].isNotNull(), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )
