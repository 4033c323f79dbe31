"""Connected components of a link table, by joins that halve the distance to each root.

Two steps alternate until the links stop changing: every node hands its larger neighbours to its
smallest one, then its smaller ones.  Chains shorten quickly and each component ends as a star
around its smallest node.  Links are stored between steps, so lost executors cost little.

One component may hold a large part of all nodes, and its centre a large part of all links.  Such
keys are few, so what is known of them goes to every task and their rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage


# A key with more than this part of all rows is joined without a shuffle; there are fewer such keys.
KEYS_APART = 1000


def join_by_key(rows: DataFrame, summary: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Join about ``n_rows`` rows with one summary row per key, which counts the key's rows in ``members``."""
    large = F.col("members") > n_rows // KEYS_APART
    few = F.broadcast(summary.where(large).drop("members"))
    others = rows.join(few.select(key), key, "left_anti").join(summary.where(~large).drop("members"), key)
    return rows.join(few, key).unionByName(others)


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("members"))


def _towards(links: DataFrame, smallest: DataFrame, n_links: int) -> DataFrame:
    near = join_by_key(links, smallest, "node", n_links)
    return near.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")


def _large_step(links: DataFrame, n_links: int) -> DataFrame:
    both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = _smallest(both).withColumn("least", F.least("node", "least"))
    return _towards(both.where("other > node"), smallest, n_links).distinct()


def _small_step(links: DataFrame, n_links: int) -> DataFrame:
    smallest = _smallest(links)
    return _towards(links, smallest, n_links).unionAll(smallest.select("node", "least")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; the root is the smallest node that a
    chain of links reaches.

    ``links`` has two columns of one orderable type.  Self-links, repeats and nulls count for
    nothing; an empty table gives an empty one.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns)
    links = cut_lineage(
        links.where(first != second)
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .distinct()
    )
    before, state = None, _state(links)
    while state != before:
        n_links = state[0]
        links = cut_lineage(_small_step(cut_lineage(_large_step(links, n_links)), n_links))
        before, state = state, _state(links)
    return links.select("node", F.col("other").alias("root"))
