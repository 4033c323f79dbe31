"""Mixing sources to target weights under a token budget.

The corpus is a tree, such as domain, language and source.  A node's budget is shared among its
children by their weights.  No child gets more than its texts hold over all allowed epochs: what it
can't take goes to its siblings, and only what all of them can't take goes back to the level above.
A leaf's budget is spent on whole epochs and then on a prefix of one more, each epoch in its own
seeded order.

A prefix needs running sums, but not over a whole leaf: tokens are summed per bucket of the seeded
order, and only the bucket in which the budget runs out is looked at text by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.session import cut_lineage

BUCKET_BITS = 12
ORDER_BITS = 62


def word_count(text: Column) -> Column:
    """White-space separated words, as the measure of a text's tokens; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(value: Column, weights: dict[str, float]) -> Column:
    chosen = F.lit(float(min((weight for weight in weights.values() if weight > 0), default=1)))
    for name, weight in weights.items():
        chosen = F.when(value == name, float(weight)).otherwise(chosen)
    return chosen


def share_among_siblings(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    A child is full once the common rate per weight reaches its capacity.  Children are looked at by
    the rate that fills them, so one pass of running sums finds which are full; the rest share what
    remains.  ``budget`` is replaced by the child's own.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    fuller = siblings.orderBy("rate").rangeBetween(Window.unboundedPreceding, 0)
    rated = children.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)).withColumn(
        "rate", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0)
    )
    spent = F.sum("capacity").over(fuller) + F.col("rate") * (F.sum("weight").over(siblings) - F.sum("weight").over(fuller))
    rated = rated.withColumn("full", spent <= F.col("budget") + 0.5)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    own = F.when(F.col("full"), F.col("capacity")).otherwise(left * F.col("weight") / open_weight)
    return rated.withColumn("own", own).drop("budget", "rate", "full").withColumnRenamed("own", "budget")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: int
) -> DataFrame:
    """The leaves (``levels`` and ``tokens``) with the ``budget`` that each may spend.

    Leaves below a weight of 0 add nothing to what their branch can spend, so its shortage goes on."""
    shared, usable = None, F.lit(True)
    for level in levels:
        usable = usable & (_weight(F.col(level), weights.get(level, {})) > 0)
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(*levels[:depth]).agg(
            (F.sum(F.when(usable, F.col("tokens")).otherwise(0)) * float(max_epochs)).alias("capacity")
        )
        nodes = nodes.withColumn("weight", _weight(F.col(levels[depth - 1]), weights.get(levels[depth - 1], {})))
        above = levels[: depth - 1]
        nodes = nodes.join(shared.select(*above, "budget"), above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        shared = share_among_siblings(nodes, above)
    return leaves.join(shared.select(*levels, "budget"), levels)


def _place(identity: Column, epoch: Column, seed: int) -> Column:
    """A text's place in an epoch's order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, identity), 64 - ORDER_BITS)


def mixture(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    epoch_column: str = "epoch",
) -> DataFrame:
    """The documents that fill a budget of ``budget_share`` of all tokens, one row for each epoch
    a document is part of; all its columns come along.  ``epoch_column`` is added, or replaced.

    ``levels`` names the tree's levels from the top, each with its value for a document.
    ``weights`` gives target weights by level and value; other values, null included, get the least
    weight of their level (1 if it has none), and weight 0 takes a branch out.  A leaf never spends more than its
    budget.  Empty texts cost nothing and follow the seeded order like others; rows that repeat an
    id are taken or left together.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    branch = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in zip(names, levels.values())]
    by_level = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    identity = F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))
    sizes = cut_lineage(docs.select(*branch, identity.alias("id"), word_count(F.col(f"`{text_column}`")).alias("tokens")))
    leaves = cut_lineage(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, names, by_level, budget_share * total, max_epochs)
    spent = F.floor(F.col("budget") + 0.5)
    whole = F.when(F.col("tokens") > 0, F.floor(spent / F.col("tokens"))).otherwise(F.when(spent > 0, 1).otherwise(0))
    plan = cut_lineage(
        budgets.withColumn("epochs", whole.cast("int")).withColumn("rest", spent - F.col("epochs") * F.col("tokens")).drop("tokens", "budget")
    )
    n_leaves = plan.count()

    bucket_size = 1 << (ORDER_BITS - BUCKET_BITS)
    partial = bounded_broadcast(plan.where("rest > 0"), n_leaves)
    placed = sizes.join(partial, names).withColumn("place", _place(F.col("id"), F.col("epochs"), seed))
    placed = placed.withColumn("bucket", F.shiftright("place", ORDER_BITS - BUCKET_BITS))
    buckets = placed.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bucket"))
    crossed = buckets.withColumn("reached", so_far).where("reached > rest")
    last = crossed.groupBy(*names).agg(F.min_by(F.struct("bucket", (F.col("reached") - F.col("tokens")).alias("before")), "bucket").alias("last"))
    last = cut_lineage(last.select(*names, "last.*"))
    inside = placed.join(bounded_broadcast(last, n_leaves), [*names, "bucket"])
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    taken = inside.withColumn("reached", F.col("before") + running).where("reached <= rest")
    ends = last.join(taken.groupBy(*names).agg(F.max("place").alias("end")), names, "left").select(
        *names, F.coalesce("end", F.col("bucket") * bucket_size - 1).alias("end")
    )
    plan = cut_lineage(plan.join(ends, names, "left").select(*names, "epochs", F.coalesce("end", F.lit(-1)).alias("end")))

    copies = F.col("_epochs") + (_place(identity, F.col("_epochs"), seed) <= F.col("_end")).cast("int")
    chosen = docs.select("*", *branch).join(
        bounded_broadcast(plan.withColumnsRenamed({"epochs": "_epochs", "end": "_end"}), n_leaves), names
    )
    repeated = chosen.withColumn("_copies", copies).where("_copies > 0")
    return repeated.withColumn(epoch_column, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop(
        *names, "_epochs", "_end", "_copies"
    )
