"""Vehicle and price statistics over every workbook of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import code_text, strip_code, vehicle_key
from ledgerloom.operators.feeds import LEASE, PASS_ON


def _both(lease_lines: DataFrame, pass_on_lines: DataFrame, *cols) -> DataFrame:
    return lease_lines.select(F.lit(LEASE).alias("feed"), *cols).unionByName(
        pass_on_lines.select(F.lit(PASS_ON).alias("feed"), *cols)
    )


def _keyed_vehicles(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    both = _both(lease_lines, pass_on_lines, "batch_id", "cost_center", "vehicle", "amount")
    return both.withColumn("vehicle_key", vehicle_key("vehicle")).where(F.col("vehicle_key").isNotNull())


def vehicles_per_cost_center(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    """Exact distinct vehicles (white space removed, upper-cased) per feed, workbook and cost
    centre, and the lines that carry a vehicle."""
    return (
        _keyed_vehicles(lease_lines, pass_on_lines)
        .groupBy("feed", "batch_id", "cost_center")
        .agg(F.count_distinct("vehicle_key").alias("vehicles"), F.count(F.lit(1)).alias("lines"))
    )


def approx_distinct_vehicles(lease_lines: DataFrame, pass_on_lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The same groups with a HyperLogLog estimate of the distinct vehicles.

    One aggregation with Apache DataSketches HLL sketches (no distinct shuffle).  A sketch
    starts sparse and grows with the vehicles it sees, so many small groups stay cheap; with
    ``lg_config_k`` 14 the relative standard error is about 0.8 %, which puts a 5 % error six
    standard errors away.  The sketches merge, so per-workbook sketches can be combined later.
    """
    sketch = F.hll_sketch_agg("vehicle_key", lg_config_k)
    return (
        _keyed_vehicles(lease_lines, pass_on_lines)
        .groupBy("feed", "batch_id", "cost_center")
        .agg(
            F.hll_sketch_estimate(sketch).cast("bigint").alias("vehicles_est"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_amount_quantiles(
    lease_lines: DataFrame, pass_on_lines: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 95th percentile of line amounts per feed and charge code.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n / accuracy)
    and merges summaries across partitions, so a code used on a third of all lines is no harder
    than a rare one.  The returned values are amounts that occur in the group.
    """
    lease = lease_lines.select(F.lit(LEASE).alias("feed"), strip_code("charge_code").alias("code"), "amount")
    pass_on = pass_on_lines.select(F.lit(PASS_ON).alias("feed"), code_text("charge_code").alias("code"), "amount")
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (
        lease.unionByName(pass_on)
        .groupBy("feed", "code")
        .agg(F.count("amount").alias("n"), q.alias("_q"))
        .select(
            "feed",
            "code",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p95"),
        )
    )


def vehicle_costs(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    """Invoiced cost per vehicle over all workbooks, lease and passed-on charges apart.

    Sums are first taken per vehicle and workbook with hash aggregates (string minimum and
    maximum force a sort-based aggregate), so the final aggregate that finds the first and
    last workbook sees one row per vehicle and workbook instead of every line.
    """

    def feed_sum(feed: str):
        return F.sum(F.when(F.col("feed") == feed, F.col("amount")))

    per_batch = (
        _keyed_vehicles(lease_lines, pass_on_lines)
        .groupBy("vehicle_key", "batch_id")
        .agg(feed_sum(LEASE).alias("_lease"), feed_sum(PASS_ON).alias("_pass_on"), F.count(F.lit(1)).alias("_n"))
    )
    money = "decimal(28,2)"
    return per_batch.groupBy(F.col("vehicle_key").alias("vehicle")).agg(
        F.coalesce(F.sum("_lease"), F.lit(0)).cast(money).alias("lease_amount"),
        F.coalesce(F.sum("_pass_on"), F.lit(0)).cast(money).alias("pass_on_amount"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def top_vehicles_by_cost(costs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with the largest total, ranked 1..k (ties by vehicle name).

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task, so only k rows per
    partition move; the final numbering sees at most k rows.
    """
    total = (F.col("lease_amount") + F.col("pass_on_amount")).cast("decimal(28,2)")
    top = (
        costs.select("vehicle", total.alias("total"))
        .orderBy(F.col("total").desc(), F.col("vehicle").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total").desc(), F.col("vehicle").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle", "total")
