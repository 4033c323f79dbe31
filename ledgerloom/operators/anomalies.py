"""Flagging invoice lines whose amount is unusual for their charge code and vehicle.

For each workbook, a line is compared with the amounts its (feed, code, vehicle) carried in all
earlier workbooks: their count, mean and standard deviation, accumulated month by month.  A line
without a vehicle, or with too little history of its own, is compared with its charge code's.  It
is flagged when enough history exists and its amount lies more than ``threshold`` standard
deviations and more than ``min_relative`` of the mean away from the earlier mean, or differs from
an always-identical earlier amount by more than ``min_change``.

Statistics are summed per (key, batch) first (combined map-side), then accumulated over batches
with a window that holds one row per batch of a key, so the work stays even when one vehicle or
code is very frequent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import code_text, strip_code, vehicle_key
from ledgerloom.operators.feeds import LEASE, PASS_ON

KEY = ["feed", "code", "vehicle"]


def keyed_lines(lease_lines: DataFrame, pass_on_lines: DataFrame) -> DataFrame:
    cols = ["batch_id", "row_no", "invoice_no", "amount"]
    lease = lease_lines.select(
        F.lit(LEASE).alias("feed"), strip_code("charge_code").alias("code"), vehicle_key("vehicle").alias("vehicle"), *cols
    )
    pass_on = pass_on_lines.select(
        F.lit(PASS_ON).alias("feed"), code_text("charge_code").alias("code"), vehicle_key("vehicle").alias("vehicle"), *cols
    )
    both = lease.unionByName(pass_on)
    return both.where(F.col("code").isNotNull() & F.col("amount").isNotNull())


def _earlier_amounts(lines: DataFrame, keys: list[str], min_history: int, name: str) -> DataFrame:
    """Per key and workbook, what the earlier workbooks' amounts were like, as one struct column;
    only where they held ``min_history`` lines or more."""
    amount = F.col("amount").cast("double")
    per_batch = lines.groupBy(*keys, "batch_id").agg(
        F.count("*").alias("lines"),
        F.sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )
    earlier = Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(c).over(earlier).alias(c) for c in ("lines", "total", "squares")]
    known = F.struct(*sums, F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"))
    return per_batch.select(*keys, "batch_id", known.alias(name)).where(F.col(name)["lines"] >= min_history)


def line_amount_anomalies(
    lines: DataFrame,
    min_history: int = 3,
    threshold: float = 4.0,
    min_change: Decimal = Decimal("1.00"),
    min_relative: float = 0.25,
) -> DataFrame:
    """Lines (from ``keyed_lines``) whose amount departs from the earlier workbooks' amounts."""
    of_vehicle = _earlier_amounts(lines.where("vehicle is not null"), KEY, min_history, "_vehicle")
    of_code = _earlier_amounts(lines, ["feed", "code"], min_history, "_code")
    judged = (
        lines.join(of_vehicle, [*KEY, "batch_id"], "left")
        .join(of_code, ["feed", "code", "batch_id"], "left")
        .withColumn("_known", F.coalesce("_vehicle", "_code"))
        .where("_known is not null")
        .select(*lines.columns, "_known.*")
        .withColumnRenamed("lines", "prior_lines")
    )
    mean = F.col("total") / F.col("prior_lines")
    spread = F.sqrt(F.greatest(F.col("squares") / F.col("prior_lines") - mean * mean, F.lit(0.0)))
    judged = judged.withColumn("expected", mean).withColumn("_spread", spread)
    difference = F.col("amount").cast("double") - F.col("expected")
    z = difference / F.col("_spread")
    constant = F.col("low") == F.col("high")
    flagged = F.when(constant, F.abs(F.col("amount") - F.col("low")) > F.lit(min_change)).otherwise(
        (F.abs(z) > threshold) & (F.abs(difference) > min_relative * F.abs("expected"))
    )
    return judged.where(flagged).select(
        "feed",
        "batch_id",
        "row_no",
        "invoice_no",
        "code",
        "vehicle",
        "amount",
        F.round("expected", 2).cast("decimal(28,2)").alias("expected"),
        "prior_lines",
        F.when(constant, F.lit(None)).otherwise(F.round(z, 2)).alias("z_score"),
    )
