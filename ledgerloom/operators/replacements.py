"""Entries that turn the postings of a workbook into those of its replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage

INVOICE = ["batch_id", "feed", "invoice_no"]
REVERSAL, POSTING = "reversal", "posting"


def replacement_entries(posted: DataFrame, replaced: DataFrame, rules: PostingRules = DEFAULT_RULES) -> DataFrame:
    """The lines of ``posted`` taken back and those of ``replaced`` posted, for each invoice on which the two
    differ in any line; ``entry`` tells which.  Both tables are read twice, so they should be stored."""
    columns = posted.columns
    sides = posted.withColumn("_side", F.lit(1)).unionByName(replaced.withColumn("_side", F.lit(-1)))
    # A line is unique within its side, so equal lines cancel out.
    unequal = sides.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side <> 0")
    changed = cut_lineage(unequal.select(*INVOICE).distinct())
    bound = row_bound(changed)

    def of_changed(lines: DataFrame, entry: str) -> DataFrame:
        found = lines.join(bounded_broadcast(changed, bound, rules), INVOICE, "left_semi")
        return found.select(*INVOICE, F.lit(entry).alias("entry"), *[c for c in columns if c not in INVOICE])

    negated = {name: (-F.col(name)).cast(posted.schema[name].dataType) for name in ("net", "tax", "gross")}
    return of_changed(posted, REVERSAL).withColumns(negated).unionByName(of_changed(replaced, POSTING))
