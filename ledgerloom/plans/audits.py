"""Checks and statistics over every landed workbook, for the people who own the data.

They read all batches (not just the latest), count every landed sheet row once and never stop a
run; they report what the posting would silently drop, double or misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import fleet, quality
from ledgerloom.operators.checks import (
    flag_mapped,
    unmapped_lease_codes as unmapped_lease_sums,
    unmapped_pass_on_codes as unmapped_pass_on_sums,
)
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.joins import row_bound
from ledgerloom.operators.lookups import cost_center_map as build_cost_center_map
from ledgerloom.operators.map_history import cost_center_map_history as build_history, merge_map_into_history
from ledgerloom.plans.context import PostingContext
from ledgerloom.session import cut_lineage, source_state_path
from ledgerloom.sinks.tables import read_or_empty, store_and_read
from ledgerloom.sources.tables import LandedTables, distinct_lines, read_table


def _tables(spark: SparkSession, tables_dir: str) -> LandedTables:
    return LandedTables.load(spark, tables_dir)


def _lease(t: LandedTables, *columns: str) -> DataFrame:
    """Distinct lease sheet rows, keeping only ``columns`` (all when none are named)."""
    return distinct_lines(t.lease_lines, list(columns) or None)


def _pass_on(t: LandedTables, *columns: str) -> DataFrame:
    return distinct_lines(t.pass_on_lines, list(columns) or None)


# -- plain projections --------------------------------------------------------------------------
def normalized_lease_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lease row (repeats kept) with its charge code stripped of surrounding white space."""
    from ledgerloom.functions.text import strip_code

    lines = read_table(spark, tables_dir, "lease_lines")
    return lines.withColumn("charge_code", strip_code("charge_code"))


def normalized_pass_on_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pass-on row, unchanged: pass-on codes are numbers and are never stripped."""
    return read_table(spark, tables_dir, "pass_on_lines")


# -- landing and copies ---------------------------------------------------------------------------
def landed_row_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.landed_row_repeats(
        {
            "lease_lines": t.lease_lines,
            "pass_on_lines": t.pass_on_lines,
            "cost_center_source": t.cost_center_source,
        }
    )


def resent_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lease(_tables(spark, tables_dir), *quality.LEASE_CONTENT)
    return quality.resent_invoice_lines(lines)


def invoice_batch_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.invoice_batch_spread(_lease(t, "invoice_no"), _pass_on(t, "invoice_no"))


# -- periods and amounts --------------------------------------------------------------------------
def late_billed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_billed_lines(_lease(_tables(spark, tables_dir), "period", "amount"))


def period_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.period_format_issues(_lease(_tables(spark, tables_dir), "period"))


def prepaid_lease_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.prepaid_lease_lines(
        _lease(_tables(spark, tables_dir), "invoice_no", "charge_code", "period", "amount")
    )


def amount_vat_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.amount_vat_mismatches(
        _lease(_tables(spark, tables_dir), "amount", "vat", "amount_incl_vat", "vat_code")
    )


def vat_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("vat_code", "amount", "vat")
    return quality.vat_code_summary(_lease(t, *cols), _pass_on(t, *cols))


def zero_vat_taxed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("invoice_no", "vat_code", "vat", "amount")
    return quality.zero_vat_taxed_lines(_lease(t, *cols), _pass_on(t, *cols))


def mixed_customer_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("invoice_no", "customer_no")
    return quality.mixed_customer_invoices(_lease(t, *cols), _pass_on(t, *cols))


def strict_posting_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that strict posting refuses, in each workbook and feed."""
    return PostingContext.every(spark, tables_dir).strict_problems()


# -- mappings and codes ---------------------------------------------------------------------------
def mapping_fanout_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.mapping_fanout_codes(t.lease_accounts, t.pass_on_accounts)


def unmapped_lease_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return unmapped_lease_sums(_lease(t, "charge_code", "amount"), t.lease_accounts, row_bound(t.lease_accounts))


def unmapped_pass_on_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return unmapped_pass_on_sums(
        _pass_on(t, "charge_code", "amount"), t.pass_on_accounts, row_bound(t.pass_on_accounts)
    )


def charge_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.charge_code_usage(
        _lease(t, "charge_code", "amount"),
        _pass_on(t, "charge_code", "amount"),
        t.lease_accounts,
        t.pass_on_accounts,
        row_bound(t.lease_accounts),
        row_bound(t.pass_on_accounts),
    )


# -- cost centres ---------------------------------------------------------------------------------
def cost_center_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cost_center_conflicts(distinct_lines(_tables(spark, tables_dir).cost_center_source))


def unmapped_cost_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.unmapped_cost_centers(
        {LEASE: _lease(t, "cost_center", "amount"), PASS_ON: _pass_on(t, "cost_center", "amount")},
        build_cost_center_map(t.cost_center_source),
        row_bound(t.cost_center_source),
    )


def cost_center_map_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dated history of every cost centre's unit, kept as stored snapshots.

    The first run builds the history of all workbooks in one job.  A newer workbook's map is then
    merged into the latest snapshot, closing rows whose unit changed.  If several workbooks are new, or
    one sorts before others or has gained rows since, the history is built anew.  Snapshots are small
    (one row per cost centre and unit period) and are never rewritten in place.
    """
    out = source_state_path(spark, "cost_center_map_history", tables_dir, output_dir)
    source = _tables(spark, tables_dir).cost_center_source
    maps = build_cost_center_map(source)
    merged = read_or_empty(spark, f"{out}/merged", "snapshot int, batch_id string, rows long")
    latest, newest = merged.agg(F.coalesce(F.max("snapshot"), F.lit(0)), F.max("batch_id")).first()
    sizes = source.groupBy("batch_id").agg(F.count_distinct("row_no").alias("rows"))
    batches = cut_lineage(sizes.join(merged.select("batch_id", "rows"), ["batch_id", "rows"], "left_anti"))
    arrived, oldest = batches.agg(F.count("*"), F.min("batch_id")).first()
    if arrived or not latest:
        if arrived == 1 and newest is not None and oldest > newest:
            stored = spark.read.parquet(f"{out}/snapshot={latest}")
            history = merge_map_into_history(stored, maps.where(F.col("batch_id") == oldest), oldest, newest)
        else:
            history = build_history(maps)
        latest += 1
        history.write.mode("overwrite").parquet(f"{out}/snapshot={latest}")
        names = batches.select(F.lit(latest).alias("snapshot"), "batch_id", "rows")
        names.coalesce(1).write.mode("append").parquet(f"{out}/merged")
    cols = ["cost_center", "valid_from", "valid_to", "unit", "current"]
    return spark.read.parquet(f"{out}/snapshot={latest}").select(*cols)


def line_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every failing check of every landed line; the failing lines are stored as a quarantine."""
    out = source_state_path(spark, "line_validation", tables_dir, output_dir)
    ctx = PostingContext.every(spark, tables_dir)
    checks = None
    for feed in (LEASE, PASS_ON):
        lines = flag_mapped(feed, ctx.lines_with_units(feed), ctx.accounts(feed), ctx.accounts_bound(feed))
        part = quality.line_validation(feed, lines, ~F.col("mapped"))
        checks = part if checks is None else checks.unionByName(part)
    return store_and_read(checks, f"{out}/quarantine")


# -- vehicles and prices --------------------------------------------------------------------------
def vehicles_per_cost_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("cost_center", "vehicle", "amount")
    return fleet.vehicles_per_cost_center(_lease(t, *cols), _pass_on(t, *cols))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("cost_center", "vehicle", "amount")
    return fleet.approx_distinct_vehicles(_lease(t, *cols), _pass_on(t, *cols))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("charge_code", "amount")
    return fleet.approx_amount_quantiles(_lease(t, *cols), _pass_on(t, *cols))


def vehicle_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cols = ("cost_center", "vehicle", "amount")
    return fleet.vehicle_costs(_lease(t, *cols), _pass_on(t, *cols))


def top_vehicles_by_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.top_vehicles_by_cost(vehicle_costs(spark, tables_dir))


# -- learned checks -------------------------------------------------------------------------------
def charge_account_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmapped codes of every workbook with a suggested account learned from the mappings."""
    from ledgerloom.operators.suggestions import charge_account_suggestions as suggest

    t = _tables(spark, tables_dir)
    return suggest(
        _lease(t, "charge_code", "amount"),
        _pass_on(t, "charge_code", "amount"),
        t.lease_accounts,
        t.pass_on_accounts,
        row_bound(t.lease_accounts),
        row_bound(t.pass_on_accounts),
    )


def line_amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose amount is unusual for their code and vehicle given earlier workbooks."""
    from ledgerloom.operators.anomalies import keyed_lines, line_amount_anomalies as flag

    t = _tables(spark, tables_dir)
    cols = ("invoice_no", "charge_code", "vehicle", "amount")
    return flag(keyed_lines(_lease(t, *cols), _pass_on(t, *cols)))
