"""A posting context: which batches are posted, with which posting date, map and mappings.

``PostingContext.latest`` posts the latest batch with one posting date; ``PostingContext.every``
posts every batch at once, each with the posting date named by its batch and its own
cost-centre sheet as map.  Both run the same operators: ``batch_id`` is a key throughout, so a
year of workbooks is one Spark job rather than twelve.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import batch_posting_date
from ledgerloom.operators.checks import mapping_check, rejected_lines, with_reject_reason
from ledgerloom.operators.feeds import LEASE, LEASE_FEED, PASS_ON, PASS_ON_BY_VEHICLE_FEED, PASS_ON_FEED, FeedSpec
from ledgerloom.operators.joins import bounded_broadcast, row_bound
from ledgerloom.operators.large_invoices import numbered_by_size
from ledgerloom.operators.lookups import attach_units, cost_center_map
from ledgerloom.operators.postings import numbered_groups, posting_lines
from ledgerloom.operators.strict import strict_problems
from ledgerloom.operators.totals import account_groups
from ledgerloom.rules import DEFAULT_RULES, PostingRules
from ledgerloom.session import cut_lineage
from ledgerloom.sources.batches import latest_batch_name
from ledgerloom.sources.tables import LandedTables, distinct_lines, repeated_runs


def posting_date_of(batch_id: str, day: int = 15) -> dt.date:
    """Posting date named by a batch: the given day of its ``yyyy-MM`` month."""
    try:
        return dt.date(int(batch_id[0:4]), int(batch_id[5:7]), day)
    except ValueError as exc:
        raise ValueError(
            f"batch {batch_id!r} does not start with yyyy-MM; pass posting_date explicitly"
        ) from exc


# Line columns each step reads; de-duplication keeps only these, so only they are shuffled.
POSTING_INPUTS = {
    LEASE: ["cost_center", "invoice_no", "charge_code", "period", "amount", "vat", "vat_code", "customer_no"],
    PASS_ON: ["cost_center", "customer_no", "charge_code", "amount", "vat_code", "invoice_no", "vat"],
}
REJECT_INPUTS = ["cost_center", "invoice_no", "charge_code", "vat_code", "customer_no", "amount", "vat"]


@dataclass
class PostingContext:
    tables: LandedTables
    batch_id: str | None = None
    posting_date: dt.date | None = None
    rules: PostingRules = DEFAULT_RULES
    stored_map: DataFrame | None = None
    # Whether landed rows may repeat; lines chosen from them by an earlier step no longer do.
    rows_repeat: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def latest(
        cls,
        spark: SparkSession,
        tables_dir: str,
        posting_date: dt.date | str | None = None,
        rules: PostingRules = DEFAULT_RULES,
    ) -> "PostingContext":
        tables = LandedTables.load(spark, tables_dir)
        batch = latest_batch_name(tables.data_files)
        return cls.for_batch(tables, batch, posting_date, rules)

    @classmethod
    def for_batch(cls, tables: LandedTables, batch: str, posting_date=None, rules=DEFAULT_RULES) -> "PostingContext":
        if isinstance(posting_date, str):
            posting_date = dt.date.fromisoformat(posting_date)
        date = posting_date or posting_date_of(batch, rules.posting_day)
        return cls(tables.for_batch(batch), batch, date, rules)

    @classmethod
    def every(cls, spark: SparkSession, tables_dir: str, rules: PostingRules = DEFAULT_RULES) -> "PostingContext":
        return cls(LandedTables.load(spark, tables_dir), None, None, rules)

    def without_batches(self, failed: DataFrame) -> "PostingContext":
        """The same context less the batches and feeds in ``failed``, a stored table.  Its rows are
        counted, so the filter is a broadcast and lines needn't be shuffled by batch."""
        bound = row_bound(failed)

        def less(lines: DataFrame, feed: str) -> DataFrame:
            names = failed.where(F.col("feed") == feed).select("batch_id").distinct()
            return lines.join(bounded_broadcast(names, bound, self.rules), "batch_id", "left_anti")

        kept = replace(
            self.tables,
            lease_lines=less(self.tables.lease_lines, LEASE),
            pass_on_lines=less(self.tables.pass_on_lines, PASS_ON),
        )
        fewer = replace(self, tables=kept, _cache={})
        # Leaving lines out keeps every bound true, so they are not counted again.
        fewer._bounds = self._bounds
        return fewer

    # -- dates ------------------------------------------------------------------------------
    @property
    def date_col(self) -> Column:
        if self.posting_date is not None:
            return F.lit(self.posting_date)
        return batch_posting_date("batch_id", self.rules.posting_day)

    # -- inputs -----------------------------------------------------------------------------
    def lines(self, feed: str, columns: list[str] | None = None) -> DataFrame:
        raw = self.tables.lease_lines if feed == LEASE else self.tables.pass_on_lines
        if self.rows_repeat:
            return distinct_lines(raw, columns, self._repeated[feed] if self.batch_id is None else None)
        return raw.select("batch_id", "row_no", *columns) if columns else raw

    def accounts(self, feed: str) -> DataFrame:
        return self.tables.lease_accounts if feed == LEASE else self.tables.pass_on_accounts

    @cached_property
    def _repeated(self) -> dict[str, DataFrame | None]:
        """Where the lines of each feed hold copies, stored; None where that is too much to broadcast.  A
        year has so many lines that comparing all of them costs more than finding the few copies first."""
        feeds = {LEASE: self.tables.lease_lines, PASS_ON: self.tables.pass_on_lines}
        runs = [repeated_runs(lines).withColumn("feed", F.lit(feed)) for feed, lines in feeds.items()]
        runs = cut_lineage(runs[0].unionByName(runs[1]))
        if row_bound(runs) > self.rules.max_broadcast_rows:
            return dict.fromkeys(feeds)
        return {feed: F.broadcast(runs.where(F.col("feed") == feed).select("_run")) for feed in feeds}

    @cached_property
    def _bounds(self) -> dict[str, int]:
        """Row counts of the sources, in one job: the cost-centre sheet rows bound the map, the
        mapping rows the account lookups, and the lines of a feed its largest invoice."""
        source = self.stored_map if self.stored_map is not None else self.tables.cost_center_source
        sources = {
            "map": source,
            LEASE: self.tables.lease_accounts,
            PASS_ON: self.tables.pass_on_accounts,
            f"{LEASE}_lines": self.tables.lease_lines,
            f"{PASS_ON}_lines": self.tables.pass_on_lines,
        }
        named = [rows.select(F.lit(name).alias("k")) for name, rows in sources.items()]
        found = {r["k"]: r["count"] for r in reduce(DataFrame.unionByName, named).groupBy("k").count().collect()}
        return {name: found.get(name, 0) for name in sources}

    def accounts_bound(self, feed: str) -> int:
        return self._bounds[feed]

    @property
    def map_bound(self) -> int:
        return self._bounds["map"]

    @property
    def cc_map(self) -> DataFrame:
        if self.stored_map is not None:
            return self.stored_map
        return cost_center_map(self.tables.cost_center_source)

    def lines_with_units(self, feed: str, columns: list[str] | None = None) -> DataFrame:
        return attach_units(self.lines(feed, columns), self.cc_map, self.map_bound, self.rules)

    def checked_lines(self, feed: str, columns: list[str]) -> DataFrame:
        """Lines with their unit and the ``reason`` that keeps them from being posted, null if none does."""
        lines = self.lines_with_units(feed, columns)
        return with_reject_reason(feed, lines, self.accounts(feed), self.accounts_bound(feed), self.rules)

    def of_lines(self, lines: dict[str, DataFrame]) -> "PostingContext":
        """The same context for other lines of each feed, none of them repeated."""
        tables = replace(self.tables, lease_lines=lines[LEASE], pass_on_lines=lines[PASS_ON])
        return replace(self, tables=tables, rows_repeat=False, _cache={})

    # -- posting ----------------------------------------------------------------------------
    def spec(self, feed: str, by_vehicle: bool = False) -> FeedSpec:
        if feed == LEASE:
            return LEASE_FEED
        return PASS_ON_BY_VEHICLE_FEED if by_vehicle else PASS_ON_FEED

    def groups(self, feed: str, by_vehicle: bool = False) -> DataFrame:
        spec = self.spec(feed, by_vehicle)
        return account_groups(
            spec,
            self.lines_with_units(feed, POSTING_INPUTS[feed] + (["vehicle"] if by_vehicle else [])),
            self.accounts(feed),
            self.date_col,
            self.accounts_bound(feed),
            self.rules,
        )

    def numbered(self, feed: str, by_vehicle: bool = False) -> DataFrame:
        groups, spec = self.groups(feed, by_vehicle), self.spec(feed, by_vehicle)
        if self._bounds[f"{feed}_lines"] <= self.rules.max_invoice_rows:
            return numbered_groups(groups, spec, self.rules)
        lines = self.tables.lease_lines if feed == LEASE else self.tables.pass_on_lines
        return numbered_by_size(groups, lines, spec, self.rules)

    def postings(self, feed: str, by_vehicle: bool = False) -> DataFrame:
        spec = self.spec(feed, by_vehicle)
        return posting_lines(self.numbered(feed, by_vehicle), spec, self.date_col, self.rules)

    def both_postings(self) -> DataFrame:
        return self.postings(LEASE).unionByName(self.postings(PASS_ON))

    # -- checks -----------------------------------------------------------------------------
    def missing_codes(self) -> DataFrame:
        """Distinct missing codes per batch and feed.  Copies of a line carry the same code, so
        the raw lines are checked without removing copies first."""
        return mapping_check(
            self.tables.lease_lines.select("batch_id", "charge_code"),
            self.tables.pass_on_lines.select("batch_id", "charge_code"),
            self.accounts(LEASE),
            self.accounts(PASS_ON),
            self.accounts_bound(LEASE),
            self.accounts_bound(PASS_ON),
            self.rules,
        )

    def strict_problems(self, by_vehicle: bool = False) -> DataFrame:
        """What strict posting refuses, in every batch of this context."""
        needed = ["invoice_no", "customer_no", "charge_code", "amount"]
        return strict_problems(
            self.lines(LEASE, needed),
            self.lines(PASS_ON, needed),
            self.rejected(by_vehicle),
            self.accounts(LEASE),
            self.accounts(PASS_ON),
        )

    def rejected(self, by_vehicle: bool = False) -> DataFrame:
        """Lines of both feeds that reach no posting; ``by_vehicle`` for pass-on postings split so."""
        found = [
            rejected_lines(
                feed,
                self.lines_with_units(feed, REJECT_INPUTS + (["vehicle"] if split else [])),
                self.accounts(feed),
                self.accounts_bound(feed),
                self.rules,
                split,
            )
            for feed, split in ((LEASE, False), (PASS_ON, by_vehicle))
        ]
        return found[0].unionByName(found[1])

