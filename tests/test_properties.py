"""Properties of the posting rules over generated invoice lines (all values made up)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.plans.context import PostingContext
from tests import fixtures
from tests.compare import rows_of, same_rows

DATE = dt.date(2023, 12, 15)
CODES = ["Leie", " Leie", "Adm", "Ferge", "Forsikring", "Ukjent"]
PERIODS = ["20240101", "20231201", "202402", None, "2024-01"]

line = st.tuples(
    st.sampled_from([10, 20, 30, 99, None]),
    st.sampled_from(["AA1", "BB2", None]),
    st.sampled_from([1001, 1002, 1003]),
    st.sampled_from(CODES),
    st.sampled_from(PERIODS),
    st.integers(-50000, 50000).map(lambda c: str(D(c) / 100)),
    st.integers(0, 20000).map(lambda c: str(D(c) / 100)),
    st.just("0.00"),
    st.sampled_from([0, 2, 3, 4]),
    st.sampled_from([99389, 11111]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _ctx(spark, lease):
    # Unique mapping keys: the Adm row is left out so no stripped key repeats.
    lease_map = [r for r in fixtures.LEASE_MAP if r[0] != "Adm"]
    return PostingContext.for_batch(fixtures.tables(spark, lease=lease, lease_map=lease_map), fixtures.BATCH, DATE)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_invoices_balance_and_amounts_are_kept(spark, lease):
    ctx = _ctx(spark, lease)
    postings = rows_of(ctx.postings("lease").drop("batch_id"))
    by_invoice = defaultdict(list)
    for r in postings:
        by_invoice[r[1]].append(r)
        assert r[11] == r[9] + r[10]  # gross = net + tax
    for rows in by_invoice.values():
        rows.sort(key=lambda r: r[2])
        assert [r[2] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[3] for r in rows] == [False] * (len(rows) - 1) + [True]
        assert len({r[4] for r in rows}) == 1
    posted_amount = sum((r[9] for r in postings), D(0))
    rejected = rows_of(ctx.rejected().where(F.col("feed") == "lease").select("amount"))
    rejected_amount = sum((r[0] for r in rejected if r[0] is not None), D(0))
    assert posted_amount + rejected_amount == sum(D(x[5]) for x in lease)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25), st.randoms(use_true_random=False), st.integers(1, 6))
def test_row_order_and_partitions_do_not_matter(spark, lease, rnd, parts):
    expected = rows_of(_ctx(spark, lease).postings("lease"))
    shuffled = list(lease)
    rnd.shuffle(shuffled)
    # Row numbers follow the new order, but copies and groups do not depend on them.
    ctx = _ctx(spark, shuffled)
    ctx.tables = ctx.tables.__class__(
        lease_lines=ctx.tables.lease_lines.repartition(parts),
        pass_on_lines=ctx.tables.pass_on_lines,
        cost_center_source=ctx.tables.cost_center_source,
        lease_accounts=ctx.tables.lease_accounts,
        pass_on_accounts=ctx.tables.pass_on_accounts,
    )
    same_rows(rows_of(ctx.postings("lease")), expected)


def test_copies_count_once(spark):
    lease = list(fixtures.LEASE)
    tables = fixtures.tables(spark, lease=lease)
    doubled = tables.lease_lines.unionByName(tables.lease_lines)
    ctx = PostingContext.for_batch(
        tables.__class__(doubled, tables.pass_on_lines, tables.cost_center_source, tables.lease_accounts, tables.pass_on_accounts),
        fixtures.BATCH,
        DATE,
    )
    once = PostingContext.for_batch(tables, fixtures.BATCH, DATE)
    same_rows(rows_of(ctx.both_postings()), rows_of(once.both_postings()))
    same_rows(rows_of(ctx.rejected()), rows_of(once.rejected()))


