"""Hand-computed postings of a small invented fixture, posted on 2023-12-15."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.checks import UnmappedCodesError, require_mapped
from ledgerloom.plans.context import PostingContext
from tests import fixtures
from tests.compare import rows_of, same_rows

DATE = dt.date(2023, 12, 15)
N = None

EXPECTED = [
    ("lease", 1001, 1, False, "000726", "640000", 5001, "1100", "2024_01_Leie", "1100.04", "275.01", "1375.05", 1, "01.01.2024", 1),
    ("lease", 1001, 2, False, "000726", "640000", 5001, "1100", "2023_12_Leie", "-200.00", "-50.00", "-250.00", 1, N, N),
    ("lease", 1001, 3, False, "000726", "710000", 5002, "1100", "2023_12_Ferge", "83.333333", "10.00", "93.333333", 13, N, N),
    ("lease", 1001, 4, True, "000726", "779000", 5001, "0000", "2023 - 12_Ørediff", "-0.043333", "0.00", "-0.043333", 0, N, N),
    ("lease", 1002, 1, False, "000020", "640000", 5002, "1100", "2023_12_Leie", "400.00", "100.00", "500.00", 1, N, N),
    ("lease", 1002, 2, False, "000020", "750000", 5002, "0100", "2023_12_Forsikring", "300.00", "0.00", "300.00", 0, N, N),
    ("lease", 1002, 3, True, "000020", "779000", 5002, "0000", "2023 - 12_Ørediff", "100.00", "0.00", "100.00", 0, N, N),
    ("lease", 1003, 1, False, "000020", "640000", 5001, "1100", "2023_12_Leie", "0.00", "0.00", "0.00", 1, N, N),
    ("lease", 1003, 2, True, "000020", "779000", 5001, "0000", "2023 - 12_Ørediff", "100.01", "0.00", "100.01", 0, N, N),
    ("pass_on", 2001, 1, False, "000726", "710000", 5002, "1100", "2023_12_Bom", "50.00", "6.00", "56.00", 13, N, N),
    ("pass_on", 2001, 2, False, "000726", "702000", 5001, "1100", "2023_12_Vedlikehold", "440.04", "110.01", "550.05", 1, N, N),
    ("pass_on", 2001, 3, True, "000726", "779000", 5002, "0000", "2023_12_Ørediff", "-0.02", "0.00", "-0.02", 0, N, N),
    ("pass_on", 2002, 1, False, "000020", "710000", 5002, "1100", "2023_12_Bom", "75.00", "0.00", "75.00", 0, N, N),
    ("pass_on", 2002, 2, True, "000020", "779000", 5002, "0000", "2023_12_Ørediff", "0.00", "0.00", "0.00", 0, N, N),
]


def _typed(rows):
    out = []
    for r in rows:
        r = list(r)
        for i in (9, 10, 11):
            r[i] = D(r[i])
        out.append(tuple(r))
    return out


def _ctx(spark, **changes):
    return PostingContext.for_batch(fixtures.tables(spark, **changes), fixtures.BATCH, DATE)


def test_golden_postings(spark):
    postings = _ctx(spark).both_postings().drop("batch_id")
    same_rows(rows_of(postings), _typed(EXPECTED))


def test_every_invoice_balances(spark):
    postings = _ctx(spark).both_postings()
    sums = postings.groupBy("feed", "invoice_no").agg(F.sum("net").alias("net"), F.sum(F.col("is_balancing").cast("int")).alias("bal"))
    invoiced = {("lease", 1001): D("983.33"), ("lease", 1002): D("800.00"), ("lease", 1003): D("100.01"),
                ("pass_on", 2001): D("490.02"), ("pass_on", 2002): D("75.00")}
    for feed, inv, net, bal in rows_of(sums):
        assert bal == 1
        assert net == invoiced[(feed, inv)]


def test_missing_lease_code_stops_the_run(spark):
    ctx = _ctx(spark, lease_map=[r for r in fixtures.LEASE_MAP if r[0] != "Ferge"])
    with pytest.raises(UnmappedCodesError, match="lease: Ferge"):
        require_mapped(ctx.missing_codes())


def test_missing_pass_on_code_named_once(spark):
    ctx = _ctx(spark, pass_on_map=[r for r in fixtures.PASS_ON_MAP if r[0] != 2])
    with pytest.raises(UnmappedCodesError) as err:
        require_mapped(ctx.missing_codes())
    assert str(err.value).count("pass_on: 2") == 1


def test_padded_lease_code_still_matches(spark):
    lease = list(fixtures.LEASE)
    lease[2] = lease[2][:3] + ("\tLeie ",) + lease[2][4:]
    postings = _ctx(spark, lease=lease).postings("lease").drop("batch_id")
    same_rows(rows_of(postings), _typed([r for r in EXPECTED if r[0] == "lease"]))


def test_duplicate_mapping_row_multiplies_amounts(spark):
    lease_map = list(fixtures.LEASE_MAP) + [fixtures.LEASE_MAP[1]]
    rows = rows_of(_ctx(spark, lease_map=lease_map).postings("lease").drop("batch_id").where("invoice_no = 1001 AND line_no = 1"))
    assert rows[0][10] == D("300.02") and rows[0][9] == D("1200.080000")


def test_null_cost_centres_match_and_first_null_unit_wins(spark):
    lease = list(fixtures.LEASE)
    lease[7] = (None,) + lease[7][1:]
    centers = [(0, None, 5555)] + list(fixtures.COST_CENTERS) + [(5, 20, 7777)]
    centers = [(1, 10, None)] + [(r + 1, cc, u) for r, cc, u in centers]
    ctx = _ctx(spark, lease=lease, centers=centers)
    units = {r[0]: r[1] for r in rows_of(ctx.cc_map.select("cost_center", "unit"))}
    assert units[None] == 5555 and units[10] is None and units[20] == 5002
    reasons = {r[0]: r[1] for r in rows_of(ctx.rejected().select("row_no", "reason"))}
    assert reasons[2] == "no_unit" and 9 not in reasons


def test_first_line_sets_segment_of_mixed_invoice(spark):
    lease = list(fixtures.LEASE)
    lease[1] = lease[1][:9] + (11111,)
    rows = rows_of(_ctx(spark, lease=lease).postings("lease").where("invoice_no = 1001").select("line_no", "segment"))
    # Customer 11111 now owns the first line (it sorts before 99389), so every line gets 000020.
    assert {s for _, s in rows} == {"000020"}


def test_other_vat_code_keeps_amount_and_vat(spark):
    lease = list(fixtures.LEASE)
    lease[3] = lease[3][:8] + (3, 99389)
    row = rows_of(_ctx(spark, lease=lease).postings("lease").drop("batch_id").where("invoice_no = 1001 AND account = '710000'"))[0]
    assert row[9] == D("83.30") and row[10] == D("10.00") and row[12] == 0


def test_accrual_start_repeats_the_month(spark):
    from ledgerloom.functions.calendar import accrual_start

    got = spark.range(1).select(
        accrual_start(F.lit(dt.date(2024, 8, 15))).alias("a"), accrual_start(F.lit(dt.date(2024, 9, 1))).alias("b")
    ).first()
    assert (got["a"], got["b"]) == ("09.09.2024", "10.10.2024")


def test_invoice_with_every_line_dropped_posts_nothing(spark):
    lease = [r if r[2] != 1003 else (99,) + r[1:] for r in fixtures.LEASE]
    invoices = {r[0] for r in rows_of(_ctx(spark, lease=lease).postings("lease").select("invoice_no"))}
    assert invoices == {1001, 1002}


def test_same_invoice_number_in_both_feeds_kept_apart(spark):
    pass_on = [r[:6] + (1001,) + r[7:] for r in fixtures.PASS_ON]
    rows = rows_of(_ctx(spark, pass_on=pass_on).both_postings().where("invoice_no = 1001").select("feed", "is_balancing"))
    assert sorted(r for r in rows if r[1]) == [("lease", True), ("pass_on", True)]


def test_malformed_amount_fails(spark):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import NumberFormatException

    df = spark.createDataFrame([("1,5",)], "amount string")
    with pytest.raises((NumberFormatException, PySparkException, Exception)):
        df.select(F.col("amount").cast("decimal(18,2)")).collect()


def test_pass_on_postings_by_vehicle_carry_the_vehicle(spark):
    ctx = _ctx(spark)
    rows = rows_of(ctx.postings("pass_on", by_vehicle=True).drop("batch_id"))
    lines = [r for r in rows if not r[3]]
    balancing = [r for r in rows if r[3]]
    # The line without a vehicle (code 3 on invoice 2001) is left out of the vehicle groups.
    assert sorted((r[1], r[15]) for r in lines) == [(2001, "AA1"), (2001, "AA3"), (2002, "BB1")]
    assert all(r[15] is None for r in balancing) and len(balancing) == 2
    nets = {inv: sum((r[9] for r in rows if r[1] == inv), D(0)) for inv in (2001, 2002)}
    assert nets == {2001: D("450.00"), 2002: D("75.00")}
    header = ctx.postings("pass_on", by_vehicle=True).columns
    assert header[-1] == "vehicle"
