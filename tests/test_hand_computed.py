"""Expected rows worked out by hand from small invented tables."""

from decimal import Decimal as D

import pytest

from ledgerloom.operators import quality
from ledgerloom.operators.anomalies import keyed_lines, line_amount_anomalies
from ledgerloom.operators.checks import UnmappedCodesError, require_mapped
from ledgerloom.operators.feeds import LEASE, PASS_ON
from ledgerloom.operators.strict import StrictPostingError, require_no_problems
from ledgerloom.operators.totals import (
    lease_account_totals,
    lease_charge_totals,
    pass_on_account_totals,
    pass_on_charge_totals,
)
from ledgerloom.plans.context import PostingContext
from ledgerloom.schemas import LEASE_LINES, PASS_ON_LINES
from ledgerloom.sources.mapping import read_mapping_csv
from tests import fixtures
from tests.compare import rows_of, same_rows


def context(spark, **changes):
    return PostingContext.for_batch(fixtures.tables(spark, **changes), fixtures.BATCH)


def test_strict_posting_names_every_problem(spark):
    lease = [*fixtures.LEASE, (10, "CC1", 1003, "Ferge", "20231201-20231231", "5.00", "0.00", "5.00", 2, 22222)]
    lease_map = [*fixtures.LEASE_MAP, ("Ferge\t", "710001", "Ferge", "1100", "Transport", "Ferge", "Nei")]
    ctx = context(spark, lease=lease, lease_map=lease_map)
    expected = [
        (fixtures.BATCH, LEASE, "dropped_lines", "no_unit", 1, D("500.00")),
        (fixtures.BATCH, LEASE, "repeated_key", "Ferge", 2, D("88.30")),
        (fixtures.BATCH, LEASE, "mixed_customers", "1003", 2, D("105.01")),
    ]
    same_rows(rows_of(ctx.strict_problems()), expected)
    without_vehicle = (fixtures.BATCH, PASS_ON, "dropped_lines", "null_key", 1, D("40.02"))
    same_rows(rows_of(ctx.strict_problems(by_vehicle=True)), [*expected, without_vehicle])
    with pytest.raises(StrictPostingError, match="(?s)no_unit.*1003.*Ferge"):
        require_no_problems(ctx.strict_problems())
    require_no_problems(ctx.strict_problems().limit(0))


def test_posted_and_rejected_amounts_add_up_to_the_input_by_vehicle(spark):
    ctx = context(spark)
    posted = sum(r["net"] for r in ctx.postings(PASS_ON, by_vehicle=True).collect())
    rejected = sum(r["amount"] for r in ctx.rejected(by_vehicle=True).where("feed = 'pass_on'").collect())
    assert posted + rejected == sum(D(row[4]) for row in fixtures.PASS_ON)


def test_account_groups_equal_the_staged_totals(spark):
    ctx = context(spark)
    lease = lease_account_totals(lease_charge_totals(ctx.lines_with_units(LEASE), ctx.date_col), ctx.accounts(LEASE))
    same_rows(rows_of(ctx.groups(LEASE).select(*lease.columns)), rows_of(lease))
    for split in (False, True):
        staged = pass_on_account_totals(pass_on_charge_totals(ctx.lines_with_units(PASS_ON), split), ctx.accounts(PASS_ON), split)
        same_rows(rows_of(ctx.groups(PASS_ON, split).select(*staged.columns)), rows_of(staged))


def test_every_missing_code_is_named(spark):
    missing = spark.range(12_000).selectExpr("'lease' AS feed", "concat('code ', id) AS code")
    with pytest.raises(UnmappedCodesError) as error:
        require_mapped(missing)
    assert len(str(error.value).splitlines()) == 12_001


def lease_row(batch, row, vehicle, amount, invoice=1, code="Leie"):
    return (f"2024-{batch:02}.xlsm", row, 1, vehicle, invoice, code, "202401", D(amount), D(0), D(amount), 2, 1)


def test_lines_sent_again_are_found_however_common(spark):
    rows = [lease_row(1, 1, "A", 5), lease_row(2, 1, "A", 5), lease_row(3, 1, "A", 5), lease_row(3, 2, "B", 5), lease_row(3, 3, None, 1), lease_row(4, 9, None, 1)]
    rows += [lease_row(2, row, "A", 5) for row in range(10, 60)]
    found = rows_of(quality.resent_invoice_lines(spark.createDataFrame(rows, LEASE_LINES)))
    expected = [("2024-02.xlsm", row, 1, "2024-01.xlsm", D(5)) for row in (1, *range(10, 60))]
    same_rows(found, [*expected, ("2024-03.xlsm", 1, 1, "2024-01.xlsm", D(5)), ("2024-04.xlsm", 9, 1, "2024-03.xlsm", D(1))])


def test_an_extreme_amount_on_a_new_vehicle_is_flagged(spark):
    usual = [lease_row(month, row, f"V{row}", 1000 + row) for month in (1, 2, 3) for row in range(20)]
    new = [lease_row(4, 100, "NEW", 90_000), lease_row(4, 101, None, 80_000), lease_row(4, 102, "NEW", 1005)]
    lines = keyed_lines(spark.createDataFrame(usual + new, LEASE_LINES), spark.createDataFrame([], PASS_ON_LINES))
    assert sorted(r.row_no for r in line_amount_anomalies(lines).collect()) == [100, 101]


def test_mapping_files_keep_quotes_and_refuse_other_column_orders(spark, tmp_path):
    header = "charge_code,account,account_name,process,process_name,account_text,accrual\n"
    (tmp_path / "good.csv").write_text(header + '"Leie ""stor"" bil",0640,a,0100,p,t,Ja\n')
    row = read_mapping_csv(spark, f"{tmp_path}/good.csv", "lease_accounts").first()
    assert (row.charge_code, row.account, row.process) == ('Leie "stor" bil', "0640", "0100")
    (tmp_path / "other.csv").write_text(header.replace("charge_code,account,", "account,charge_code,") + "0640,Leie,a,0100,p,t,Ja\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_mapping_csv(spark, f"{tmp_path}/other.csv", "lease_accounts").collect()


def test_a_session_without_a_shared_folder_gets_a_clear_error(monkeypatch, spark):
    from ledgerloom import session

    monkeypatch.setattr(session, "_setting", lambda *_: None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda _: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)
