"""Each monthly job against its reference SQL, on the latest batch of the sf0.01 tables."""

import pytest

from ledgerloom.plans import monthly
from ledgerloom.plans import monthly_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("latest_batch", sql.LATEST_BATCH_SQL),
    ("cost_center_map", sql.COST_CENTER_MAP_SQL),
    ("lease_lines_with_units", sql.LEASE_LINES_WITH_UNITS_SQL),
    ("pass_on_lines_with_units", sql.PASS_ON_LINES_WITH_UNITS_SQL),
    ("lease_lines_with_accounts", sql.LEASE_LINES_WITH_ACCOUNTS_SQL),
    ("pass_on_lines_with_accounts", sql.PASS_ON_LINES_WITH_ACCOUNTS_SQL),
    ("normalized_lease_accounts", sql.NORMALIZED_LEASE_ACCOUNTS_SQL),
    ("lease_charge_totals", sql.LEASE_CHARGE_TOTALS_SQL),
    ("lease_account_totals", sql.LEASE_ACCOUNT_TOTALS_SQL),
    ("pass_on_charge_totals", sql.PASS_ON_CHARGE_TOTALS_SQL),
    ("pass_on_vehicle_totals", sql.PASS_ON_VEHICLE_TOTALS_SQL),
    ("pass_on_account_totals", sql.PASS_ON_ACCOUNT_TOTALS_SQL),
    ("mapping_check", sql.MAPPING_CHECK_SQL),
    ("rejected_lines", sql.REJECTED_LINES_SQL),
    ("lease_postings", sql.LEASE_POSTINGS_SQL),
    ("pass_on_postings", sql.PASS_ON_POSTINGS_SQL),
    ("pass_on_postings_by_vehicle", sql.PASS_ON_POSTINGS_BY_VEHICLE_SQL),
    ("posting_run", sql.POSTING_RUN_SQL),
    ("postings_write", sql.POSTING_RUN_SQL),
    ("balancing_lines", sql.BALANCING_LINES_SQL),
    ("rounding_alerts", sql.ROUNDING_ALERTS_SQL),
    ("invoice_reconciliation", sql.INVOICE_RECONCILIATION_SQL),
    ("invoice_heads", sql.INVOICE_HEADS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, duck, name, reference):
    df = getattr(monthly, name)(spark, sf_dir)
    assert_matches_sql(df, duck, reference)
