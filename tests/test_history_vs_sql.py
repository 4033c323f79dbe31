"""The year of postings and its reports against their reference SQL (sf0.01 tables)."""

import pytest

from ledgerloom.plans import history
from ledgerloom.plans import history_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    ("posting_history", sql.POSTING_HISTORY_SQL),
    ("alert_history", sql.ALERT_HISTORY_SQL),
    ("monthly_account_ledger", sql.MONTHLY_ACCOUNT_LEDGER_SQL),
    ("unit_costs_by_month", sql.UNIT_COSTS_BY_MONTH_SQL),
    ("unit_cost_changes", sql.UNIT_COST_CHANGES_SQL),
    ("year_to_date_unit_costs", sql.YEAR_TO_DATE_UNIT_COSTS_SQL),
    ("customer_segment_totals", sql.CUSTOMER_SEGMENT_TOTALS_SQL),
    ("recognized_unit_costs", sql.RECOGNIZED_UNIT_COSTS_SQL),
    ("restated_unit_costs", sql.RESTATED_UNIT_COSTS_SQL),
    ("posting_control_totals", sql.POSTING_CONTROL_TOTALS_SQL),
    ("posting_audit_trail", sql.POSTING_AUDIT_TRAIL_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_history_job_matches_reference_sql(spark, sf_dir, duck, name, reference):
    df = getattr(history, name)(spark, sf_dir)
    assert_matches_sql(df, duck, reference)
