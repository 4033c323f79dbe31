"""Audits over every workbook against their reference SQL (sf0.01 tables)."""

import pytest

from ledgerloom.plans import audits
from ledgerloom.plans import audits_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (name.lower()[: -len("_SQL")], getattr(sql, name))
    for name in dir(sql)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_reference_sql(spark, sf_dir, duck, name, reference):
    df = getattr(audits, name)(spark, sf_dir)
    assert_matches_sql(df, duck, reference)
