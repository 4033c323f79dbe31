"""Jobs on different source folders keep their results apart; CSV columns land under their own names."""

import os

import pytest

from ledgerloom.plans import audits, exports, history, monthly
from ledgerloom.sources.tables import read_table
from tests.compare import rows_of, same_rows
from tests.conftest import data_root

JOBS = [
    monthly.cost_center_map,
    monthly.rejected_lines,
    monthly.pass_on_postings,
    monthly.pass_on_postings_by_vehicle,
    history.posting_history,
    audits.line_validation,
    exports.workbook_export,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_second_source_leaves_the_first_result(spark, small_dir, tmp_path, job):
    link = tmp_path / "same"
    os.symlink(os.path.join(data_root(), "sf0.001"), link)
    first = job(spark, small_dir, output_dir=str(tmp_path / "out"))
    before = rows_of(first)
    assert job(spark, str(link), output_dir=str(tmp_path / "out")).count() == len(before)
    same_rows(rows_of(first), before)


def test_csv_columns_in_another_order_fail(spark, tmp_path):
    header = "charge_code,account,account_name,process,process_name,account_text,accrual"
    (tmp_path / "lease_accounts.csv").write_text(header + "\n Leie,0640,Leie bil,0100,Felles,Leie,Ja\n")
    row = read_table(spark, str(tmp_path), "lease_accounts", "csv").first()
    assert (row["charge_code"], row["account"], row["process"]) == (" Leie", "0640", "0100")
    (tmp_path / "pass_on_accounts.csv").write_text("account,charge_code,charge_desc,account_name,process,process_name,account_text\n1,2,a,b,c,d,e\n")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), "pass_on_accounts", "csv").collect()
