"""A run whose latest batch has an unmapped code stops before writing anything."""

import os
import tempfile

import pytest

from ledgerloom.operators.checks import UnmappedCodesError
from ledgerloom.plans import monthly
from ledgerloom.session import source_state_path


@pytest.mark.parametrize("job", ["lease_postings", "posting_run"])
def test_unmapped_code_stops_the_run_before_any_write(spark, job):
    # The odd tables' latest batch carries a lease code the mapping lacks.
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(UnmappedCodesError):
        getattr(monthly, job)(spark, odd, output_dir=out)
    assert os.listdir(out) == []


def test_pass_on_run_is_not_stopped_by_lease_codes(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    postings = monthly.pass_on_postings(spark, odd, output_dir=out)
    assert postings.count() > 0
    stored = os.listdir(source_state_path(spark, "pass_on_postings", odd, out))
    assert sorted(stored) == ["cost_center_map", "postings", "rejected_lines", "rounding_alerts"]
