"""The command line lists the jobs and runs one into a Parquet result."""

import tempfile

from ledgerloom.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for name in ("posting_run", "posting_history", "lease_postings", "mapping_check", "vehicle_costs"):
        assert name in names
    assert "unmapped_code_stream" not in names


def test_runs_a_job_and_writes_its_result(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["unmapped_lease_codes", small_dir, "--output", f"{root}/shared", "--write", f"{root}/result"])
    written = spark.read.parquet(f"{root}/result")
    assert written.columns == ["batch_id", "code", "lines", "amount"]
