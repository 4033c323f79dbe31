"""Approximate reports checked against exact answers computed by brute force."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import audits


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_vehicle_estimate_within_five_percent(spark, folder):
    sf_dir = folder
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in audits.vehicles_per_cost_center(spark, sf_dir).collect()}
    est = {(r[0], r[1], r[2]): (r[3], r[4]) for r in audits.approx_distinct_vehicles(spark, sf_dir).collect()}
    assert exact.keys() == est.keys()
    for key, (vehicles, lines) in exact.items():
        got, got_lines = est[key]
        assert got_lines == lines
        assert abs(got - vehicles) <= 0.05 * vehicles, (key, got, vehicles)


def test_quantile_ranks_within_one_percent(spark, folder):
    sf_dir = folder
    from ledgerloom.functions.text import strip_code
    from ledgerloom.sources.tables import distinct_lines, read_table

    lease = distinct_lines(read_table(spark, sf_dir, "lease_lines"))
    pass_on = distinct_lines(read_table(spark, sf_dir, "pass_on_lines"))
    amounts = defaultdict(list)
    for r in lease.select(strip_code("charge_code").alias("c"), "amount").collect():
        if r["amount"] is not None:
            amounts[("lease", r["c"])].append(r["amount"])
    for r in pass_on.select(F.col("charge_code").cast("string").alias("c"), "amount").collect():
        if r["amount"] is not None:
            amounts[("pass_on", r["c"])].append(r["amount"])
    rows = audits.approx_amount_quantiles(spark, sf_dir).collect()
    assert len(rows) == len({(r["feed"], r["code"]) for r in rows})
    for r in rows:
        values = sorted(amounts.get((r["feed"], r["code"]), []))
        n = len(values)
        assert r["n"] == n
        if n == 0:
            continue
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert got in values
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, q, target, lo, hi)
