"""Plan shape of the posting path: JVM-only, filters at the scan, few shuffles."""

from ledgerloom.plans.context import PostingContext


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, node: str) -> int:
    return sum(1 for line in plan.splitlines() if line.strip().lstrip(":+- ").startswith(node))


def test_postings_run_without_python_and_with_few_shuffles(spark, sf_dir):
    ctx = PostingContext.latest(spark, sf_dir)
    for feed in ("lease", "pass_on"):
        plan = _plan(ctx.postings(feed))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
            assert python_node not in plan
        # Three on the lines (copy removal, group sums, invoice window) and one on the
        # cost-centre sheet before its map is broadcast.
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert len(exchanges) == 4, plan
        assert sum("cost_center" in e and "row_no" not in e for e in exchanges) == 1
        assert "BroadcastHashJoin" in plan


def test_latest_batch_filter_reaches_the_scan(spark, sf_dir):
    ctx = PostingContext.latest(spark, sf_dir)
    plan = _plan(ctx.postings("lease"))
    assert f"EqualTo(batch_id,{ctx.batch_id})" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    ctx = PostingContext.latest(spark, sf_dir)
    plan = _plan(ctx.postings("lease"))
    lease_scan = [line for line in plan.splitlines() if "lease_lines" in line and "ReadSchema" in line]
    assert lease_scan and all("vehicle" not in line and "amount_incl_vat" not in line for line in lease_scan)
