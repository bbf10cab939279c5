"""Physical plans: pushdown, pruning, and no unpartitioned work on flow-sized input."""

from flowsieve.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.clean_edges(spark, small_dir))
    assert "PushedFilters" in plan and "LessThanOrEqual(timestamp,144)" in plan


def test_burst_scan_reads_only_role_columns(spark, small_dir):
    plan = _plan(jobs.burst_scores(spark, small_dir))
    for line in plan.splitlines():
        if "ReadSchema" in line and "netflow" in line:
            assert "in_bytes" not in line and "attack" not in line


def test_no_cartesian_product(spark, small_dir):
    for job in (jobs.burst_anomalies_netflow, jobs.detection_metrics, jobs.prepare_baseline_cic):
        assert "CartesianProduct" not in _plan(job(spark, small_dir))
