"""Calibration and detection metrics: hand-derived values, laws and DuckDB statements."""

import math

import pytest

from _util import check_against_sql
from flowsieve.operators import calibration as cal
from flowsieve.plans import jobs

SCORES = [0.1, 0.2, 0.4, 0.4, 0.8, 0.9]
LABELS = [0, 0, 0, 1, 0, 1]


def _runs(spark, scores=SCORES, labels=LABELS, run_id=1):
    data = [(run_id, i, "fused", float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(data, "run_id long, row_id long, method string, score double, label int")


def test_calibration_golden(spark):
    ref = spark.createDataFrame([(0.0,), (0.0,), (1.0,), (3.0,)], "s double")
    test = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 0.5, 1.0, 3.0, 4.0)], "x double")
    got = {r["x"]: r["calibrated"] for r in cal.calibrate(test, "x", ref, "s").collect()}
    want = {-1.0: 0.0, 0.0: 0.0, 0.5: 0.510826, 1.0: 0.510826, 3.0: 0.916291, 4.0: 1.609438}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert math.copysign(1.0, got[-1.0]) == 1.0


def test_calibration_empty_reference(spark):
    ref = spark.createDataFrame([], "s double")
    test = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert [r["calibrated"] for r in cal.calibrate(test, "x", ref, "s").collect()] == [0.0, 0.0]


@pytest.mark.parametrize("job,sql", [
    (jobs.pvalue_calibrate, cal.PVALUE_CALIBRATE_SQL),
    (jobs.score_fusion_runs, cal.SCORE_FUSION_SQL),
])
def test_jobs_match_sql(spark, duck, small_dir, job, sql):
    check_against_sql(job(spark, small_dir), duck, sql)


def test_burst_method_runs_consistent(spark, small_dir):
    rows = jobs.burst_method_runs(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert 0 <= r["auroc"] <= 1 and 0 <= r["aupr"] <= 1
        assert 0 <= r["percentile"] <= 100
