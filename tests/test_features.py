"""Feature coercion and scaling."""

import pytest
from flowsieve.functions.columns import numeric_or_zero
from flowsieve.plans import jobs


def test_text_coercion(spark):
    texts = ["1.5", " 2 ", "1e3", "abc", "", "NaN", "1d", None, "Infinity", "-", "-Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = [r[0] for r in df.select(numeric_or_zero("t", True, keep_infinity=True)).collect()]
    assert kept == [1.5, 2.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, float("inf"), 0.0, float("-inf")]
    dropped = [r[0] for r in df.select(numeric_or_zero("t", True, keep_infinity=False)).collect()]
    assert dropped[-3:] == [0.0, 0.0, 0.0]


def test_feature_selection(spark, small_dir):
    got = jobs.feature_selection(spark, small_dir).where("dataset = 'netflow'").orderBy("position")
    assert [r["column"] for r in got.collect()] == [
        "protocol", "l7_proto", "in_bytes", "out_bytes", "in_pkts", "out_pkts", "tcp_flags",
        "flow_duration_milliseconds", "src_to_dst_avg_throughput", "retransmitted_in_bytes",
    ]
    cic = [r["column"] for r in jobs.feature_selection(spark, small_dir).where("dataset = 'cic_flows'").collect()]
    assert not any("flag" in c for c in cic) and "flow_id" not in cic


def test_flow_features_use_baseline_range(spark, small_dir):
    stats = {r["feature"]: (r["lo"], r["hi"]) for r in jobs.minmax_fit_netflow(spark, small_dir).collect()}
    assert len(stats) == 10
    feats = jobs.flow_features(spark, small_dir)
    first = feats.first()["features"]
    assert len(first) == 10
