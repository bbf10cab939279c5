"""Baseline selection: hand-derived cases and DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from _util import check_against_sql
from flowsieve.operators import baseline as bl
from flowsieve.plans import baseline as plan
from flowsieve.plans import jobs

# Edge -> (benign ticks, attack ticks), made up for the test.
CASES = {
    "A": ([1, 2, 3, 4, 5, 100], []),
    "B": ([1, 2, 3, 4, 5], [140]),
    "C": ([1, 1, 2, 3, 4, 60], []),
    "D": ([1, 2, 3, 4, 50], [145]),
}


def _rows(spark):
    data = []
    for edge, (benign, attacks) in CASES.items():
        data += [(edge, t, 0) for t in benign] + [(edge, t, 1) for t in attacks]
    return spark.createDataFrame(data, "edge string, tick long, label int")


def _selected(spark, cut_off):
    cands = bl.baseline_window(_rows(spark), "tick", 144)
    rows = bl.select_baseline(cands, "edge", "tick", "label", cut_off, 5)
    return {r["edge"]: r["n"] for r in rows.groupBy("edge").agg(F.count("*").alias("n")).collect()}


def test_golden_cut_offs(spark):
    assert _selected(spark, 1.0) == {"A": 6, "C": 6, "D": 5}
    assert _selected(spark, 0.5) == {"A": 5, "D": 5}
    assert _selected(spark, 0.04) == {}


def test_steps_compose_to_the_same_rows(spark):
    cands = bl.baseline_window(_rows(spark), "tick", 144)
    clean = bl.clean_edges(cands, "edge", "tick", "label")
    early = bl.early_cutoff(clean, "tick", 0.5)
    counts = {r["edge"]: r["n_ticks"] for r in bl.edge_active_ticks(early, "edge", "tick").collect()}
    assert counts == {"A": 5, "C": 4, "D": 5}
    rec = bl.recurrent_edges(early, "edge", "tick", 5)
    assert sorted(r["edge"] for r in rec.collect()) == ["A"] * 5 + ["D"] * 5


def test_benign_share(spark):
    share = bl.benign_share(_rows(spark), "label").first()["benign_pct"]
    assert share == pytest.approx(91.666667, abs=1e-6)


def test_sizes_by_cutoff_match_selection(spark):
    hist = bl.edge_tick_histogram(bl.baseline_window(_rows(spark), "tick", 144), "edge", "tick", "label")
    got = {r["cut_off"]: (r["rows"], r["edges"]) for r in bl.baseline_size_by_cutoff(hist, [0.04, 0.5, 1.0]).collect()}
    assert got == {0.04: (0, 0), 0.5: (10, 2), 1.0: (17, 3)}


def test_edge_ids_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("10.1",), ("9.1",), ("b",)], "edge string")
    got = {r["edge"]: r["edge_id"] for r in bl.edge_ids(df).collect()}
    assert got == {"10.1": 0, "9.1": 1, "B": 2, "b": 3}


@pytest.mark.parametrize("job,sql", [
    (jobs.edge_keys, bl.EDGE_KEY_SQL),
    (jobs.baseline_window, bl.BASELINE_WINDOW_SQL),
    (jobs.clean_edges, bl.CLEAN_EDGES_SQL),
    (jobs.early_cutoff, bl.EARLY_CUTOFF_SQL),
    (jobs.edge_active_ticks, bl.EDGE_ACTIVE_TICKS_SQL),
    (jobs.recurrent_edges, bl.RECURRENT_EDGES_SQL),
    (jobs.edge_ids, bl.EDGE_IDS_SQL),
    (jobs.benign_share, bl.BENIGN_SHARE_SQL),
    (jobs.prepare_baseline_netflow, plan.PREPARE_BASELINE_NETFLOW_SQL),
    (jobs.prepare_baseline_cic, plan.PREPARE_BASELINE_CIC_SQL),
])
def test_jobs_match_sql(spark, duck, small_dir, job, sql):
    check_against_sql(job(spark, small_dir), duck, sql)


def test_baseline_sizes_never_fall(spark, small_dir):
    rows = jobs.baseline_size_by_cutoff(spark, small_dir).orderBy("cut_off").collect()
    for a, b in zip(rows, rows[1:]):
        assert a["rows"] <= b["rows"] and a["edges"] <= b["edges"]
    top = rows[-1]
    base = jobs.prepare_baseline_netflow(spark, small_dir)
    if top["cut_off"] == 1.0:
        assert top["rows"] == base.count()
        assert top["edges"] == base.select("edge").distinct().count()


def test_unknown_profile_fails(spark, small_dir):
    from flowsieve.sources.flows import flow_scan
    with pytest.raises(ValueError, match="nosuch"):
        flow_scan(spark, small_dir, "nosuch")
    with pytest.raises(FileNotFoundError):
        flow_scan(spark, small_dir + "/missing", "UNSW")
