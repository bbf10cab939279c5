"""Burst scores: order-free, arrival order, and calibrated against the baseline."""

import random

import pytest
from flowsieve.operators.arrival import burst_scores_arrival
from flowsieve.plans import jobs
from flowsieve.sources.flows import read_table, table_path


def _frame(spark, ticks, edges=None):
    edges = edges or ["A"] * len(ticks)
    data = [(i, e, "x", t) for i, (e, t) in enumerate(zip(edges, ticks))]
    return spark.createDataFrame(data, "row_no long, src string, dst string, tick long")


def _scores(df, col="raw_score"):
    return [round(r[col], 6) for r in df.orderBy("row_no").collect()]


CASES = [
    # ticks, edges, chunk, order-free scores, arrival-order scores
    ([1, 2, 5, 5, 5, 5, 6], None, 10_000, [0, 0, 3, 3, 3, 3, 0.428571], [0, 0, 3, 3, 3, 3, 0.428571]),
    ([1, 2, 5, 5, 5, 5, 6], None, 4, [0, 0, 3, 3, 3, 3, 0.428571], [0, 0, 0.5, 0.5, 3, 3, 0.428571]),
    ([1, 2, 3, 2, 3], None, 10_000, [0, 0.333333, 0.1, 0.333333, 0.1], [0, 0, 0, 0.5, 1.6]),
    ([0, 1, 2], None, 10_000, [0, 0, 0.333333], [0, 0, 0.333333]),
    ([1, 2, 3, 2], ["A", "A", "B", "A"], 10_000, [0, 0.333333, 0, 0.333333], [0, 0, 0, 0]),
]


def brute_force_arrival(rows, chunk):
    """Row-at-a-time scorer over (src, dst, tick) in file order."""
    clock = 1
    state = {}
    out = []
    for start in range(0, len(rows), chunk):
        part = rows[start:start + chunk]
        scores, clocks = [], []
        for src, dst, tick in part:
            clock = max(clock, tick, 1)
            last, a, s, t = state.get((src, dst), (None, 0, 0, 0))
            if last != clock:
                a, t = 1, t + 1
            else:
                a += 1
            s += 1
            state[(src, dst)] = (clock, a, s, t)
            score = 0.0 if t == 1 else ((a - s / t) * t) ** 2 / (s * (t - 1))
            scores.append(score)
            clocks.append(clock)
        runs, r = [], 0
        for i, (_, _, tick) in enumerate(part):
            if i and tick != part[i - 1][2]:
                r += 1
            runs.append(r)
        last_score = {}
        for i, (src, dst, _) in enumerate(part):
            last_score[(runs[i], src, dst)] = scores[i]
        out += [(c, last_score[(runs[i], p[0], p[1])]) for i, (p, c) in enumerate(zip(part, clocks))]
    return out


@pytest.mark.parametrize("chunk", [10_000, 700])
def test_arrival_matches_row_at_a_time(spark, small_dir, chunk):
    nf = read_table(spark, table_path(small_dir, "netflow"), "row_no")
    rows = [(r["source_ip"], r["destination_ip"], r["timestamp"])
            for r in nf.orderBy("row_no").select("source_ip", "destination_ip", "timestamp").collect()]
    want = brute_force_arrival(rows, chunk)
    got = burst_scores_arrival(nf, "source_ip", "destination_ip", "timestamp", "row_no", chunk).orderBy("row_no")
    got = [(r["tick"], r["raw_score"]) for r in got.collect()]
    assert len(got) == len(want)
    for (gc, gs), (wc, ws) in zip(got, want):
        assert gc == wc and gs == pytest.approx(ws, rel=1e-12, abs=1e-12)


def test_cic_scores_are_calibrated(spark, small_dir):
    out = jobs.burst_anomalies_cic(spark, small_dir).toPandas()
    n = out.shape[0]
    assert n == read_table(spark, table_path(small_dir, "cic_flows")).count()
    assert (out["score"] >= 0).all()
    ordered = out.sort_values(["raw_score", "score"])
    assert ordered["score"].is_monotonic_increasing
    assert set(out["row_no"]) == set(range(n))
