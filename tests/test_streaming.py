"""Streaming burst scores: same as the arrival-order scorer, and restart-safe."""

import math
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowsieve.operators.arrival import burst_scores_arrival
from flowsieve.streaming.burst_stream import EdgeScores, start_burst_stream, stream_output
from flowsieve.streaming.incidents import alerts_above

SCHEMA = "row_no long, source_ip string, destination_ip string, timestamp long"


def _rows(n=900, seed=11):
    # Flows made up for the test: a few edges, mostly rising ticks, some late rows.
    rnd = random.Random(seed)
    tick, out = 0, []
    for i in range(n):
        if rnd.random() < 0.05:
            tick += 1
        t = max(0, tick - rnd.randrange(3)) if rnd.random() < 0.1 else tick
        out.append((i, f"10.0.0.{rnd.randrange(5)}", f"10.0.1.{rnd.randrange(2)}", t))
    return out


def _stage(spark, rows, folder, first_file, per_file):
    os.makedirs(folder, exist_ok=True)
    for j, start in enumerate(range(0, len(rows), per_file)):
        i = first_file + j
        part = spark.createDataFrame(rows[start:start + per_file], SCHEMA).coalesce(1)
        tmp = f"{folder}/_tmp_{i}"
        part.write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = f"{folder}/flows-{i:05d}.parquet"
        os.replace(f"{tmp}/{name}", target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
        for f in os.listdir(tmp):
            os.remove(f"{tmp}/{f}")
        os.rmdir(tmp)


def _expected(spark, rows, per_file):
    df = spark.createDataFrame(rows, SCHEMA)
    out = burst_scores_arrival(df, "source_ip", "destination_ip", "timestamp", "row_no", per_file)
    return {r["row_no"]: (r["tick"], r["raw_score"]) for r in out.collect()}


def test_stream_equals_chunked_arrival_and_survives_restart(spark, tmp_path):
    rows = _rows()
    per_file = 200
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    _stage(spark, rows[:400], source, 0, per_file)
    start_burst_stream(spark, source, SCHEMA, work, chunk_rows=per_file).awaitTermination()
    assert stream_output(spark, work).count() == 400
    # A stopped stream picks up new files only, keeping its edge counters.
    _stage(spark, rows[400:], source, 2, per_file)
    start_burst_stream(spark, source, SCHEMA, work, files_per_trigger=2, chunk_rows=per_file).awaitTermination()
    got = {r["row_no"]: (r["tick"], r["raw_score"]) for r in stream_output(spark, work).collect()}
    want = _expected(spark, rows, per_file)
    assert len(got) == len(rows) and got.keys() == want.keys()
    for k, (tick, score) in want.items():
        assert got[k][0] == tick and abs(got[k][1] - score) < 1e-9


class _Store:
    """A state store in memory, which counts how often it is read or written."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getValueState(self, name, schema):
        store = self

        class Value:
            def exists(self):
                store.calls += 1
                return name in store.values

            def get(self):
                store.calls += 1
                return store.values[name]

            def update(self, value):
                store.calls += 1
                store.values[name] = value

        return Value()


def test_edges_of_a_group_share_their_reads_and_writes():
    scores, store = EdgeScores(), _Store()
    scores.init(store)
    rows = lambda first, clock: pd.DataFrame({
        "row_no": range(first, first + 300), "src": [f"10.0.0.{i % 150}" for i in range(300)], "dst": "10.0.1.1", "clock": clock, "run": 1,
    })
    out = [next(scores.handleInputRows((0,), iter([rows(first, clock)]), None)) for first, clock in ((0, 1), (300, 1), (600, 2))]
    assert store.calls <= 9
    # Four flows in the first tick, then two in the second: a = 2, s = 6, t = 2.
    assert [set(part["raw_score"]) for part in out] == [{0.0}, {0.0}, {((2 - 6 / 2) * 2) ** 2 / 6}]


def _incidents(scored, reference, max_p):
    """Incidents from scored rows (src, dst, tick, score), row by row."""
    n = sum(a for _, a in reference)
    p_of = {x: (sum(a for v, a in reference if v >= x) + 1) / (n + 1) for x in {score for *_, score in scored}}
    alerts = {}
    for src, dst, tick, score in scored:
        if p_of[score] <= max_p:
            alerts.setdefault((src, dst), {}).setdefault(tick, []).append(-math.log(p_of[score]))
    out = set()
    for (src, dst), by_tick in alerts.items():
        for first in (t for t in by_tick if t - 1 not in by_tick):
            last = first
            while last + 1 in by_tick:
                last += 1
            found = [p for t in range(first, last + 1) for p in by_tick[t]]
            out.add((src, dst, first, last, len(found), round(max(found), 9)))
    return out


def test_bound_of_alerts(spark):
    reference = spark.createDataFrame([(0.0, 6), (1.0, 2), (3.0, 1)], "raw_score double, a long")
    assert [alerts_above(reference, p) for p in (0.05, 0.1, 0.2, 0.4, 1.0)] == [math.inf, 3.0, 1.0, 0.0, -math.inf]
    assert alerts_above(reference.where(F.lit(False)), 1.0) == math.inf
