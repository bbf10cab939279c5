"""Incremental burst scoring with Structured Streaming.

Flows arrive as files of rows carrying their position in the stream
(``row_no``) and are scored exactly like by the arrival-order scorer: a global
clock that only advances, counters per edge carried across batches, and the run
rewrite confined to chunks of ``chunk_rows``, so emitted scores are never revised.
Scores do not depend on how many files a micro-batch takes, as long as no chunk
is split between two; larger batches cost less per row.

Two stateful steps follow one another in one streaming query:

* ``ArrivalClock`` passes over the rows of a batch in order and gives them the
  clock.  The clock is one sequence for all edges, so one task does this; it
  sees four columns of one batch and keeps a single number;
* ``EdgeScores`` keeps each edge's counters in Spark's state store.  Edges are
  dealt to ``EDGE_GROUPS`` groups by hash, and a group's edges are scored and
  stored together: most edges have few flows in a batch, and a call of the
  processor costs far more than they do.

State and stream position are checkpointed together and the file sink lists
only finished batches, so a restart neither rescores nor double counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowsieve.operators.arrival import CHUNK_ROWS

OUTPUT = "row_no long, tick long, raw_score double"
CLOCKED = "row_no long, src string, dst string, clock long, run long"
#: Stateful streams keep the number of state partitions that they began with.
STATE_PARTITIONS = 16
#: Groups of edges; a stream keeps this number as well.
EDGE_GROUPS = 128


class ArrivalClock(StatefulProcessor):
    """Adds ``clock``, the largest tick so far but at least 1, and ``run``, which numbers stretches of equal ticks in a chunk."""

    def __init__(self, chunk_rows: int):
        self.chunk_rows = chunk_rows

    def init(self, handle) -> None:
        self.clock = handle.getValueState("clock", "clock long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("row_no")
        start = self.clock.get()[0] if self.clock.exists() else 1
        batch["clock"] = batch["tick"].cummax().clip(lower=start)
        chunk = batch["row_no"] // self.chunk_rows
        batch["run"] = ((batch["tick"] != batch["tick"].shift()) | (chunk != chunk.shift())).cumsum()
        self.clock.update((int(batch["clock"].iloc[-1]),))
        yield batch[["row_no", "src", "dst", "clock", "run"]]

    def close(self) -> None:
        pass


def chi_square(a: np.ndarray, s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """The burst statistic of counts in a tick (a), so far (s) and active ticks so far (t); 0 in the first tick."""
    excess = (a - s / t) * t
    return np.where(t == 1, 0.0, excess * excess / (s * np.maximum(t - 1.0, 1.0)))


class Columns:
    """Columns of values of a group, kept in the state store as JSON: a state has no arrays."""

    def __init__(self, handle, name: str, width: int):
        self.state, self.width = handle.getValueState(name, "columns string"), width

    def get(self) -> list[list]:
        return json.loads(self.state.get()[0]) if self.state.exists() else [[] for _ in range(self.width)]

    def update(self, columns: list[list]) -> None:
        self.state.update((json.dumps(columns),))


class EdgeCounters:
    """For each edge of a group its last clock tick and its counters a, s and t, kept in the state store.

    Edges are numbered in order of appearance and keep their number.
    """

    def __init__(self, handle):
        self.known = Columns(handle, "counters", 6)

    def score(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Edge numbers and scores of the group's rows of one batch, sorted by position.

        All rows of an edge in a run take the last one's score.
        """
        src, dst, *known = self.known.get()
        edges = pd.DataFrame({"src": [*src, *rows["src"]], "dst": [*dst, *rows["dst"]]}, dtype=object)
        numbers = edges.groupby(["src", "dst"], sort=False, dropna=False).ngroup().to_numpy()
        edge, n_edges = numbers[len(src):], int(numbers.max()) + 1
        counters = np.zeros((4, n_edges), dtype=np.int64)
        counters[:, :len(src)] = known

        order = np.argsort(edge, kind="stable")
        of, clock, run = edge[order], rows["clock"].to_numpy()[order], rows["run"].to_numpy()[order]
        last, a, s, t = counters[:, of]
        place = np.arange(len(of))
        begins = np.diff(of, prepend=-1) != 0
        begin = np.maximum.accumulate(np.where(begins, place, 0))
        opens = clock != np.where(begins, last, np.roll(clock, 1))
        # Rows before an edge's first new tick go on counting in its last one.
        since = np.maximum.accumulate(np.where(begins | opens, place, 0))
        counts = place - since + 1 + np.where(opens[since], 0, a)
        opened = np.cumsum(opens)
        totals, ticks = s + place - begin + 1, t + opened - (opened - opens)[begin]
        ends = np.flatnonzero(np.append(begins[1:], True))
        counters[:, of[ends]] = [x[ends] for x in (clock, counts, totals, ticks)]
        named = edges.iloc[np.unique(numbers, return_index=True)[1]]
        self.known.update([named["src"].tolist(), named["dst"].tolist(), *counters.tolist()])

        run_ends = np.flatnonzero(np.append(begins[1:] | (np.diff(run) != 0), True))
        scores = np.empty(len(of))
        scores[order] = chi_square(counts, totals, ticks)[run_ends[np.searchsorted(run_ends, place)]]
        return edge, scores


class EdgeScores(StatefulProcessor):
    """Burst scores of the rows of a group of edges."""

    def init(self, handle) -> None:
        self.counters = EdgeCounters(handle)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("row_no")
        _, scores = self.counters.score(batch)
        yield pd.DataFrame({"row_no": batch["row_no"], "tick": batch["clock"], "raw_score": scores})

    def close(self) -> None:
        pass


def flow_stream(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """The flow files under ``source_dir`` as a stream, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def with_clock(stream: DataFrame, chunk_rows: int) -> DataFrame:
    """(row_no, src, dst, clock, run) of a stream of netflow rows."""
    rows = stream.select("row_no", F.col("source_ip").alias("src"), F.col("destination_ip").alias("dst"),
                         F.col("timestamp").alias("tick"), F.lit(0).alias("all"))
    return rows.groupBy("all").transformWithStateInPandas(ArrivalClock(chunk_rows), CLOCKED, "append", "none")


def by_edge_group(clocked: DataFrame) -> GroupedData:
    """Rows with ``src`` and ``dst``, grouped so that all rows of an edge are together."""
    return clocked.withColumn("group", F.pmod(F.xxhash64("src", "dst"), F.lit(EDGE_GROUPS))).groupBy("group")


@contextmanager
def _settings(spark: SparkSession, **values: str):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def start_stateful(scored: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start writing a stream to ``<work_dir>/out``, its state and position to ``<work_dir>/checkpoint``."""
    writer = scored.writeStream.format("parquet").option("path", f"{work_dir}/out") \
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings that it is started with.
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with _settings(scored.sparkSession, **{"spark.sql.streaming.stateStore.providerClass": provider,
                                           "spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}):
        return writer.start()


def start_burst_stream(spark: SparkSession, source_dir: str, schema: str, work_dir: str,
                       files_per_trigger: int = 1, available_now: bool = True,
                       chunk_rows: int = CHUNK_ROWS) -> StreamingQuery:
    """Start scoring the flow files under ``source_dir``, ``files_per_trigger`` per micro-batch.

    Started again with the same ``work_dir``, the stream goes on where it stopped.
    """
    clocked = with_clock(flow_stream(spark, source_dir, schema, files_per_trigger), chunk_rows)
    scored = by_edge_group(clocked).transformWithStateInPandas(EdgeScores(), OUTPUT, "append", "none")
    return start_stateful(scored, work_dir, available_now)


def stream_output(spark: SparkSession, work_dir: str) -> DataFrame:
    """All rows the stream has emitted: (row_no, tick, raw_score)."""
    return spark.read.schema(OUTPUT).parquet(f"{work_dir}/out")
