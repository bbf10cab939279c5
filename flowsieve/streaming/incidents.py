"""Burst incidents of netflow as it arrives.

A flow alerts if few scores of the baseline are as high as its burst score.
An edge's alerts in consecutive ticks are one incident, kept open in the
streaming state until a tick passes without an alert.  Whenever a batch changes
an incident, the stream writes it out as it then stands; the last version of
each is the result, so incidents still open are reported as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowsieve.operators.arrival import CHUNK_ROWS
from flowsieve.operators.calibration import calibrate
from flowsieve.operators.ordering import running_totals
from flowsieve.plans.detectors import baseline_burst_reference
from flowsieve.streaming.burst_stream import Columns, EdgeCounters, by_edge_group, flow_stream, start_stateful, with_clock
from flowsieve.workspace import exists, publish

CHANGED = "src string, dst string, first_tick long, last_tick long, alerts long, peak double"


def alerts_above(reference: DataFrame, max_p: float) -> float:
    """Scores over this one have a p-value of at most ``max_p`` against ``reference`` (raw_score, a rows each).

    The p-value of x is ``(r + 1) / (n + 1)``, with r of the n reference scores
    at x or higher.  Without reference scores nothing alerts.
    """
    counts = reference.groupBy("raw_score").agg(F.sum("a").alias("a"))
    n = counts.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    if not n or 1 / (n + 1) > max_p:
        return math.inf
    common = running_totals(counts, "raw_score", ["a"]).where((F.col("a_cum") + 1) / F.lit(float(n + 1)) > max_p)
    highest = common.agg(F.max("raw_score")).first()[0]
    return -math.inf if highest is None else highest


class EdgeIncidents(StatefulProcessor):
    """The incidents that a batch opens or prolongs in a group of edges."""

    def __init__(self, above: float):
        self.above = above

    def init(self, handle) -> None:
        self.counters = EdgeCounters(handle)
        self.open = Columns(handle, "incidents", 5)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("row_no")
        edge, scores = self.counters.score(batch)
        alerting = scores > self.above
        if not alerting.any():
            return
        batch, ticks = batch[alerting], batch["clock"].to_numpy()[alerting]
        found = pd.DataFrame({"edge": edge[alerting], "first_tick": ticks, "last_tick": ticks, "alerts": 1, "peak": scores[alerting]})
        names = batch[["src", "dst"]].set_axis(found["edge"]).groupby(level=0).head(1)
        known = pd.DataFrame(dict(zip(found.columns, self.open.get()))).astype(found.dtypes)
        met = known["edge"].isin(found["edge"])
        known, found = known[~met], pd.concat([known[met], found])
        # An edge's ticks never fall, so a step of more than one begins its next incident.
        found = found.sort_values("edge", kind="stable")
        begins = (found["edge"] != found["edge"].shift()) | (found["first_tick"] - found["last_tick"].shift() > 1)
        merged = found.groupby(begins.cumsum().to_numpy()).agg(
            {"edge": "first", "first_tick": "min", "last_tick": "max", "alerts": "sum", "peak": "max"}
        )
        still = pd.concat([known, merged.drop_duplicates("edge", keep="last")])
        self.open.update([still[name].tolist() for name in found.columns])
        yield merged.join(names, on="edge")[["src", "dst", "first_tick", "last_tick", "alerts", "peak"]]

    def close(self) -> None:
        pass


def start_incident_stream(spark: SparkSession, data_dir: str, source_dir: str, schema: str, work_dir: str,
                          cut_off: float = 1.0, max_p: float = 0.05, files_per_trigger: int = 1,
                          available_now: bool = True, chunk_rows: int = CHUNK_ROWS) -> StreamingQuery:
    """Start watching the flow files under ``source_dir`` for incidents.

    Scores are compared with those of the trusted baseline in ``data_dir``,
    which are stored when the stream first starts.  Started again with the
    same ``work_dir``, the stream goes on where it stopped.
    """
    if not exists(spark, f"{work_dir}/reference"):
        reference = baseline_burst_reference(spark, data_dir, "unsw", cut_off)
        publish(reference.groupBy("raw_score").agg(F.sum("a").alias("a")), f"{work_dir}/reference")
    above = alerts_above(spark.read.parquet(f"{work_dir}/reference"), max_p)
    clocked = with_clock(flow_stream(spark, source_dir, schema, files_per_trigger), chunk_rows)
    found = by_edge_group(clocked).transformWithStateInPandas(EdgeIncidents(above), CHANGED, "append", "none")
    return start_stateful(found, work_dir, available_now)


def incidents(spark: SparkSession, work_dir: str) -> DataFrame:
    """All incidents so far: source_ip, destination_ip, first_tick, last_tick, alerts and peak_score, the highest -ln p."""
    latest = spark.read.schema(CHANGED).parquet(f"{work_dir}/out").groupBy("src", "dst", "first_tick").agg(
        F.max("last_tick").alias("last_tick"), F.max("alerts").alias("alerts"), F.max("peak").alias("peak")
    )
    reference = spark.read.parquet(f"{work_dir}/reference")
    return calibrate(latest, "peak", reference, "raw_score", ref_weight="a", out="peak_score").select(
        F.col("src").alias("source_ip"), F.col("dst").alias("destination_ip"), "first_tick", "last_tick", "alerts", "peak_score"
    )
