"""Publishing the trusted baseline of a capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.baseline import (
    MIN_TICKS,
    baseline_pairs,
    baseline_size_by_cutoff,
    benign_share,
    edge_tick_histogram,
)
from flowsieve.operators.ordering import dense_index
from flowsieve.sources.flows import load_candidates, load_flows, profile, with_roles


class EmptyBaselineError(ValueError):
    """No candidate flow qualifies for the baseline."""


def baseline_entries(spark: SparkSession, data_dir: str, profile_name: str,
                     cut_off: float = 1.0, min_ticks: int = MIN_TICKS) -> tuple[DataFrame, DataFrame]:
    """Candidates (with role columns) and the (edge, tick, _n) entries of the baseline."""
    cands = load_candidates(spark, data_dir, profile_name)
    hist = edge_tick_histogram(cands, "edge", "tick", "label")
    return cands, baseline_pairs(hist, "edge", "tick", cut_off, min_ticks)


def baseline_with_ids(spark: SparkSession, data_dir: str, profile_name: str,
                      cut_off: float = 1.0, min_ticks: int = MIN_TICKS) -> tuple[DataFrame, DataFrame]:
    """Baseline rows (original columns, ``edge``, ``edge_id``) and the edge dictionary.

    The edge dictionary is attached to the (edge, tick) entries first, and rows
    are matched on (edge, tick): one join both selects and labels rows, and a
    hot edge is spread over its ticks.
    """
    p = profile(profile_name)
    cands, entries = baseline_entries(spark, data_dir, profile_name, cut_off, min_ticks)
    ids = dense_index(entries.select("edge"), "edge", "edge_id")
    keyed = entries.join(ids, "edge").select("edge", "tick", "edge_id")
    # The role columns src, dst and tick are additions; label and edge keep
    # their place when the table has them, otherwise edge comes last.
    kept = [c for c in cands.columns if c not in ("src", "dst", "tick")]
    rows = cands.join(keyed, ["edge", "tick"]).select(*kept, "edge_id")
    return rows, ids


def prepare_baseline(spark: SparkSession, data_dir: str, profile_name: str, out_dir: str,
                     cut_off: float = 1.0, min_ticks: int = MIN_TICKS,
                     fail_when_empty: bool | None = None) -> DataFrame:
    """Select, number and publish a capture's baseline.

    Writes ``baseline`` (the rows), ``edge_ids`` (the dictionary) and
    ``alert_percentile`` (100 times the benign share of all flows, the
    automatic alert percentile) below ``out_dir`` and returns the baseline as
    read back from storage.  Captures whose baseline comes from a separate file
    fail on an empty baseline unless told otherwise.
    """
    p = profile(profile_name)
    if fail_when_empty is None:
        fail_when_empty = p.candidates_table is not None
    rows, ids = baseline_with_ids(spark, data_dir, profile_name, cut_off, min_ticks)
    if fail_when_empty and ids.isEmpty():
        raise EmptyBaselineError(f"no {p.name} flow qualifies for the baseline at cut-off {cut_off}")
    rows.write.mode("overwrite").parquet(f"{out_dir}/baseline")
    ids.write.mode("overwrite").parquet(f"{out_dir}/edge_ids")
    flows = with_roles(load_flows(spark, data_dir, profile_name, row_no=None), p)
    benign_share(flows, "label").withColumn("dataset", F.lit(p.flows_table)) \
        .write.mode("overwrite").parquet(f"{out_dir}/alert_percentile")
    return spark.read.parquet(f"{out_dir}/baseline")


def sizes_by_cutoff(spark: SparkSession, data_dir: str, profile_name: str, cut_offs: list[float],
                    min_ticks: int = MIN_TICKS) -> DataFrame:
    """Baseline rows and edges for each cut-off, from one pass over the candidates."""
    cands = load_candidates(spark, data_dir, profile_name)
    hist = edge_tick_histogram(cands, "edge", "tick", "label")
    return baseline_size_by_cutoff(hist, sorted(set(cut_offs)), "edge", "tick", min_ticks)


# DuckDB statement for the netflow baseline at cut-off 1.0 with its edge ids.
PREPARE_BASELINE_NETFLOW_SQL = """
WITH cand AS (SELECT *, source_ip || '->' || destination_ip AS edge FROM netflow WHERE timestamp <= 144),
clean AS (SELECT * FROM cand WHERE edge IN (SELECT edge FROM cand GROUP BY edge HAVING max(label) = 0)),
early AS (SELECT * FROM clean WHERE CAST(timestamp AS DOUBLE) <= 1e0 * (SELECT max(timestamp) FROM clean)),
base AS (SELECT * FROM early
         WHERE edge IN (SELECT edge FROM early GROUP BY edge HAVING count(DISTINCT timestamp) >= 5)),
ids AS (SELECT edge, CAST(row_number() OVER (ORDER BY edge COLLATE "C") - 1 AS BIGINT) AS edge_id
        FROM (SELECT DISTINCT edge FROM base))
SELECT base.*, ids.edge_id FROM base JOIN ids USING (edge)
"""

PREPARE_BASELINE_CIC_SQL = """
WITH cand AS (SELECT * FROM cic_tuesday),
clean AS (SELECT * FROM cand WHERE edge IN (SELECT edge FROM cand GROUP BY edge HAVING max(label) = 0)),
early AS (SELECT * FROM clean WHERE CAST(timestamp AS DOUBLE) <= 1e0 * (SELECT max(timestamp) FROM clean)),
base AS (SELECT * FROM early
         WHERE edge IN (SELECT edge FROM early GROUP BY edge HAVING count(DISTINCT timestamp) >= 5)),
ids AS (SELECT edge, CAST(row_number() OVER (ORDER BY edge COLLATE "C") - 1 AS BIGINT) AS edge_id
        FROM (SELECT DISTINCT edge FROM base))
SELECT base.*, ids.edge_id FROM base JOIN ids USING (edge)
"""
