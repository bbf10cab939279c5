"""Trusted-baseline selection.

The baseline is the early traffic of edges that never carried an attack among
the candidate rows and that were active in enough distinct ticks.  Steps, in
the order that defines the result:

1. candidates: rows in the baseline window (``tick <= split``), or a separate
   file of candidate rows;
2. clean edges: drop every edge with an attack among its candidates;
3. early cut-off: keep ticks up to ``cut_off`` times the largest clean tick;
4. recurrent edges: keep edges active in at least ``min_ticks`` distinct
   early ticks.

Selection works on the (edge, tick) histogram of the candidates rather than
on rows: a hot edge collapses to one row per tick before any window or join,
and rows are matched back on (edge, tick), which spreads a hot edge over its
ticks instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.ordering import dense_index

TIME_SPLIT = 144
MIN_TICKS = 5


def baseline_window(flows: DataFrame, tick: str = "timestamp", split: int = TIME_SPLIT) -> DataFrame:
    """Rows whose tick lies in the baseline window, ``tick <= split`` inclusive."""
    return flows.where(F.col(tick) <= F.lit(split))


def edge_tick_histogram(rows: DataFrame, edge: str = "edge", tick: str = "tick", label: str = "label") -> DataFrame:
    """(edge, tick) -> rows ``_n`` and attack flag ``_attack``; partial aggregation absorbs hot edges."""
    return rows.groupBy(edge, tick).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col(label).cast("int")).alias("_attack")
    )


def _clean_pairs(hist: DataFrame, edge: str) -> DataFrame:
    w = Window.partitionBy(edge)
    return (
        hist.withColumn("_edge_attack", F.max("_attack").over(w))
        .where(F.col("_edge_attack") == 0)
        .drop("_edge_attack")
    )


def _largest_tick(pairs: DataFrame, tick: str) -> DataFrame:
    """One row holding the largest tick; safe to broadcast."""
    return F.broadcast(pairs.agg(F.max(tick).alias("_max_tick")))


def _within_cutoff(tick: str, cut_off: float):
    return F.col(tick).cast("double") <= F.lit(float(cut_off)) * F.col("_max_tick").cast("double")


def clean_edges(candidates: DataFrame, edge: str = "edge", tick: str = "tick", label: str = "label") -> DataFrame:
    """Candidate rows of edges with no attack among their candidates."""
    clean = _clean_pairs(edge_tick_histogram(candidates, edge, tick, label), edge)
    return candidates.join(clean.select(edge, tick), [edge, tick], "left_semi")


def early_cutoff(clean: DataFrame, tick: str = "tick", cut_off: float = 1.0) -> DataFrame:
    """Clean rows with ``tick <= cut_off * max(tick)``, compared as doubles."""
    return clean.crossJoin(_largest_tick(clean, tick)).where(_within_cutoff(tick, cut_off)).drop("_max_tick")


def edge_active_ticks(early: DataFrame, edge: str = "edge", tick: str = "tick") -> DataFrame:
    """Distinct ticks per edge."""
    return early.groupBy(edge).agg(F.count_distinct(tick).alias("n_ticks"))


def recurrent_edges(early: DataFrame, edge: str = "edge", tick: str = "tick", min_ticks: int = MIN_TICKS) -> DataFrame:
    """Early rows of edges active in at least ``min_ticks`` distinct ticks."""
    pairs = early.select(edge, tick).distinct()
    w = Window.partitionBy(edge)
    keep = pairs.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= min_ticks)
    return early.join(keep.select(edge, tick), [edge, tick], "left_semi")


def baseline_pairs(
    hist: DataFrame, edge: str = "edge", tick: str = "tick", cut_off: float = 1.0, min_ticks: int = MIN_TICKS
) -> DataFrame:
    """The (edge, tick, _n) histogram entries that belong to the baseline."""
    clean = _clean_pairs(hist, edge)
    early = clean.crossJoin(_largest_tick(clean, tick)).where(_within_cutoff(tick, cut_off)).drop("_max_tick")
    w = Window.partitionBy(edge)
    return (
        early.withColumn("_k", F.count(F.lit(1)).over(w))
        .where(F.col("_k") >= min_ticks)
        .select(edge, tick, "_n")
    )


def select_baseline(
    candidates: DataFrame, edge: str = "edge", tick: str = "tick", label: str = "label",
    cut_off: float = 1.0, min_ticks: int = MIN_TICKS,
) -> DataFrame:
    """Baseline rows, repeats kept, columns of ``candidates`` unchanged."""
    pairs = baseline_pairs(edge_tick_histogram(candidates, edge, tick, label), edge, tick, cut_off, min_ticks)
    return candidates.join(pairs.select(edge, tick), [edge, tick], "left_semi")


def edge_ids(baseline: DataFrame, edge: str = "edge") -> DataFrame:
    """Dictionary (edge, edge_id): dense ranks from 0 in code-point order."""
    return dense_index(baseline.select(edge), edge, "edge_id")


def benign_share(flows: DataFrame, label: str = "label") -> DataFrame:
    """One row: 100 times the share of rows whose label is 0."""
    return flows.agg(
        (F.avg(F.when(F.col(label) == 0, 1.0).otherwise(0.0)) * F.lit(100.0)).alias("benign_pct")
    )


def baseline_size_by_cutoff(
    hist: DataFrame, cut_offs: list[float], edge: str = "edge", tick: str = "tick", min_ticks: int = MIN_TICKS
) -> DataFrame:
    """Baseline rows and edges for several cut-offs in one pass.

    An edge qualifies at cut-off c once its ``min_ticks``-th clean tick is at
    most ``c * max_tick``, and an (edge, tick) entry counts once both it and
    that tick are inside; so each entry carries the smallest tick ``_need`` at
    which it joins, and every cut-off is a conditional sum over the same rows.
    """
    clean = _clean_pairs(hist, edge)
    w = Window.partitionBy(edge).orderBy(tick)
    ranked = clean.withColumn("_rank", F.row_number().over(w))
    need = F.max(F.when(F.col("_rank") == min_ticks, F.col(tick))).over(Window.partitionBy(edge))
    ranked = ranked.withColumn("_qual_tick", need).where(F.col("_qual_tick").isNotNull())
    ranked = ranked.withColumn("_need", F.greatest(F.col(tick), F.col("_qual_tick")))
    ranked = ranked.crossJoin(_largest_tick(clean, tick))
    aggs = []
    for i, c in enumerate(cut_offs):
        inside = F.col("_need").cast("double") <= F.lit(float(c)) * F.col("_max_tick").cast("double")
        aggs.append(F.sum(F.when(inside, F.col("_n")).otherwise(0)).alias(f"rows_{i}"))
        first = inside & (F.col(tick) == F.col("_qual_tick"))
        aggs.append(F.sum(F.when(first, 1).otherwise(0)).alias(f"edges_{i}"))
    if not cut_offs:
        return hist.sparkSession.createDataFrame([], "cut_off double, rows bigint, edges bigint")
    wide = ranked.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("cut_off"),
                 F.coalesce(F.col(f"rows_{i}"), F.lit(0)).cast("long").alias("rows"),
                 F.coalesce(F.col(f"edges_{i}"), F.lit(0)).cast("long").alias("edges"))
        for i, c in enumerate(cut_offs)
    ])).alias("r")
    return wide.select(stacked).select("r.*")


# DuckDB statements stating what the baseline steps return over ``netflow``.
NETFLOW_CANDIDATES_SQL = """
SELECT *, row_number() OVER () - 1 AS row_no, source_ip || '->' || destination_ip AS edge
FROM netflow
"""

CLEAN_EDGES_SQL = f"""
WITH f AS ({NETFLOW_CANDIDATES_SQL}), cand AS (SELECT * FROM f WHERE timestamp <= 144)
SELECT row_no, edge, timestamp, label FROM cand
WHERE edge IN (SELECT edge FROM cand GROUP BY edge HAVING max(label) = 0)
"""

EARLY_CUTOFF_SQL = f"""
WITH clean AS ({CLEAN_EDGES_SQL})
SELECT * FROM clean
WHERE CAST(timestamp AS DOUBLE) <= 1e0 * (SELECT max(timestamp) FROM clean)
"""

EDGE_ACTIVE_TICKS_SQL = f"""
WITH early AS ({EARLY_CUTOFF_SQL})
SELECT edge, count(DISTINCT timestamp) AS n_ticks FROM early GROUP BY edge
"""

RECURRENT_EDGES_SQL = f"""
WITH early AS ({EARLY_CUTOFF_SQL})
SELECT * FROM early
WHERE edge IN (SELECT edge FROM early GROUP BY edge HAVING count(DISTINCT timestamp) >= 5)
"""

EDGE_IDS_SQL = f"""
WITH b AS ({RECURRENT_EDGES_SQL})
SELECT edge, CAST(row_number() OVER (ORDER BY edge COLLATE "C") - 1 AS BIGINT) AS edge_id
FROM (SELECT DISTINCT edge FROM b)
"""

BASELINE_WINDOW_SQL = """
SELECT * EXCLUDE (r), r - 1 AS row_no FROM (SELECT *, row_number() OVER () AS r FROM netflow)
WHERE timestamp <= 144
"""

EDGE_KEY_SQL = """
SELECT row_number() OVER () - 1 AS row_no, source_ip || '->' || destination_ip AS edge FROM netflow
"""

BENIGN_SHARE_SQL = """
SELECT 'netflow' AS dataset, 100 * avg(CASE WHEN label = 0 THEN 1e0 ELSE 0e0 END) AS benign_pct FROM netflow
UNION ALL
SELECT 'cic_flows', 100 * avg(CASE WHEN label = 0 THEN 1e0 ELSE 0e0 END) FROM cic_flows
"""
