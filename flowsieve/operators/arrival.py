"""Burst scoring in arrival order, with late rows and chunk boundaries.

Flows are scored as a row-at-a-time scorer would see them in file order:

* a global clock ``c = max(1, largest tick so far)`` -- a late row is counted
  in the clock's tick, not its own;
* per edge (exact source, destination pair): ``a`` rows in the current clock
  tick, ``s`` rows so far, ``t`` clock ticks in which the edge was seen; the
  row's score is the chi-square statistic of (a, s, t);
* rows are processed in chunks of ``chunk_rows``; inside a chunk, a maximal
  run of consecutive rows with equal raw tick is rewritten so that every row
  takes the score of its edge's last row in the run.

Everything is expressed with windows whose partitions are bounded: the clock
and runs are computed per chunk, and the per-edge counters are split into
(edge, clock tick, chunk) partitions whose offsets come from two small
aggregated tables.  Because the clock never decreases along the file, an
edge's rows with clock tick c all precede its rows with a later tick, which is
what makes the decomposition exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import chi_square
from flowsieve.operators.ordering import chunk_prefix_max

CHUNK_ROWS = 10_000


def arrival_clock(rows: DataFrame, row_no: str = "row_no", tick: str = "tick",
                  chunk_rows: int = CHUNK_ROWS, start_clock: int = 1) -> DataFrame:
    """Add ``_chunk``, ``_run`` (run index inside the chunk) and ``clock``.

    ``start_clock`` is the clock carried in from earlier input (1 when empty).
    """
    chunked = rows.withColumn("_chunk", F.expr(f"{row_no} div {int(chunk_rows)}"))
    w = Window.partitionBy("_chunk").orderBy(row_no)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(tick).over(w)
    boundary = F.when(prev.isNull() | (prev != F.col(tick)), 1).otherwise(0)
    local = chunked.withColumns({
        "_local_max": F.max(tick).over(w_run),
        "_boundary": boundary,
    }).withColumn("_run", F.sum("_boundary").over(w_run))
    per_chunk = local.groupBy("_chunk").agg(F.max(tick).alias("_cmax"))
    # Running maximum over chunks, then shifted by one chunk: the clock carried in.
    carried = chunk_prefix_max(per_chunk, "_chunk", "_cmax", "_incl").select(
        (F.col("_chunk") + 1).alias("_chunk"), F.col("_incl").alias("_carry")
    )
    out = local.join(carried, "_chunk", "left")
    clock = F.greatest(F.lit(int(start_clock)), F.col("_local_max"), F.coalesce("_carry", F.lit(int(start_clock))))
    return out.withColumn("clock", clock.cast("long")).drop("_local_max", "_boundary", "_carry")


def _edge_eq(left_src: str, left_dst: str, right_src: str, right_dst: str):
    return F.col(left_src).eqNullSafe(F.col(right_src)) & F.col(left_dst).eqNullSafe(F.col(right_dst))


def arrival_counters(clocked: DataFrame, src: str = "src", dst: str = "dst", row_no: str = "row_no",
                     prior: DataFrame | None = None) -> DataFrame:
    """Add a, s, t per row from rows carrying ``clock`` and ``_chunk``.

    ``prior`` optionally gives each edge's state from earlier input: columns
    (src, dst, last_clock, a, s, t).  Rows of an edge continuing its last clock
    tick keep counting ``a`` and do not open a new tick.
    """
    ec = clocked.groupBy(F.col(src).alias("_s"), F.col(dst).alias("_d"), F.col("clock").alias("_c")) \
        .agg(F.count(F.lit(1)).alias("_n_ec"))
    ecc = clocked.groupBy(F.col(src).alias("_s"), F.col(dst).alias("_d"), F.col("clock").alias("_c"),
                          F.col("_chunk").alias("_k")).agg(F.count(F.lit(1)).alias("_n_ecc"))
    w_edge = Window.partitionBy("_s", "_d").orderBy("_c")
    run_edge = w_edge.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ec = ec.withColumns({
        "_t_local": F.row_number().over(w_edge),
        "_before_ec": F.sum("_n_ec").over(run_edge) - F.col("_n_ec"),
    })
    if prior is not None:
        p = prior.select(F.col("src").alias("_ps"), F.col("dst").alias("_pd"), F.col("last_clock").alias("_pc"),
                         F.col("a").alias("_pa"), F.col("s").alias("_ps_total"), F.col("t").alias("_pt"))
        ec = ec.join(p, _edge_eq("_s", "_d", "_ps", "_pd"), "left").drop("_ps", "_pd")
        # The edge's first tick in this input continues its last one when the clocks agree.
        first_c = F.min("_c").over(Window.partitionBy("_s", "_d"))
        cont = F.coalesce((F.col("_pc") == first_c).cast("int"), F.lit(0))
        ec = ec.withColumns({
            "_t": F.coalesce("_pt", F.lit(0)) + F.col("_t_local") - cont,
            "_before_ec": F.col("_before_ec") + F.coalesce("_ps_total", F.lit(0)),
            "_a0": F.when((F.col("_c") == F.col("_pc")), F.col("_pa")).otherwise(F.lit(0)),
        })
    else:
        ec = ec.withColumns({"_t": F.col("_t_local"), "_a0": F.lit(0).cast("long")})
    w_tick = Window.partitionBy("_s", "_d", "_c").orderBy("_k")
    ecc = ecc.withColumn(
        "_before_ecc", F.sum("_n_ecc").over(w_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_n_ecc")
    )
    offsets = ecc.join(ec.select("_s", "_d", "_c", "_t", "_before_ec", "_a0"), ["_s", "_d", "_c"])
    cond = (
        F.col(src).eqNullSafe(F.col("_s")) & F.col(dst).eqNullSafe(F.col("_d"))
        & (F.col("clock") == F.col("_c")) & (F.col("_chunk") == F.col("_k"))
    )
    rows = clocked.join(offsets, cond, "inner")
    w_row = Window.partitionBy("_s", "_d", "_c", "_k").orderBy(row_no)
    rows = rows.withColumn("a", F.col("_a0") + F.col("_before_ecc") + F.row_number().over(w_row))
    rows = rows.withColumns({
        "s": F.col("_before_ec") + F.col("a") - F.col("_a0"),
        "t": F.col("_t"),
    })
    return rows.drop("_n_ecc", "_before_ecc", "_before_ec", "_t", "_a0")


def burst_scores_arrival(rows: DataFrame, src: str = "src", dst: str = "dst", tick: str = "tick",
                         row_no: str = "row_no", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(row_no, tick = clock, raw_score) for rows scored in arrival order."""
    base = rows.select(F.col(row_no).alias("row_no"), F.col(src).alias("src"), F.col(dst).alias("dst"),
                       F.col(tick).alias("tick"))
    clocked = arrival_clock(base, "row_no", "tick", chunk_rows)
    counted = arrival_counters(clocked, "src", "dst", "row_no")
    return rewrite_runs(counted).select("row_no", F.col("clock").alias("tick"), "raw_score")


def rewrite_runs(counted: DataFrame) -> DataFrame:
    """Score each row, then give every row its edge's last score in its run."""
    scored = counted.withColumn("_score", chi_square("a", "s", "t"))
    w = Window.partitionBy("_s", "_d", "_c", "_k", "_run").orderBy("row_no") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return scored.withColumn("raw_score", F.last("_score").over(w))
