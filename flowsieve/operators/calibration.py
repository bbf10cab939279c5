"""Empirical p-value calibration and score fusion.

A raw score x is calibrated against a reference sample as
``-ln((r + 1) / (n + 1))``, where n is the size of the reference and r the
number of reference scores >= x.  This is an as-of lookup of x in the
descending cumulative histogram of the reference.  It is computed as one
ordered pass over the union of the distinct test values and the reference
histogram (see ``running_totals``), never as a range join.  Rows then look up
their score in that table; scores that many rows share, such as 0 for every
first burst, are sent to all tasks, so that their rows need not meet in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import neg_log_pvalue
from flowsieve.operators.ordering import running_totals
from flowsieve.workspace import materialize


def calibration_table(
    test_values: DataFrame,
    reference: DataFrame,
    group_cols: Sequence[str] = (),
    value: str = "_v",
    weight: str | None = None,
) -> DataFrame:
    """Map each distinct test value to its calibrated score.

    ``test_values`` holds (group..., value) rows, ``reference`` (group...,
    value[, weight]) rows; a weight counts a reference row that many times.
    Returns (group..., value, calibrated).
    """
    g = list(group_cols)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ref_hist = reference.groupBy(*g, value).agg(F.sum(w).alias("_rc"))
    test_hist = test_values.select(*g, value).distinct().withColumn("_rc", F.lit(0).cast("long"))
    merged = materialize(ref_hist.unionByName(test_hist).groupBy(*g, value).agg(F.sum("_rc").alias("_rc")))
    cum = running_totals(merged, value, ["_rc"], g, descending=True)
    n_ref = merged.groupBy(*g).agg(F.sum("_rc").alias("_nref"))
    if g:
        cum = cum.join(n_ref, g, "left")
    else:
        # A global aggregate is one row: safe to broadcast.
        cum = cum.crossJoin(F.broadcast(n_ref))
    return cum.select(
        *g, value,
        neg_log_pvalue(F.coalesce("_rc_cum", F.lit(0)), F.coalesce("_nref", F.lit(0))).alias("calibrated"),
    )


#: A score is common if more than one in so many rows has it, so there are fewer common scores than this.
COMMON = 1_000


def look_up(rows: DataFrame, table: DataFrame, keys: dict[str, str], out: Sequence[str]) -> DataFrame:
    """Add the columns ``out`` of ``table`` to every row; ``keys`` maps columns of ``rows`` to those of ``table``.

    ``table`` has each combination of keys once; rows without a match get nulls.
    """
    own = [F.col(c) for c in keys]
    total = rows.agg(F.count(F.lit(1)).alias("_rows"))
    counted = rows.groupBy(*[c.alias(f"_k{i}") for i, c in enumerate(own)]).agg(F.count(F.lit(1)).alias("_n"))
    common = counted.join(F.broadcast(total), F.col("_n") * COMMON > F.col("_rows")).drop("_n", "_rows")
    entries = table.select(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(keys.values())], F.struct(*out).alias("_found"))
    frequent = common.join(
        entries, reduce(and_, [F.col(f"_k{i}").eqNullSafe(F.col(f"_t{i}")) for i in range(len(keys))])
    ).select(*[f"_k{i}" for i in range(len(keys))], F.col("_found").alias("_known"))
    # Fewer than COMMON rows by what common means.
    first = rows.join(F.broadcast(frequent), reduce(and_, [c.eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(own)]), "left")
    # Rows that have found theirs are dealt out by a salt that no entry has.
    salt = F.when(F.col("_known").isNotNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(COMMON))).otherwise(F.lit(0))
    same = [c.eqNullSafe(F.col(f"_t{i}")) for i, c in enumerate(own)]
    found = first.withColumn("_salt", salt).join(
        entries.withColumn("_unsalted", F.lit(0).cast("long")), reduce(and_, same) & (F.col("_salt") == F.col("_unsalted")), "left"
    )
    values = F.coalesce("_known", "_found")
    return found.select(*rows.columns, *[values[c].alias(c) for c in out])


def calibrate(
    test: DataFrame,
    score: str,
    reference: DataFrame,
    ref_score: str,
    group_cols: Sequence[str] = (),
    ref_weight: str | None = None,
    out: str = "calibrated",
) -> DataFrame:
    """Add ``out`` = -ln p of ``test[score]`` against ``reference[ref_score]``.

    Work is done on distinct values only, so a table with many repeated scores
    (for example every flow of an edge in one tick) costs one lookup per value.
    """
    g = list(group_cols)
    ref_cols = [*g, F.col(ref_score).alias("_v")] + ([F.col(ref_weight)] if ref_weight else [])
    ref = reference.select(*ref_cols)
    values = test.select(*g, F.col(score).alias("_v"))
    table = materialize(calibration_table(values, ref, g, "_v", ref_weight).withColumnRenamed("calibrated", out))
    return look_up(test, table, {**{c: c for c in g}, score: "_v"}, [out])


def fuse(left: Column, right: Column) -> Column:
    """Unweighted sum of two calibrated scores."""
    return left + right


def dedupe_runs(run_scores: DataFrame) -> DataFrame:
    """One row per (run_id, row_id); rows equal on that key are copies."""
    return run_scores.dropDuplicates(["run_id", "row_id"])


def pvalue_between_runs(run_scores: DataFrame, test_run: int, ref_run: int) -> DataFrame:
    """Calibrate one run's scores against another run's scores."""
    rs = dedupe_runs(run_scores)
    test = rs.where(F.col("run_id") == F.lit(test_run)).select("row_id", "score")
    ref = rs.where(F.col("run_id") == F.lit(ref_run)).select("score")
    return calibrate(test, "score", ref, "score").select("row_id", "score", "calibrated")


def score_fusion(run_scores: DataFrame, burst_run: int, embedding_run: int) -> DataFrame:
    """Sum the scores two runs gave the same flows; flows in only one run are left out."""
    rs = dedupe_runs(run_scores)
    b = rs.where(F.col("run_id") == F.lit(burst_run)).select("row_id", F.col("score").alias("_b"), "label")
    e = rs.where(F.col("run_id") == F.lit(embedding_run)).select("row_id", F.col("score").alias("_e"))
    return b.join(e, "row_id").select("row_id", fuse(F.col("_b"), F.col("_e")).alias("fused"), "label")


# DuckDB statements over ``run_scores``: the lowest run calibrated against the
# next one, and the first burst run fused with the first embedding run.
PVALUE_CALIBRATE_SQL = """
WITH rs AS (SELECT DISTINCT ON (run_id, row_id) * FROM run_scores),
ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS r FROM (SELECT DISTINCT run_id FROM rs)),
t AS (SELECT row_id, score FROM rs WHERE run_id = (SELECT run_id FROM ids WHERE r = 1)),
r AS (SELECT score FROM rs WHERE run_id = (SELECT coalesce(max(run_id) FILTER (WHERE r = 2), max(run_id))
                                            FROM ids WHERE r <= 2))
SELECT row_id, score,
       0e0 - ln(((SELECT count(*) FROM r WHERE r.score >= t.score) + 1e0) / ((SELECT count(*) FROM r) + 1e0))
         AS calibrated
FROM t
"""

SCORE_FUSION_SQL = """
WITH rs AS (SELECT DISTINCT ON (run_id, row_id) * FROM run_scores)
SELECT b.row_id, b.score + e.score AS fused, b.label
FROM rs b JOIN rs e ON b.row_id = e.row_id
WHERE b.run_id = (SELECT min(run_id) FROM rs WHERE method = 'burst')
  AND e.run_id = (SELECT min(run_id) FROM rs WHERE method = 'embedding')
"""
