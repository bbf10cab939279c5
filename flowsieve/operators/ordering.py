"""Ordered computations that stay parallel.

A window ordered over a whole table (``Window.orderBy`` without a partition)
runs in a single task.  The helpers here let Spark sort the table over all
tasks, whose number follows from its size, work inside each sorted partition,
and add the totals of the partitions that come before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.workspace import materialize


def in_sorted_parts(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` sorted, with ``_part``, the number of its sorted partition, and ``_local``, the row's place in it.

    Spark draws the partitions' borders from all sort columns, so rows that
    agree in the first are still spread where a later one differs.  The table
    is stored, so that every use sees the same partitions.
    """
    return materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
        .withColumns({"_part": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")
    )


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = True,
    suffix: str = "_cum",
    tie_col: str | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along ``order_col`` within groups.

    ``df`` must hold one row per (group, order value) -- typically a histogram
    of distinct scores -- so that ties never need a range frame; or, with
    ``tie_col``, one row per (group, order value, tie value), ties being broken
    by ``tie_col`` ascending.  With
    ``descending`` the sum at value v covers every value >= v, otherwise every
    value <= v.  Adds a column ``<name><suffix>`` per summed column.

    A large group spans several sorted partitions, a value with many ties too.
    Their totals (one row per group and partition) are accumulated, and the
    window runs within a group's part of a partition.
    """
    groups = list(group_cols)
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc(), *([F.col(tie_col).asc()] if tie_col else [])]
    placed = in_sorted_parts(df, *groups, *order)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*groups, "_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = placed.groupBy(*groups, "_part").agg(*[F.sum(c).alias(c) for c in sum_cols]).select(
        *[F.col(c).alias(f"_of_{c}") for c in (*groups, "_part")],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*groups, "_part")])
    sums = placed.withColumns({f"_sum_{c}": F.sum(c).over(within) for c in sum_cols})
    return sums.join(offsets, same).select(
        *df.columns, *[(F.col(f"_off_{c}") + F.col(f"_sum_{c}")).alias(f"{c}{suffix}") for c in sum_cols]
    )


def dense_index(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Number the distinct values of ``order_col`` from 0 in ascending order.

    Strings compare by Unicode code point (Spark's binary string order).
    """
    tagged = in_sorted_parts(df.select(order_col).where(F.col(order_col).isNotNull()).distinct(), F.col(order_col))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # One row per partition of the sorted table, whatever the number of its rows.
    return tagged.join(F.broadcast(offsets), "_part").select(
        order_col, (F.col("_off") + F.col("_local")).cast("long").alias(out_col)
    )


def chunk_prefix_max(
    df: DataFrame, index_col: str, value_col: str, out_col: str, block_rows: int = 100_000
) -> DataFrame:
    """Running maximum of ``value_col`` along a dense 0-based ``index_col``.

    Rows are cut into blocks of consecutive indexes; each block takes a window
    of its own and the maximum of all earlier blocks (a table of one row per
    block) is joined in.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(index_col) / F.lit(block_rows)).cast("long"))
    per_block = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    w_prev = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_blk", F.max("_bmax").over(w_prev).alias("_carry"))
    w_in = (
        Window.partitionBy("_blk").orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = blocked.join(carried, "_blk", "left").withColumn(
        out_col, F.greatest(F.max(value_col).over(w_in), F.col("_carry"))
    )
    return out.drop("_blk", "_carry")
