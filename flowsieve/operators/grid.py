"""Parameter grids: the runs a grid evaluation performs, and their shards.

``grid_settings`` holds one row per list entry: (setting, position, value).
The lists are small and fixed, so the grid is expanded as a DataFrame of
runs keyed by ``run_order``, which later jobs join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def setting_list(settings: DataFrame, name: str, alias: str, distinct: bool = False) -> DataFrame:
    """(pos, value) of one setting in list order; ``distinct`` keeps first occurrences."""
    rows = settings.where(F.col("setting") == name).select(F.col("position"), F.col("value"))
    if distinct:
        rows = rows.groupBy("value").agg(F.min("position").alias("position"))
    # A handful of values: one partition, so chained products stay one task.
    return rows.select(F.col("position").alias(f"{alias}_pos"), F.col("value").alias(alias)).coalesce(1)


def parameter_grid(settings: DataFrame) -> DataFrame:
    """Ordered runs: for each seed and cut-off one burst run, then per encoder
    setting (dimension, temperature, batch size, nested in that order) one
    embedding run per distinct k, then one fused run per distinct k.
    """
    seeds = setting_list(settings, "seeds", "seed")
    cuts = setting_list(settings, "cut_off", "cut_off")
    dims = setting_list(settings, "embedding_dim", "embedding_dim")
    temps = setting_list(settings, "temperature", "temperature")
    sizes = setting_list(settings, "batch_size", "batch_size")
    ks = setting_list(settings, "k_skmeans", "k_skmeans", distinct=True)
    outer = seeds.crossJoin(cuts)
    burst = outer.select(
        "seed_pos", "cut_off_pos", F.lit(0).alias("_stage"),
        *[F.lit(None).cast("int").alias(f"{c}_pos") for c in ("embedding_dim", "temperature", "batch_size")],
        F.lit(0).alias("_m"), F.lit(None).cast("int").alias("k_skmeans_pos"),
        F.lit("burst").alias("method"), "seed", "cut_off",
        *[F.lit(None).cast("double").alias(c) for c in ("embedding_dim", "temperature", "batch_size", "k_skmeans")],
    )
    methods = settings.sparkSession.createDataFrame([(0, "embedding"), (1, "fused")], "_m int, method string") \
        .coalesce(1)
    model = (
        outer.crossJoin(dims).crossJoin(temps).crossJoin(sizes).crossJoin(methods).crossJoin(ks)
        .select(
            "seed_pos", "cut_off_pos", F.lit(1).alias("_stage"), "embedding_dim_pos", "temperature_pos",
            "batch_size_pos", "_m", "k_skmeans_pos", "method", "seed", "cut_off",
            "embedding_dim", "temperature", "batch_size", "k_skmeans",
        )
    )
    runs = burst.unionByName(model)
    order = ["seed_pos", "cut_off_pos", "_stage", "embedding_dim_pos", "temperature_pos",
             "batch_size_pos", "_m", "k_skmeans_pos"]
    # The grid is a fixed, small table, so one ordered window numbers it.
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return runs.select(
        (F.row_number().over(w) - 1).cast("long").alias("run_order"),
        F.col("seed").cast("long").alias("seed"),
        "method",
        F.col("cut_off").cast("double").alias("cut_off"),
        F.col("embedding_dim").cast("int").alias("embedding_dim"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("batch_size").cast("int").alias("batch_size"),
        F.col("k_skmeans").cast("int").alias("k_skmeans"),
    )


def cutoff_shards(settings: DataFrame, shards: int = 1) -> DataFrame:
    """Cut-off entries dealt round-robin to ``shards`` array shards."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    cuts = settings.where(F.col("setting") == "cut_off")
    w = Window.orderBy("position")
    return cuts.select(
        F.col("position").cast("int").alias("position"),
        F.col("value").cast("double").alias("cut_off"),
        ((F.row_number().over(w) - 1) % F.lit(shards)).cast("int").alias("shard"),
    )


CUTOFF_SHARDS_SQL = """
SELECT CAST(position AS INTEGER) AS position, value AS cut_off,
       CAST((row_number() OVER (ORDER BY position) - 1) % 1 AS INTEGER) AS shard
FROM grid_settings WHERE setting = 'cut_off'
"""

PARAMETER_GRID_SQL = """
WITH s AS (SELECT position AS sp, CAST(value AS BIGINT) AS seed FROM grid_settings WHERE setting = 'seeds'),
c AS (SELECT position AS cp, value AS cut_off FROM grid_settings WHERE setting = 'cut_off'),
d AS (SELECT position AS dp, CAST(value AS INTEGER) AS embedding_dim FROM grid_settings WHERE setting = 'embedding_dim'),
t AS (SELECT position AS tp, value AS temperature FROM grid_settings WHERE setting = 'temperature'),
b AS (SELECT position AS bp, CAST(value AS INTEGER) AS batch_size FROM grid_settings WHERE setting = 'batch_size'),
k AS (SELECT min(position) AS kp, CAST(value AS INTEGER) AS k_skmeans FROM grid_settings
      WHERE setting = 'k_skmeans' GROUP BY value),
m AS (SELECT * FROM (VALUES (0, 'embedding'), (1, 'fused')) v(mp, method)),
runs AS (
  SELECT sp, cp, 0 AS stage, NULL::INT AS dp, NULL::INT AS tp, NULL::INT AS bp, 0 AS mp, NULL::INT AS kp,
         'burst' AS method, seed, cut_off, NULL::INT AS embedding_dim, NULL::DOUBLE AS temperature,
         NULL::INT AS batch_size, NULL::INT AS k_skmeans
  FROM s, c
  UNION ALL
  SELECT sp, cp, 1, dp, tp, bp, mp, kp, method, seed, cut_off, embedding_dim, temperature, batch_size, k_skmeans
  FROM s, c, d, t, b, m, k)
SELECT CAST(row_number() OVER (ORDER BY sp, cp, stage, dp NULLS FIRST, tp NULLS FIRST, bp NULLS FIRST, mp,
                                        kp NULLS FIRST) - 1 AS BIGINT) AS run_order,
       seed, method, cut_off, embedding_dim, temperature, batch_size, k_skmeans
FROM runs
"""
