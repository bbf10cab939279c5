"""Evaluation of a whole parameter grid, which a restart takes up where it ended.

Everything that took long is published in the grid's folder as soon as it is
known: ``encoders`` holds the encoders whose training has finished, ``runs`` the
metrics of evaluated detectors.  An evaluation first reads both and only does
what is missing.  All encoders that are missing are trained side by side,
whatever their seed and cut-off.
"""

from __future__ import annotations

import json
import uuid
import warnings
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.grid import parameter_grid
from flowsieve.plans import encoding as enc
from flowsieve.plans.detectors import burst_anomalies
from flowsieve.plans.evaluation import grid_cut_offs, grid_ks, grid_seeds
from flowsieve.plans.reports import grid_report_frames
from flowsieve.plans.training import Fit, FittedEncoder, encoder_frame, fit_side_by_side, side_by_side, state_from_frame
from flowsieve.sources.reports import write_reports
from flowsieve.workspace import draft_of, exists, materialize, names_in, publish, settle

#: What an encoder was trained with: seed, cut-off and settings as JSON.
KEY = ("seed", "cut_off", "encoder")
METRICS = {"auroc": "AUROC", "aupr": "AUPR", "accuracy": "ACC", "precision": "Precision", "recall": "Recall", "f1": "F1",
           "percentile": "f1_percentile"}


def _tables(spark: SparkSession, folder: str) -> DataFrame | None:
    """All tables published in a folder together."""
    names = [name for name in names_in(spark, folder) if not name.startswith("_")]
    return spark.read.parquet(*[f"{folder}/{name}" for name in names]) if names else None


def _keyed(df: DataFrame, key: tuple) -> DataFrame:
    return df.select("*", F.lit(key[0]).cast("long").alias("seed"), F.lit(key[1]).cast("double").alias("cut_off"),
                     F.lit(key[2]).cast("string").alias("encoder"))


def _known(table: DataFrame | None) -> set[tuple]:
    return {tuple(row) for row in table.select(*KEY).distinct().collect()} if table else set()  # one row per encoder


def evaluate_grid(spark: SparkSession, data_dir: str, settings: DataFrame, out: str, training: dict | None = None,
                  profile_name: str = "unsw") -> DataFrame:
    """Evaluates every run of the grid and writes the three reports below ``out``; returns the run table.

    ``settings`` holds the grid's lists.  ``training`` overrides training options
    that the grid does not set.  Called again with the same folder, it trains no
    encoder and evaluates no detector a second time.  A cut-off that leaves no
    baseline is skipped with a warning.
    """
    ks = grid_ks(settings)
    encoders = {json.dumps(asdict(s)): s for s in (replace(s, **(training or {})) for s in enc.encoder_settings_grid(settings))}
    wanted = [(seed, cut_off, name) for seed in grid_seeds(settings) for cut_off in grid_cut_offs(settings, in_order=True)
              for name in encoders]
    evaluated = _known(_tables(spark, f"{out}/runs"))
    missing = [key for key in wanted if key not in evaluated or (None, key[1], None) not in evaluated]

    def prepared(cut_off: float) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        flows = enc.scaled_flows(spark, data_dir, profile_name, cut_off)
        baseline = materialize(enc.numbered_baseline(flows))
        if baseline.isEmpty():
            warnings.warn(f"no baseline at cut-off {cut_off}; its runs are left out", stacklevel=2)
            return None
        return flows, baseline, materialize(burst_anomalies(spark, data_dir, profile_name, cut_off))

    cut_offs = list(dict.fromkeys(key[1] for key in missing))
    inputs = dict(zip(cut_offs, side_by_side(spark, prepared, [(cut_off,) for cut_off in cut_offs])))
    for cut_off in (c for c in cut_offs if inputs[c] and (None, c, None) not in evaluated):
        flows, _, burst = inputs[cut_off]
        publish(_keyed(enc.burst_run(burst, flows), (None, cut_off, None)), f"{out}/runs/{uuid.uuid4().hex}")

    missing = [key for key in missing if inputs[key[1]] and key not in evaluated]
    trained = _known(_tables(spark, f"{out}/encoders"))
    untrained = [key for key in missing if key not in trained]

    def save(done: dict[int, FittedEncoder]) -> None:
        frames = [_keyed(encoder_frame(spark, fit), untrained[number]) for number, fit in done.items()]
        publish(reduce(DataFrame.unionByName, frames).coalesce(1), f"{out}/encoders/{uuid.uuid4().hex}")

    if untrained:
        fits = [Fit(inputs[cut_off][1], encoders[name], seed) for seed, cut_off, name in untrained]
        fit_side_by_side(fits, save, row_id="baseline_no")
    saved = _tables(spark, f"{out}/encoders")

    def evaluate(key: tuple) -> None:
        seed, cut_off, name = key
        flows, _, burst = inputs[cut_off]
        state = state_from_frame(saved.where((F.col("seed") == seed) & (F.col("cut_off") == cut_off) & (F.col("encoder") == name)))
        runs = enc.encoder_runs(spark, data_dir, flows, burst, encoders[name], state, ks, seed, profile_name, cut_off)
        publish(_keyed(runs, key), f"{out}/runs/{uuid.uuid4().hex}")

    side_by_side(spark, evaluate, [(key,) for key in missing])
    return _reported(spark, settings, out, profile_name)


def _reported(spark: SparkSession, settings: DataFrame, out: str, profile_name: str) -> DataFrame:
    """The run table in the grid's order, published together with its reports."""
    found = _tables(spark, f"{out}/runs")
    if found is None:
        raise ValueError("no cut-off of the grid leaves a baseline")
    found, grid = found.alias("r"), parameter_grid(settings).alias("g")
    same = (F.col("r.method") == F.col("g.method")) & (F.col("r.cut_off") == F.col("g.cut_off"))
    same &= F.coalesce("r.seed", "g.seed") == F.col("g.seed")  # the burst detector draws nothing
    for ours, theirs in (("embedding_dim",) * 2, ("temperature",) * 2, ("batch_size",) * 2, ("k", "k_skmeans")):
        same &= F.col(f"r.{ours}").eqNullSafe(F.col(f"g.{theirs}"))
    runs = found.join(grid, same).select(
        "g.run_order", F.lit(0).cast("long").alias("experiment_id"), F.lit(profile_name).alias("dataset"), F.lit(0).alias("shard"),
        "g.seed", "g.method", "g.cut_off", "g.embedding_dim", "g.temperature", "g.batch_size", "g.k_skmeans",
        F.lit(None).cast("int").alias("k_odaes"), *[F.col(f"r.{name}").alias(report) for name, report in METRICS.items()],
    )
    publish(runs, f"{out}/all_runs")
    table = spark.read.parquet(f"{out}/all_runs")
    if not exists(spark, f"{out}/reports"):
        draft = draft_of(f"{out}/reports")
        write_reports(spark, grid_report_frames(table), draft)
        settle(spark, draft, f"{out}/reports")
    return table
