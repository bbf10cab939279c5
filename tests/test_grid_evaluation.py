"""The grid evaluation end to end on small grids."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest

from flowsieve.plans import grid_evaluation, jobs

TRAINING = {"epochs": 2, "min_epochs": 1}
METRICS = ("AUROC", "AUPR", "ACC", "Precision", "Recall", "F1")


@pytest.fixture
def folder_of(spark, small_dir):
    def make(**lists):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        source = os.path.join(small_dir, "netflow.parquet")
        copy = shutil.copytree if os.path.isdir(source) else shutil.copy
        copy(source, os.path.join(folder, "netflow.parquet"))
        grid = [(name, i, float(v)) for name, values in lists.items() for i, v in enumerate(values)]
        spark.createDataFrame(grid, "setting string, position long, value double") \
            .write.parquet(os.path.join(folder, "grid_settings.parquet"))
        return folder

    return make


def test_a_stopped_grid_is_taken_up(spark, folder_of, monkeypatch):
    folder = folder_of(seeds=[13, 5], cut_off=[0.0001, 1.0], embedding_dim=[16, 8], temperature=[0.1], batch_size=[64], k_skmeans=[2])
    out = f"{folder}/grid"
    fits, evaluations = [], []
    fit, evaluate = grid_evaluation.fit_side_by_side, grid_evaluation.enc.encoder_runs

    def counted_fit(wanted, *args, **kwargs):
        fits.append([(f.seed, f.settings.embedding_dim) for f in wanted])
        return fit(wanted, *args, **kwargs)

    def stopped(spark, data_dir, flows, burst, encoder, state, ks, seed, *rest):
        if len(evaluations) == 2:
            raise KeyboardInterrupt
        evaluations.append((seed, encoder.embedding_dim))
        return evaluate(spark, data_dir, flows, burst, encoder, state, ks, seed, *rest)

    def counted(spark, data_dir, flows, burst, encoder, state, ks, seed, *rest):
        evaluations.append((seed, encoder.embedding_dim))
        return evaluate(spark, data_dir, flows, burst, encoder, state, ks, seed, *rest)

    one_by_one = lambda spark, task, arguments: [task(*a) for a in arguments]
    monkeypatch.setattr(grid_evaluation, "side_by_side", one_by_one)
    monkeypatch.setattr(grid_evaluation, "fit_side_by_side", counted_fit)
    monkeypatch.setattr(grid_evaluation.enc, "encoder_runs", stopped)
    with pytest.warns(UserWarning, match="no baseline at cut-off 0.0001"), pytest.raises(KeyboardInterrupt):
        jobs.grid_evaluation(spark, folder, TRAINING, out)
    monkeypatch.setattr(grid_evaluation.enc, "encoder_runs", counted)
    with pytest.warns(UserWarning, match="no baseline"):
        runs = jobs.grid_evaluation(spark, folder, TRAINING, out).toPandas().sort_values("run_order")
    every = [(13, 16), (13, 8), (5, 16), (5, 8)]
    assert fits == [every] and evaluations == every
    assert list(zip(runs.seed, runs.method)) == [(s, m) for s in (13, 5) for m in ("burst", *["embedding", "fused"] * 2)]
    assert len({tuple(r) for r in runs[runs.method == "embedding"][list(METRICS)].round(12).to_numpy()}) > 1
    reports = {name for _, names, _ in os.walk(f"{out}/reports") for name in names if name.startswith("report=")}
    assert len(reports) == 3
