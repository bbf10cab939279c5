"""Run tables, summaries, winners, grids and CSV reports."""

import pytest

from _util import check_against_sql
from flowsieve.operators import grid as gr
from flowsieve.plans import jobs

# Run rows made up for the test: (method, k, seed, AUPR).
GOLDEN = [
    ("burst", None, 1, 0.4), ("burst", None, 2, 0.4),
    ("embedding", 2, 1, 0.85), ("embedding", 2, 2, 0.85),
    ("embedding", 3, 1, 0.6), ("embedding", 3, 2, 0.7),
    ("fused", 2, 1, 0.9), ("fused", 2, 2, 0.5),
    ("fused", 3, 1, 0.8), ("fused", 3, 2, 0.8),
]
SCHEMA = ("run_order long, experiment_id long, dataset string, shard int, seed long, method string, "
          "cut_off double, embedding_dim int, temperature double, batch_size int, k_skmeans int, k_odaes int, "
          "AUROC double, AUPR double, ACC double, Precision double, Recall double, F1 double, f1_percentile double")


def _runs(spark, rows=GOLDEN, extra=()):
    data = []
    for i, (m, k, seed, aupr) in enumerate(list(rows) + list(extra)):
        model = m != "burst"
        data.append((i, 0, "unsw", 0, seed, m, 1.0, 128 if model else None, 0.1 if model else None,
                     256 if model else None, k, None, 0.5, aupr, 0.5, 0.5, 0.5, 0.5, 90.0))
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("job,sql", [
    (jobs.parameter_grid_runs, gr.PARAMETER_GRID_SQL),
    (jobs.cutoff_shard_plan, gr.CUTOFF_SHARDS_SQL),
])
def test_jobs_match_sql(spark, duck, small_dir, job, sql):
    check_against_sql(job(spark, small_dir), duck, sql)


def test_grid_order(spark):
    settings = spark.createDataFrame(
        [("seeds", 0, 13.0), ("cut_off", 0, 0.5), ("cut_off", 1, 1.0), ("embedding_dim", 0, 64.0),
         ("temperature", 0, 0.1), ("batch_size", 0, 256.0), ("k_skmeans", 0, 2.0), ("k_skmeans", 1, 3.0),
         ("k_skmeans", 2, 2.0)], "setting string, position int, value double")
    got = [(r["method"], r["cut_off"], r["k_skmeans"]) for r in gr.parameter_grid(settings).orderBy("run_order").collect()]
    assert got == [("burst", 0.5, None), ("embedding", 0.5, 2), ("embedding", 0.5, 3), ("fused", 0.5, 2),
                   ("fused", 0.5, 3), ("burst", 1.0, None), ("embedding", 1.0, 2), ("embedding", 1.0, 3),
                   ("fused", 1.0, 2), ("fused", 1.0, 3)]
    shards = [(r["position"], r["shard"]) for r in gr.cutoff_shards(settings, 2).orderBy("position").collect()]
    assert shards == [(0, 0), (1, 1)]
