"""Ordered sums and lookups on tables with one dominant value."""

import random

import pytest
from pyspark.sql import functions as F

from flowsieve.operators.calibration import look_up
from flowsieve.operators.ordering import in_sorted_parts, running_totals


def test_running_totals_in_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0.0, 0.0, 1.5, 2.0]), i, rng.randrange(9)) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, v double, id long, n long").repartition(9)
    for descending in (True, False):
        found = running_totals(table, "v", ["n"], ["g"], descending, tie_col="id").collect()
        sign = -1 if descending else 1
        want = {(g, i): sum(m for h, w, j, m in rows if h == g and (sign * w, j) <= (sign * v, i)) for g, v, i, _ in rows}
        assert {(r.g, r.id): r.n_cum for r in found} == want


@pytest.fixture
def small_partitions(spark):
    keys = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key in keys:
        spark.conf.unset(key)


def test_ties_are_spread(spark, small_partitions):
    rows = spark.range(300_000).select("id", F.lit(0).alias("tie"))
    sizes = [r["count"] for r in in_sorted_parts(rows, F.col("tie"), F.col("id")).groupBy("_part").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 2 * 300_000 / len(sizes)


def test_common_scores_are_looked_up_apart(spark):
    rows = [(i, 0.0 if i % 3 else float(i % 50), "g" if i % 7 else None) for i in range(6_000)] + [(-1, None, "g"), (-2, 99.0, "g")]
    table = [(float(v), g, f"{v}{g}") for v in range(50) for g in ("g", None)]
    found = look_up(
        spark.createDataFrame(rows, "id long, score double, g string"), spark.createDataFrame(table, "v double, g string, name string"),
        {"g": "g", "score": "v"}, ["name"],
    )
    assert found.columns == ["id", "score", "g", "name"]
    names = {(v, g): name for v, g, name in table}
    assert {r.id: r.name for r in found.collect()} == {i: names.get((v, g)) for i, v, g in rows}
    assert found.count() == len(rows)
