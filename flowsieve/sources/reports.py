"""CSV reports of grid evaluations.

Every experiment has a folder of its own with up to three reports:
``<out>/experiment_id=<id>/report=<name>/``, each one file with a header row
and no index column.  A report without rows is not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORTS = ("all_scores_flat", "selected_params_means_all_methods", "best_aupr_per_method")


def write_report(df: DataFrame, name: str, out_dir: str) -> None:
    """Adds the report ``name`` to the folder of every experiment that has rows in it.

    Rows keep their ``experiment_id`` in the file as well as in the folder's
    name.  An experiment's report goes through one task, as one file.
    """
    df.select(F.col("experiment_id").alias("_experiment"), "*").withColumn("report", F.lit(name)).repartition(
        "_experiment"
    ).withColumnRenamed("experiment_id", "id").withColumnRenamed("_experiment", "experiment_id").write.mode(
        "append"
    ).option("header", True).partitionBy("experiment_id", "report").csv(out_dir)


def read_report(spark: SparkSession, name: str, out_dir: str, like: DataFrame) -> DataFrame:
    """The rows of one report over all experiments, with the schema of the frame it came from."""
    schema = ", ".join(
        f"`{'id' if f.name == 'experiment_id' else f.name}` {f.dataType.simpleString()}" for f in like.schema.fields
    )
    back = spark.read.option("header", True).schema(f"{schema}, experiment_id bigint, report string").csv(out_dir)
    return back.where(F.col("report") == name).drop("experiment_id", "report").withColumnRenamed("id", "experiment_id")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the named reports below ``out_dir``; return (experiment_id, report, rows) read back."""
    counts = spark.createDataFrame([], "experiment_id bigint, report string, rows bigint")
    written = {name: reports[name] for name in REPORTS if name in reports and not reports[name].isEmpty()}
    for name, df in written.items():
        write_report(df, name, out_dir)
    for name, df in written.items():
        rows = read_report(spark, name, out_dir, df).groupBy("experiment_id").agg(F.count("*").alias("rows"))
        counts = counts.unionByName(rows.withColumn("report", F.lit(name)))
    return counts
