"""Shared storage locations taken from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session.

    Jobs that cut lineage or publish intermediate tables write below this
    folder, so that a lost executor never takes data with it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/flowsieve/{purpose}-{uuid.uuid4().hex}"


def _in_store(spark: SparkSession, path: str):
    """The path's file system, whatever store it names, and the path as that system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    store, found = _in_store(spark, path)
    return store.exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds, sorted; none if there is no such folder."""
    store, found = _in_store(spark, path)
    return sorted(entry.getPath().getName() for entry in store.listStatus(found)) if store.exists(found) else []


def settle(spark: SparkSession, draft: str, path: str) -> None:
    """Rename what was written to ``draft``; if another run has settled at ``path`` meanwhile, its work stays."""
    store, found = _in_store(spark, path)
    if not store.exists(found):
        store.rename(_in_store(spark, draft)[1], found)


def draft_of(path: str) -> str:
    """A fresh place beside ``path``; Spark's readers pass over names that begin with an underscore."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/_draft-{name}-{uuid.uuid4().hex}"


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` so that ``path`` only ever holds the whole table."""
    draft = draft_of(path)
    df.write.parquet(draft)
    settle(df.sparkSession, draft, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    Used on reduced tables (histograms, per-tick scores) that several later
    steps read: the plan downstream stays small, and a lost executor only
    costs recomputing from the stored copy, not from the raw flows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
