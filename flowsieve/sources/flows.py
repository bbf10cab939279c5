"""Flow captures on Parquet, and the dataset profiles that name their columns.

Every table is read with Spark's Parquet reader, so filters and column
selections reach the scan.  A row's position in file order (``row_no``) comes
from the reader's ``_metadata.row_index``; when a table spans several files,
files are taken in path order and offset by the row counts of the files
before them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.functions.columns import edge_key
from flowsieve.workspace import exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, row_no: str | None = None) -> DataFrame:
    """Read a Parquet table; with ``row_no`` add its 0-based position in file order."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    df = spark.read.parquet(path)
    if row_no is None:
        return df
    cols = df.columns
    meta = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    files = df.inputFiles()
    if len(files) <= 1:
        return meta.select(*cols, F.col("_row_index").cast("long").alias(row_no))
    # One row per input file: the offset table's size is known in advance.
    counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    if len(files) <= 100_000:
        offsets = F.broadcast(offsets)
    return meta.join(offsets, "_file").select(
        *cols, (F.col("_off") + F.col("_row_index")).cast("long").alias(row_no)
    )


@dataclass(frozen=True)
class FlowProfile:
    """Where a capture lives and what its role columns are called."""

    name: str
    flows_table: str
    src: str
    dst: str
    tick: str
    label: str
    edge: str | None
    excluded: tuple[str, ...]
    excluded_substring: str | None
    candidates_table: str | None
    split: int | None


# Non-feature columns of each capture, in the exporters' lower-case names.
NETFLOW_EXCLUDED = (
    "source_ip", "destination_ip", "source_port", "destination_port", "timestamp",
    "flow_end_milliseconds", "dns_query_id", "ftp_command_ret_code", "label", "attack", "edge",
)
CIC_EXCLUDED = (
    "flow_id", "source_ip", "source_port", "destination_ip", "destination_port", "protocol",
    "timestamp", "label", "edge",
)

PROFILES = {
    # NetFlow capture: the baseline candidates are its own early ticks.
    "unsw": FlowProfile(
        "unsw", "netflow", "source_ip", "destination_ip", "timestamp", "label", None,
        NETFLOW_EXCLUDED, None, None, 144,
    ),
    # Five-day capture: the baseline candidates are the separate Tuesday file.
    "cicids2017": FlowProfile(
        "cicids2017", "cic_flows", "source_ip", "destination_ip", "timestamp", "label", "edge",
        CIC_EXCLUDED, "flag", "cic_tuesday", None,
    ),
}


def profile(name: str) -> FlowProfile:
    key = (name or "").strip().lower()
    if key not in PROFILES:
        raise ValueError(f"unknown dataset profile {name!r}; known: {sorted(PROFILES)}")
    return PROFILES[key]


_NUMERIC_TICK = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_LABEL_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.BooleanType)


def check_roles(df: DataFrame, p: FlowProfile, path: str) -> None:
    """Fail early when a role column is missing or has an unusable type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    wanted = {p.src: (T.StringType,), p.dst: (T.StringType,), p.tick: _NUMERIC_TICK, p.label: _LABEL_TYPES}
    if p.edge:
        wanted[p.edge] = (T.StringType,)
    for name, types in wanted.items():
        if name not in fields:
            raise ValueError(f"{path}: role column {name!r} is missing for profile {p.name!r}")
        if not isinstance(fields[name], types):
            raise ValueError(
                f"{path}: role column {name!r} has type {fields[name].simpleString()}, "
                f"expected one of {[t.__name__ for t in types]}"
            )


def with_roles(df: DataFrame, p: FlowProfile) -> DataFrame:
    """Add the common role columns src, dst, tick, label and edge."""
    edge = F.col(p.edge) if p.edge else edge_key(p.src, p.dst)
    return df.withColumns({
        "src": F.col(p.src),
        "dst": F.col(p.dst),
        "tick": F.col(p.tick).cast("long"),
        "label": F.col(p.label).cast("int"),
        "edge": edge,
    })


def load_flows(spark: SparkSession, data_dir: str, profile_name: str, row_no: str | None = "row_no") -> DataFrame:
    """All flows of a capture with their original columns plus the role columns."""
    p = profile(profile_name)
    path = table_path(data_dir, p.flows_table)
    df = read_table(spark, path, row_no)
    check_roles(df, p, path)
    if p.edge is None and "edge" in df.columns:
        df = df.drop("edge")
    return df


def load_candidates(spark: SparkSession, data_dir: str, profile_name: str, row_no: str | None = None) -> DataFrame:
    """The rows a baseline may be drawn from, with role columns added.

    For a profile with a separate candidates file every row of that file is a
    candidate; otherwise the flows up to the profile's split tick are.
    """
    p = profile(profile_name)
    if p.candidates_table:
        path = table_path(data_dir, p.candidates_table)
        df = read_table(spark, path, row_no)
        check_roles(df, p, path)
        return with_roles(df, p)
    df = load_flows(spark, data_dir, profile_name, row_no)
    return with_roles(df, p).where(F.col("tick") <= F.lit(p.split))


def flow_scan(spark: SparkSession, data_dir: str, profile_name: str) -> DataFrame:
    """Flows of a capture under common role names: row_no, src, dst, tick, label, edge."""
    p = profile(profile_name)
    df = with_roles(load_flows(spark, data_dir, profile_name), p)
    return df.select("row_no", "src", "dst", "tick", "label", "edge")
