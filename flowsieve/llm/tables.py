"""Reading the corpus tables, stored intermediate results, and batches of text inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.workspace import scratch_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from the stored columns, also after an executor is
    lost, and Spark knows the table's size when it chooses a join.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def may_be_among(rows: DataFrame, key: str, among: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``key``, a hash, does not occur in ``among``.

    A following join then moves few rows.  ``among`` is reduced to a map of
    ``bits`` bits, 8 MB at most, however many rows it has.
    """
    place = F.pmod(F.col(key), F.lit(bits)) + 1
    known = among.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_map")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(known), "_bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that equal (id, text) pairs share, also when either is null."""
    return F.struct(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"),
        F.xxhash64(F.col(text)).alias("text"),
    )


def portions(texts: Iterable[str | None], chars: int = 200_000) -> Iterator[list[str]]:
    """Texts in portions of about ``chars`` characters, null as empty; bounds a task's memory."""
    portion, size = [], 0
    for text in texts:
        portion.append(text or "")
        size += len(portion[-1])
        if size >= chars:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion
