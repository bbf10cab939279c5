"""Prepares a training corpus from the documents table.

Five stages follow one another; each reads what the one before has written:
documents without a language go, repeated passages are cut out, one document
of each group of near duplicates stays, documents that hold benchmark items
go, and the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import items_in
from flowsieve.llm.language import fit_languages, language_of, vocabulary_path
from flowsieve.llm.line_chunks import remove_repeated_chunks
from flowsieve.llm.mixing import mix_sources
from flowsieve.llm.near_duplicates import near_duplicates
from flowsieve.llm.tables import read, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: one that is more probable than all others together.

    Where no document has a language to learn from, all with letters stay.
    """
    model = fit_languages(docs, vocabulary_path())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["score"] > 0.5)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document holds."""
    return remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))


def _same_document(one: str, other: str):
    same_id = F.col(f"{one}.id").eqNullSafe(F.col(f"{other}.id"))
    return same_id & (F.col(f"{one}.text_key") == F.col(f"{other}.text_key"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows count once."""
    found = near_duplicates(docs.select("doc_id", "text"))
    # Fewer documents go than stay. Stored, their list has a known size, and a short one is sent to the texts.
    dropped = stored(found.where("not keep").select(F.col("doc_id").alias("id"), "text_key").distinct(), "near-duplicates-dropped")
    once = _with_text_key(docs.dropDuplicates(["doc_id", "text"])) if _repeats(docs) else _with_text_key(docs)
    return once.alias("d").join(dropped.alias("k"), _same_document("d", "k"), "left_anti").select("row.*")


def _repeats(docs: DataFrame) -> bool:
    """Whether any id occurs twice."""
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(items_in(F.col("text"), read(spark, sf_dir, "benchmark"))) == 0)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: every document as often as its source's target asks for, numbered by ``copy``."""
    mix = mix_sources(docs).where("copies > 0").select("id", "text_key", "copies").distinct()
    taken = _with_text_key(docs).alias("d").join(mix.alias("m"), _same_document("d", "m"))
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``, storing each one's result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
