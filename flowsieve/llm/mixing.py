"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by weight, up to a limit of repeats.
Within a source, documents are expected in the mix about equally often, longer
ones somewhat more often than short ones.  A document expected 1.4 times is
taken once for certain and has an inclusion probability ``p`` of 0.4 for one
more copy.  These copies are an order sample of fixed size: with a uniform
number ``u``, documents rank by ``(u / (1 - u)) / (p / (1 - p))``, and as many
of the first are taken as their probabilities add up to.  Documents are ranked
among those of about their own length, so that the words drawn add up to the
source's target as well; swapping one pair of documents makes up for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]++"
#: Documents of this many words have half the worth that very long ones come near to.
MIDDLE_LENGTH = 200
CLASSES_PER_DOUBLING = 8
# Worths and chances are whole numbers of these parts: their sums are the same in any order.
WORTH_UNITS = 1000
CHANCE_UNITS = 1 << 30


def _targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Per source its number in name order and its target; what a full source cannot take goes to the others.

    With sources ordered by how soon they fill up, the full ones come first.
    A source is full when its limit is below its share of what the sources
    before it leave.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights))
    limits = numbered.withColumn("weight", weight).withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    levels = limits.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)  # the first one's
    return levels.select(
        "source", "source_no", "source_size", "source_worth",
        F.when(F.col("full"), F.col("limit")).otherwise(shared * F.col("weight")).alias("target"),
    )


def _uniform(row: Column) -> Column:
    """A number in (0, 1) that depends on the row's content alone."""
    return (F.pmod(row, F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _expected_copies(most_repeats: float) -> Column:
    """How often a document should come up: its source's mean, more for long and less for short documents.

    Weighted by words, the differences add up to 0, so the source meets its
    target.  They use half the room that the limits 0 and ``most_repeats`` leave.
    """
    mean = F.col("target") / F.col("source_size")
    mean_worth = F.col("source_worth") / F.col("source_size")
    room = F.least(mean / mean_worth, (most_repeats - mean) / (WORTH_UNITS - mean_worth))
    return mean + 0.5 * room * (F.col("worth") - mean_worth)


def _places(ranked: DataFrame) -> DataFrame:
    """Per source and length class how many documents are drawn: the sum of their chances, rounded.

    What rounding leaves over passes on to the next class, from a random
    start, so that each class gets its sum on average and the source gets it in full.
    """
    by_class = Window.partitionBy("source_no").orderBy("length_class")
    reached = F.floor(F.sum("chances").over(by_class) / CHANCE_UNITS + F.col("start"))
    return (
        ranked.groupBy("source_no", "length_class")
        .agg(F.sum("chance").alias("chances"), F.first("start").alias("start"))
        .withColumn("reached", reached)
        .select(
            "source_no", "length_class",
            (F.col("reached") - F.coalesce(F.lag("reached").over(by_class), F.lit(0))).alias("places"),
        )
    )


def _ends_of_order(ranked: DataFrame) -> DataFrame:
    """Per source and length class the slice and the place in it up to which documents are drawn.

    Only the slice in which the last place falls is looked at row by row.
    """
    group = ["source_no", "length_class"]
    by_slice = Window.partitionBy(*group).orderBy("slice")
    slices = (
        ranked.groupBy(*group, "slice").agg(F.count("*").alias("documents"))
        .withColumn("reached", F.sum("documents").over(by_slice))
        .join(_places(ranked), group)
        .where(F.col("reached") >= F.col("places"))
        .groupBy(*group)
        .agg(F.min_by(F.struct("slice", (F.col("places") - F.col("reached") + F.col("documents")).alias("left")), "slice").alias("end"))
        .select(*group, "end.*")
    )
    in_order = Window.partitionBy(*group).orderBy("order")  # equal places count together
    return (
        ranked.join(slices, [*group, "slice"])
        .withColumn("fits", F.count("*").over(in_order) <= F.col("left"))
        .groupBy(*group, F.col("slice").alias("end_slice"))
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.lit(-1.0)).alias("end_order"))
    )


def _swaps(drawn: DataFrame) -> DataFrame:
    """Per source one document that leaves the sample and the one for it that best closes the gap to the target.

    Documents of equal length count as one.  Those in the sample stand at
    their length, the others at their length less the missing words, so that
    the best pair are neighbours.
    """
    size, in_sample = F.col("size"), F.col("drawn") == 1
    words = F.sum(size * (F.col("certain") + F.col("drawn")))
    gaps = drawn.groupBy("source_no").agg((F.first("target") - words).alias("gap"))  # negative: too many words
    nearest_to_end = F.when(in_sample, -F.col("order")).otherwise(F.col("order"))
    lengths = (
        drawn.where((size > 0) & (F.col("chance") > 0))
        .groupBy("source_no", "drawn", "size")
        .agg(F.min_by(F.struct("id", "text_key"), nearest_to_end).alias("document"))
        .join(gaps, "source_no")
        .withColumn("at", size - F.when(in_sample, 0.0).otherwise(F.col("gap")))
    )
    leaving = F.last(F.when(in_sample, F.struct("at", "document")), ignorenulls=True)
    by_source = Window.partitionBy("source_no")
    shorter, longer = leaving.over(by_source.orderBy("at", "drawn")), leaving.over(by_source.orderBy(F.desc("at"), "drawn"))
    off_by = F.abs(F.col("at") - F.col("leaves.at"))
    return (
        lengths.withColumn("neighbours", F.array(shorter, longer))
        .where(~in_sample)
        .withColumn("leaves", F.explode("neighbours"))
        .where(off_by < F.abs("gap"))
        .groupBy("source_no")
        .agg(F.min_by(F.array("document", "leaves.document"), F.struct(off_by, size)).alias("swapped"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    most_repeats: int = 3,
    seed: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    slices: int = 1024,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id``, ``text_key`` (hash of the text), ``size`` in words,
    ``source_size``, ``target`` (words the document's source should give),
    ``expected`` (copies the document should have on average), ``copies`` and
    ``taken`` = size x copies.  Sources in name order, null last, get
    ``weights`` in turn; targets add up to the size of all documents and none
    is above ``most_repeats`` times its source.

    There is one output row per input row.  A null or empty text has size 0
    and is never taken.  Repeated rows have one place in the order and are
    taken together.  Other columns are ignored; an empty table gives no rows.
    In a source of a few dozen documents, the pair swapped to meet the target
    shifts the average number of copies by up to about 0.1.
    ``slices`` cuts the order of each source and length class into pieces, so
    that no task sorts a whole source.
    """
    size = F.col("size")
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "mix-sizes",
    ).withColumn("worth", F.floor(WORTH_UNITS * size / (size + MIDDLE_LENGTH)))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(size * F.col("worth")).alias("source_worth")
    )
    sources = stored(
        _targets(totals, weights, most_repeats)
        .withColumn("start", _uniform(F.xxhash64(F.lit(seed), "source")))
        .withColumnRenamed("source", "name"),
        "mix-sources",
    )
    draw = _uniform(F.xxhash64(F.lit(seed), "id", "text_key"))
    chance = F.col("chance") / CHANCE_UNITS
    against = draw * (1 - chance)
    ranked = stored(
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("expected", F.when(size > 0, _expected_copies(most_repeats)).otherwise(0.0))
        .withColumn("certain", F.floor("expected"))
        .withColumn("chance", F.floor((F.col("expected") - F.col("certain")) * CHANCE_UNITS))
        .withColumn("order", against / (against + chance * (1 - draw)))  # odds / (1 + odds)
        .withColumn("slice", F.floor(F.col("order") * slices))
        .withColumn("length_class", F.floor(CLASSES_PER_DOUBLING * F.log2(F.greatest(size, F.lit(1)))))
        .drop("name", "worth", "source_worth"),
        "mix-order",
    )
    ends = _ends_of_order(ranked.where(size > 0))
    in_order = (F.col("slice") < F.col("end_slice")) | (
        (F.col("slice") == F.col("end_slice")) & (F.col("order") <= F.col("end_order"))
    )
    drawn = stored(
        ranked.join(ends, ["source_no", "length_class"], "left")
        .withColumn("drawn", F.coalesce(in_order, F.lit(False)).cast("bigint"))
        .drop("end_slice", "end_order", "slice", "start", "length_class"),
        "mix-drawn",
    )
    swaps = stored(_swaps(drawn), "mix-swaps")
    swapped = F.coalesce(F.array_contains("swapped", F.struct("id", "text_key")), F.lit(False))
    extra = F.when(swapped, 1 - F.col("drawn")).otherwise(F.col("drawn"))
    return (
        drawn.join(swaps, "source_no", "left")
        .withColumn("copies", F.when(size > 0, F.col("certain") + extra).otherwise(0).cast("bigint"))
        .select(
            "id", "text_key", "size", "source_size", "target", "expected", "copies",
            (size * F.col("copies")).alias("taken"),
        )
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mix_sources(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies", "expected"
    )
