"""Where patterns match in a text, with built-in functions only.

Positions are code points from 0, ends exclusive.  A span is a struct of
``start``, ``kind_no``, ``kind``, ``end`` and the matched ``text``, so that an
array of spans sorts by start and then by the order in which kinds are listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,kind_no:int,kind:string,end:bigint,text:string>"
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where ``use`` takes it several times or in a loop."""
    return F.transform(F.array(value), use)[0]


def _sums_of_block(sizes: Column, before: Column) -> Column:
    empty = F.array().cast("array<bigint>")
    return F.aggregate(
        sizes,
        F.struct(before.cast("bigint").alias("total"), empty.alias("sums")),
        lambda acc, size: F.struct(
            (acc.total + size).cast("bigint").alias("total"),
            F.concat(acc.sums, F.array((acc.total + size).cast("bigint"))).alias("sums"),
        ),
        lambda acc: acc.sums,
    )


def running_sums(sizes: Column) -> Column:
    """Running totals of an array, in blocks so that long arrays stay cheap."""
    numbers = lambda sizes: F.when(
        F.size(sizes) > 0, F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    ).otherwise(F.array().cast("array<int>"))
    in_blocks = lambda sizes: F.transform(numbers(sizes), lambda b: F.slice(sizes, b * BLOCK + 1, BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def summed(blocks: Column) -> Column:
        totals = F.transform(blocks, total)
        offsets = F.zip_with(_sums_of_block(totals, F.lit(0)), totals, lambda end, size: end - size)
        return F.flatten(F.zip_with(blocks, offsets, _sums_of_block))

    return once(once(sizes, in_blocks), summed)


def find_spans(
    text: Column,
    kind: str,
    kind_no: int,
    pattern: str,
    only_if: Column,
    keep: Callable[[Column], Column] | None = None,
    measure: Callable[[Column], Column] = F.length,
) -> Column:
    """Leftmost non-overlapping matches of ``pattern``; ``keep`` judges each matched string.

    ``only_if`` is a cheap test that every text with a match passes; other
    texts are not searched.  Positions count what ``measure`` counts in a
    piece of text: code points, or words where matches begin and end at words.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda piece: measure(piece).cast("bigint"))

    def placed(matches: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: gap + measure(match))
        return F.zip_with(
            running_sums(steps),
            matches,
            lambda end, match: F.struct(
                (end - measure(match)).cast("bigint").alias("start"),
                F.lit(kind_no).alias("kind_no"),
                F.lit(kind).alias("kind"),
                end.cast("bigint").alias("end"),
                match.alias("text"),
            ),
        )

    found = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    kept = F.filter(found, lambda span: keep(span.text)) if keep else found
    return F.when(only_if, kept).otherwise(F.array().cast(f"array<{SPAN}>")).cast(f"array<{SPAN}>")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span in sorted order, joined by commas."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")
