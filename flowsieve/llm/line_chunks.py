"""Removes passages of several lines that other documents hold as well.

A document is cut into chunks of lines where a rolling hash of neighbouring
lines says so, so a passage is cut in the same places wherever it stands.  A
long line is a chunk of its own.  Blank and short chunks are looked up together
with their neighbours, as they say little alone.  Chunks that occur more than
once keep their first occurrence.  The others are repeats once their bytes are
compared with the first, and are removed where neighbouring repeats add up to a
passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.tables import document_key, read, stored


def cut_lines(lines: list[str], lines_per_chunk: int, long_line: int) -> list[tuple[int, int, int]]:
    """(first line, lines, words) of each chunk.

    A chunk ends where the hash of the last two lines is a multiple of
    ``lines_per_chunk``, and on both sides of a line of ``long_line`` words.
    """
    chunks, begin, total, before = [], 0, 0, 0
    for i, line in enumerate(lines):
        words, own = len(line.split()), crc32(line.encode("utf-8", "replace"))
        if words >= long_line and i > begin:
            chunks.append((begin, i - begin, total))
            begin, total = i, 0
        total += words
        if words >= long_line or (before * 31 + own) % 1_000_003 % lines_per_chunk == 0:
            chunks.append((begin, i + 1 - begin, total))
            begin, total = i + 1, 0
        before = own
    if begin < len(lines):
        chunks.append((begin, len(lines) - begin, total))
    return chunks


def widened(chunks: list[tuple[int, int, int]], chunk_words: int) -> list[tuple[int, int]]:
    """(first line, lines) of what is looked up: chunks of ``chunk_words`` words or more.

    A smaller chunk is taken twice, with the chunks after it and with those
    before it, up to that many words; so a repeated passage is covered to both
    ends.  Of neighbouring chunks without words only the outermost are widened.
    """
    found = set()
    for step in (1, -1):
        for i, (_, _, words) in enumerate(chunks):
            before, last = i - step, i
            if words == 0 and 0 <= before < len(chunks) and chunks[before][2] == 0:
                continue
            while words < chunk_words and 0 <= last + step < len(chunks):
                last += step
                words += chunks[last][2]
            if words >= chunk_words:
                begin, end = chunks[min(i, last)], chunks[max(i, last)]
                found.add((begin[0], end[0] + end[1] - begin[0]))
    return sorted(found)


def _chunks(lines_per_chunk: int, long_line: int, chunk_words: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key_id, key_text, text in batch.itertuples(index=False):
                lines = text.split("\n")
                for line, n in widened(cut_lines(lines, lines_per_chunk, long_line), chunk_words):
                    chunk = "\n".join(lines[line : line + n]).encode("utf-8", "replace")
                    hashed = int.from_bytes(blake2b(chunk, digest_size=8).digest(), "big", signed=True)
                    rows.append((key_id, key_text, hashed, line, n))
            yield pd.DataFrame(rows, columns=["key_id", "key_text", "chunk", "line", "lines"])

    return cut


def without_repeats(text: str, repeats: list[dict], least_words: int) -> str:
    """``text`` without those runs of neighbouring or overlapping repeats that have ``least_words`` words or more.

    Each repeat has its first ``line``, its number of ``lines`` and the ``bytes`` that they must equal.
    """
    lines, passages = text.split("\n"), []
    for repeat in sorted(repeats, key=lambda r: r["line"]):
        begin, end = repeat["line"], repeat["line"] + repeat["lines"]
        if "\n".join(lines[begin:end]) == repeat["bytes"]:
            if not passages or passages[-1][1] < begin:
                passages.append([begin, begin])
            passages[-1][1] = max(passages[-1][1], end)
    for begin, end in reversed(passages):
        if sum(len(line.split()) for line in lines[begin:end]) >= least_words:
            del lines[begin:end]
    return "\n".join(lines)


def remove_repeated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lines_per_chunk: int = 2,
    long_line: int = 20,
    chunk_words: int = 8,
    least_words: int = 40,
) -> DataFrame:
    """``docs`` with repeated passages of lines removed from ``text_col``.

    Chunks of fewer than ``chunk_words`` words are looked for together with
    their neighbours; repeated chunks are removed where they form a passage of
    at least ``least_words`` words.  The occurrence in the document with the smallest id (as text)
    stays.  Rows and other columns stay as they are;
    a text of which nothing is left becomes empty.  Null texts stay null.
    Rows that repeat both id and text are one document: they all keep, or all
    lose, the same lines.
    """
    key = document_key(id_col, text_col)
    lines = lambda text, at: F.array_join(F.slice(F.split(text, "\n", -1), at["line"] + 1, at["lines"]), "\n")
    chunks = stored(
        docs.where(F.col(text_col).isNotNull()).select(key.alias("key"), F.col(text_col).alias("text"))
        .select("key.id", F.col("key.text").alias("hash"), "text")
        .mapInPandas(
            _chunks(lines_per_chunk, long_line, chunk_words),
            "key_id string, key_text long, chunk long, line int, lines int",
        )
        .select(F.struct(F.col("key_id").alias("id"), F.col("key_text").alias("text")).alias("key"), "chunk", "line", "lines"),
        "line-chunks",
    )
    first = chunks.groupBy("chunk").agg(F.min(F.struct("key", "line", "lines")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("chunk", "first"), "first-chunks")
    texts = (
        docs.select(key.alias("key"), F.col(text_col).alias("text"))
        .join(first.select(F.col("first.key").alias("key"), "first", "chunk"), "key")
        .select("chunk", "first", lines(F.col("text"), F.col("first")).alias("bytes"))
        .dropDuplicates(["chunk"])
    )
    # Widened chunks can overlap their own first occurrence, which stays.
    apart = (F.col("key") != F.col("first.key")) | (F.col("line") >= F.col("first.line") + F.col("first.lines"))
    repeats = (
        chunks.join(stored(texts, "first-chunk-texts"), "chunk")
        .where(apart)
        .groupBy("key").agg(F.collect_set(F.struct("line", "lines", "bytes")).alias("repeats"))
    )

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_repeats(t, r, least_words) for t, r in zip(texts, repeats)], dtype=object)

    text, repeated = F.col(f"row.`{text_col}`"), F.col("repeats").isNotNull()
    # Only texts with repeats travel to Python.
    rest = F.when(repeated, cleaned(F.when(repeated, text), F.col("repeats"))).otherwise(text)
    return (
        docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
        .join(repeats, "key", "left")
        .select(*[rest.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
    )


def line_chunk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and its number of lines left."""
    docs = remove_repeated_chunks(read(spark, folder, "documents"))
    return docs.select("doc_id", "text", F.size(F.split("text", "\n", -1)).cast("bigint").alias("n_lines"))
