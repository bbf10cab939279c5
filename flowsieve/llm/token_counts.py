"""Exact token counts of texts, looked up word by word.

The tokeniser never joins characters across the start of a word or a line end,
so a text has as many tokens as its words have in sum.  A small table with the
lengths of frequent words travels to every task; what it lacks is tokenised
once by each Python worker, which remembers it.  No words are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.language import vocabulary_path
from flowsieve.llm.tables import read

#: A line end, or a word with the spaces before it; the tokeniser writes a space as "▁".
WORD = re.compile(r"\n|[ ▁]*[^ ▁\n]+|[ ▁]+")
TOKEN_LIMIT = 4096


def words_of(text: str) -> Iterator[str]:
    """The words whose tokens make up the text's; the tokeniser puts a space before every text."""
    return map(re.Match.group, WORD.finditer(" " + text)) if text else iter(())


class WordLengths(dict):
    """Number of tokens by word.  Words not seen before are tokenised, and kept if they are short."""

    MOST_WORDS, LONGEST_WORD = 500_000, 64

    def __init__(self, vocabulary: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
            raise ValueError(f"{vocabulary} has pieces that reach over the start of a word")
        self.line_end = len(self.model.encode("\n"))

    def __missing__(self, word: str) -> int:
        length = len(self.model.encode("\n" + word)) - self.line_end
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = length
        return length

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, words_of(text or "")))


@lru_cache(maxsize=1)
def word_lengths(vocabulary: str) -> WordLengths:
    """The lengths that this Python worker knows so far."""
    return WordLengths(vocabulary)


def frequent_word_lengths(
    docs: DataFrame, vocabulary: str, text_col: str = "text", sample_rows: int = 1_000, most_words: int = 50_000
) -> dict[str, int]:
    """Token counts of the commonest words in about ``sample_rows`` of the texts, at most ``most_words``.

    The table only saves time: counts are the same with any table.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    share = min(1.0, sample_rows / max(1, texts.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, found = word_lengths(vocabulary), Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                found.update(words_of(text))
        common = [word for word, _ in found.most_common(most_words) if len(word) <= WordLengths.LONGEST_WORD]
        yield pd.DataFrame({"word": pd.Series(common, dtype=object), "length": [lengths[word] for word in common]})

    # The sample is small by its size in rows, so one task counts its words.
    sample = texts.sample(share, seed=1).repartition(1)
    return {row.word: row.length for row in sample.mapInPandas(count, "word string, length long").collect()}


def count_tokens(
    docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "n_tokens", sample_rows: int = 1_000
) -> DataFrame:
    """Adds ``out``: the number of tokens of each whole text, without begin or end tokens.

    ``vocabulary`` is the path of a SentencePiece model, the same on every
    executor.  A null or empty text has 0 tokens; names of special tokens
    inside a text count as ordinary text.  Repeated rows are counted each.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_word_lengths(docs, vocabulary, text_col, sample_rows)
    )

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = word_lengths(vocabulary)
        lengths.update(frequent.value)
        for texts in batches:
            yield pd.Series([lengths.of_text(text) for text in texts], dtype="int64")

    return docs.withColumn(out, n_tokens(F.col(text_col)))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is longer than a training window of 4096 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path()).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
