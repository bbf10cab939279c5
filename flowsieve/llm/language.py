"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
from left to right; a text's is the product over its words.  The pieces'
probabilities are fitted by expectation maximisation on labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.tables import portions, read, stored

VOCABULARY = "piece_bpe_32k.model"
LONGEST_PIECE = 6
LONGEST_WORD = 32
WORDS_AT_ONCE = 20_000
#: The hash of a piece and its slot in the table.
MULTIPLIER, MIXER, SLOT_BITS = 1_000_003, 0x9E3779B97F4A7C15, 19


class Pieces:
    """The vocabulary's pieces of letters, found in text by a rolling hash.

    Pieces are numbered from 0; letters that are no piece share the next
    number, and the last number, of probability 0, stands for no piece.  Of
    pieces that fall into one slot of the hash table only the first is kept.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = (model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size()))
        kept = sorted({name for name in names if name.isalpha() and len(name) <= LONGEST_PIECE})
        hashes = np.array([self._hash(name) for name in kept], dtype=np.uint64)
        slots, first = np.unique(self._slots(hashes), return_index=True)
        self.letter, self.none, self.size = len(first), len(first) + 1, len(first) + 2
        self.table = np.full(1 << SLOT_BITS, self.none, dtype=np.int32)
        self.table[slots] = np.arange(len(first))
        self.hashes = np.concatenate([hashes[first], np.zeros(2, dtype=np.uint64)])

    @staticmethod
    def _hash(name: str) -> int:
        value = 0
        for c in name:
            value = (value * MULTIPLIER + ord(c)) % (1 << 64)
        return value

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(MIXER)) >> np.uint64(64 - SLOT_BITS)

    def starting_at(self, codes: np.ndarray) -> np.ndarray:
        """found[n - 1, i]: the piece of n characters that starts at character i."""
        found = np.full((LONGEST_PIECE, len(codes)), self.none, dtype=np.int32)
        hashes = np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, min(LONGEST_PIECE, len(codes)) + 1):
            hashes = hashes[: len(codes) - n + 1] * np.uint64(MULTIPLIER) + codes[n - 1 :]
            piece = self.table[self._slots(hashes)]
            other = self.letter if n == 1 else self.none
            found[n - 1, : len(hashes)] = np.where(self.hashes[piece] == hashes, piece, other)
        return found


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All characters of the lower-cased texts, and each word's start, length and text number.

    Longest words come first; words over ``LONGEST_WORD`` letters are cut.
    """
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = np.concatenate([[False], _letters()[codes], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    parts = -(-lengths // LONGEST_WORD)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * LONGEST_WORD
    lengths = np.minimum(np.repeat(lengths, parts) - nth * LONGEST_WORD, LONGEST_WORD)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    return codes.astype(np.uint64), starts, lengths, np.searchsorted(ends, starts, side="right")


def _forward(found: np.ndarray, starts: np.ndarray, lengths: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """alpha[end, word, language]: probability of a word up to ``end``, over all segmentations."""
    alpha = np.zeros((int(lengths[0]) + 1, len(starts), probabilities.shape[1]))
    alpha[0] = 1.0
    for end in range(1, len(alpha)):
        reach = int(np.searchsorted(-lengths, -end, side="right"))  # words of this length or more
        for n in range(1, min(LONGEST_PIECE, end) + 1):
            alpha[end, :reach] += alpha[end - n, :reach] * probabilities[found[n - 1, starts[:reach] + end - n]]
    return alpha


def text_log_probabilities(texts: list[str], pieces: Pieces, probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log P(text | language), one row per text, and each text's number of words."""
    codes, starts, lengths, text_no = _words(texts)
    found = pieces.starting_at(codes)
    totals = np.zeros((len(texts), probabilities.shape[1]))
    for at in range(0, len(starts), WORDS_AT_ONCE):
        some = slice(at, at + WORDS_AT_ONCE)
        alpha = _forward(found, starts[some], lengths[some], probabilities)
        scores = np.log(alpha[lengths[some], np.arange(alpha.shape[1])])
        for language, column in enumerate(scores.T):
            totals[:, language] += np.bincount(text_no[some], column, len(texts))
    return totals, np.bincount(text_no, minlength=len(texts))


def expected_uses(texts: list[str], pieces: Pieces, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece is used in texts of one language, over all segmentations."""
    uses = np.zeros(pieces.size)
    codes, starts, lengths, _ = _words(texts)
    found = pieces.starting_at(codes)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        first, length = starts[at : at + WORDS_AT_ONCE], lengths[at : at + WORDS_AT_ONCE]
        alpha = _forward(found, first, length, probabilities[:, None])[:, :, 0]
        word = np.arange(len(first))
        beta = np.zeros((len(alpha) + LONGEST_PIECE, len(first)))
        beta[length, word] = 1 / alpha[length, word]
        for begin in range(len(alpha) - 2, -1, -1):
            reach = int(np.searchsorted(-length, -begin, side="left"))  # words longer than begin
            for n in range(1, LONGEST_PIECE + 1):
                ahead = beta[begin + n, :reach]
                inside = np.flatnonzero(ahead)
                piece = found[n - 1, first[inside] + begin]
                onward = probabilities[piece] * ahead[inside]
                beta[begin, inside] += onward
                uses += np.bincount(piece, alpha[begin, inside] * onward, pieces.size)
    return uses


class LanguageModel:
    """Languages, vocabulary path and piece probabilities (pieces x languages)."""

    def __init__(self, languages: list[str], vocabulary: str, probabilities: np.ndarray):
        self.languages, self.vocabulary, self.probabilities = languages, vocabulary, probabilities


def fit_languages(
    labelled: DataFrame,
    vocabulary: str,
    text_col: str = "text",
    lang_col: str = "lang",
    documents_per_language: int = 1_000,
    rounds: int = 3,
) -> LanguageModel:
    """Piece probabilities per language from rows with text and language.

    Every language of the rows is known.  Each is fitted on all of its texts,
    or on about ``documents_per_language`` of them, chosen by hash; texts that
    repeat count once.  Without any labelled row the model knows no language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64("text"), 1))
    found = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"), F.min("hash").alias("least"))
    found = found.orderBy("lang").collect()  # one row per language
    languages = [row.lang for row in found]
    # The text with the least hash is always among those chosen.
    upto = [max(row.least, int(min(1.0, documents_per_language / row.texts) * (2**63 - 1024))) for row in found]
    limits = labelled.sparkSession.createDataFrame(list(zip(languages, upto)), "lang string, upto long")
    chosen = rows.join(F.broadcast(limits), "lang").where(F.col("hash") <= F.col("upto"))
    sample = stored(chosen.select("lang", "text").distinct(), "language-sample")
    size = load_pieces(vocabulary).size
    probabilities = np.stack([_normalised(np.ones(size))] * len(languages), axis=1) if languages else np.ones((size, 0))
    for _ in range(rounds if languages else 0):
        uses = sample.mapInPandas(_count_uses(languages, vocabulary, probabilities), "lang string, piece int, n double")
        # One row per language and piece of the fixed vocabulary.
        found = uses.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        totals = np.zeros((size, len(languages)))
        totals[found["piece"], found["lang"].map(languages.index)] = found["n"]
        probabilities = np.apply_along_axis(_normalised, 0, totals)
    return LanguageModel(languages, vocabulary, probabilities)


def _normalised(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + 0.1
    smoothed[-1] = 0.0  # no piece
    return smoothed / smoothed.sum()


def _count_uses(languages: list[str], vocabulary: str, probabilities: np.ndarray):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(vocabulary)
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                column = probabilities[:, languages.index(lang)]
                uses = sum(expected_uses(texts, pieces, column) for texts in portions(rows["text"]))
                used = np.flatnonzero(uses)
                yield pd.DataFrame({"lang": lang, "piece": used, "n": uses[used]})

    return count


def language_of(text: Column, model: LanguageModel) -> Column:
    """The most probable language of a text: a struct of ``lang`` and ``score``.

    ``score`` is the language's share of the probability of all languages.  A
    text that is null or has no letters is ``und`` with score 0, as is every
    text if the model knows no language.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        pieces = load_pieces(model.vocabulary)
        found = [text_log_probabilities(portion, pieces, model.probabilities) for portion in portions(texts)]
        if not found or not model.languages:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": [0.0] * len(texts)})
        totals, words = (np.concatenate(part) for part in zip(*found))
        best = np.array(model.languages, dtype=object)[totals.argmax(axis=1)]
        chance = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": np.where(words > 0, best, "und"), "score": np.where(words > 0, chance, 0.0)})

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, never trains the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, and whether the document was held out from training."""
    docs = read(spark, folder, "documents")
    kept_back = held_out(F.col("doc_id"))
    model = fit_languages(docs.where(~kept_back), vocabulary_path())
    found = docs.select("doc_id", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", kept_back.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
