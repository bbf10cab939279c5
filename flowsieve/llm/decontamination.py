"""Finds benchmark items in training documents with a BM25 index of the items.

Documents are read as overlapping passages, and every passage queries the
index.  Scores are parts of an item's score for its own text, so that one
threshold fits short and long items.  As in block-max WAND, only what can
still reach the threshold is scored: items stand in blocks with the highest
weight of each of their rarer words, frequent words are taken as present, and
only blocks whose bound then reaches the threshold are scored exactly.  An item found this way counts if
both its question and its answer appear in the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.tables import portions, read

FOUND = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"
SHINGLE = 5
#: Items are indexed in parts of this many words; a passage is twice as long and begins every so many words.
STRIDE = 64
BLOCK = 4
K1, B = 1.2, 0.75
#: An item's most frequent words, up to this share of its score, are not looked up but taken as present.
FREQUENT = 0.3


PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Thai to Lao, Myanmar, Khmer, kana and Chinese characters are written without spaces between words.
WITHOUT_SPACES = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Latin-1 signs, general and East Asian punctuation, and the full-width forms of ASCII punctuation.
OTHER_PUNCTUATION = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words as UTF-8, without punctuation; where a script has no spaces, each character is a word."""
    text = (text or "").lower()
    if not text.isascii():
        text = WITHOUT_SPACES.sub(r" \g<0> ", OTHER_PUNCTUATION.sub(" ", text))
    return text.encode("utf-8", "replace").translate(PUNCTUATION).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


def _question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The answer is the last line; in an item of one line, its second half."""
    question, _, answer = text.strip().rpartition("\n")
    question, answer = words_of(question), words_of(answer)
    if not question or not answer:
        words = question + answer
        question, answer = words[: (len(words) + 1) // 2], words[len(words) // 2 :]
    return question, answer


class ItemIndex:
    """BM25 postings of benchmark items, as weights that add up to 1 for the item's own words."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        items = [(item_id, text) for item_id, text in items if words_of(text)]
        self.items = {item_id: _question_and_answer(text) for item_id, text in items}
        parts = [
            (item_id, Counter(words[i : i + STRIDE]))
            for item_id, text in items
            for words in [words_of(text)]
            for i in range(0, len(words), STRIDE)
        ]
        self.owner = [item_id for item_id, _ in parts]
        documents = Counter(word for _, counts in parts for word in counts)
        self.vocabulary = {word: i for i, word in enumerate(documents)}
        mean = sum(sum(counts.values()) for _, counts in parts) / max(len(parts), 1)
        self.terms, self.weights = [], []
        blocks = -(-len(parts) // BLOCK)
        self.rest = np.zeros(blocks)  # what frequent words can add to an item of the block
        rare: dict[int, dict[int, float]] = defaultdict(dict)
        for part, (_, counts) in enumerate(parts):
            length = 1 - B + B * sum(counts.values()) / mean
            weight = {
                self.vocabulary[w]: np.log(1 + (len(parts) - documents[w] + 0.5) / (documents[w] + 0.5))
                * n * (K1 + 1) / (n + K1 * length)
                for w, n in counts.items()
            }
            terms = np.array(sorted(weight, key=weight.get), dtype=np.int64)
            weights = np.array([weight[t] for t in terms]) / sum(weight.values())
            frequent = int(np.searchsorted(np.cumsum(weights), FREQUENT))
            self.terms.append(terms)
            self.weights.append(weights)
            block = part // BLOCK
            self.rest[block] = max(self.rest[block], weights[:frequent].sum())
            for t, w in zip(terms[frequent:], weights[frequent:]):
                rare[t][block] = max(rare[t].get(block, 0.0), w)
        self.first = np.zeros(len(self.vocabulary) + 2, dtype=np.int64)  # the last term stands for unknown words
        for t, postings in rare.items():
            self.first[t + 1] = len(postings)
        self.first = np.cumsum(self.first)
        postings = [(b, w) for t in sorted(rare) for b, w in rare[t].items()]
        self.posting_block = np.array([b for b, _ in postings], dtype=np.int64)
        self.posting_weight = np.array([w for _, w in postings])

    def _passages_to_score(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """(passage, block) pairs whose bound reaches the threshold."""
        at = np.flatnonzero(self.first[terms + 1] > self.first[terms])
        passage = np.concatenate([at // STRIDE, at // STRIDE - 1])
        size = len(self.first)
        pairs = np.unique((passage * size + np.tile(terms[at], 2))[passage >= 0])
        passage, term = pairs // size, pairs % size
        n = self.first[term + 1] - self.first[term]
        posting = np.repeat(self.first[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
        keys, where = np.unique(
            np.repeat(passage, n) * len(self.rest) + self.posting_block[posting], return_inverse=True
        )
        blocks = keys % max(len(self.rest), 1)
        bounds = np.bincount(where, self.posting_weight[posting], len(keys)) + self.rest[blocks]
        reach = bounds >= self.threshold - 1e-9
        return list(zip((keys // max(len(self.rest), 1))[reach].tolist(), blocks[reach].tolist()))

    def search(self, texts: list[str], overlap: float) -> list[list[tuple[int, float, float, float]]]:
        """For each text (item, score, share of the question, share of the answer) of every item in it."""
        words = [words_of(text) for text in texts]
        sizes = np.array([len(w) for w in words])
        unknown = len(self.vocabulary)
        first_passage = np.concatenate([[0], np.cumsum(sizes // STRIDE + 2)])  # ends in a passage of unknown words
        terms = np.full(first_passage[-1] * STRIDE, unknown)
        place = np.arange(sizes.sum()) + np.repeat(first_passage[:-1] * STRIDE - np.cumsum(sizes) + sizes, sizes)
        terms[place] = list(map(self.vocabulary.get, chain.from_iterable(words), repeat(unknown)))
        found: list[dict[int, tuple[float, float, float]]] = [{} for _ in texts]
        for passage, block in self._passages_to_score(terms):
            text = int(np.searchsorted(first_passage, passage, side="right")) - 1
            held = np.unique(terms[passage * STRIDE : (passage + 2) * STRIDE])
            begin = (passage - int(first_passage[text])) * STRIDE
            for part in range(block * BLOCK, min((block + 1) * BLOCK, len(self.terms))):
                score = float(self.weights[part][np.isin(self.terms[part], held)].sum())
                item = self.owner[part]
                if score < self.threshold - 1e-9 or found[text].get(item, (0.0,))[0] >= score:
                    continue
                question, answer = self.items[item]
                reach = len(question) + len(answer)
                near = words[text][max(0, begin - reach) : begin + 2 * STRIDE + reach]
                shares = [self._share(side, near) for side in (question, answer)]
                if min(shares) >= overlap:
                    found[text][item] = (score, *shares)
        return [[(item, *values) for item, values in sorted(items.items())] for items in found]

    @staticmethod
    def _share(side: list[bytes], near: list[bytes]) -> float:
        """Share of the shingles of a question or answer that stand nearby; short ones as a whole."""
        if len(side) < SHINGLE:
            return float(any(near[i : i + len(side)] == side for i in range(len(near) - len(side) + 1)))
        wanted = _shingles(side)
        return len(wanted & _shingles(near)) / len(wanted)


def items_in(
    text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
    threshold: float = 0.75, overlap: float = 0.75, items_per_index: int = 20_000,
) -> Column:
    """The benchmark items that a text holds, as an array of item id, score and overlaps.

    ``threshold`` is the least BM25 score as a share of the item's score for
    its own text; ``overlap`` the least share of the question's and of the
    answer's five-word shingles.  Words are compared in lower case and without
    punctuation.  Items that are null, without words or without an id are
    never found; a null or empty text holds none.

    Tasks hold one index of ``items_per_index`` items at a time; more items
    make more indexes, which are searched one after the other.
    """
    known = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    indexes = max(1, -(-known.count() // items_per_index))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(indexes))

    def search(index: ItemIndex) -> Column:
        @F.pandas_udf(FOUND)
        def found(texts: pd.Series) -> pd.Series:
            names = ("item_id", "score", "question", "answer")
            rows = chain.from_iterable(index.search(portion, overlap) for portion in portions(texts))
            return pd.Series([[dict(zip(names, row)) for row in items] for items in rows], dtype=object)

        return found(text)

    rows = ([tuple(row) for row in known.where(part == i).orderBy("id", "text").collect()] for i in range(indexes))
    return F.concat(*[search(ItemIndex(list(part_rows), threshold)) for part_rows in rows])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item."""
    docs = read(spark, folder, "documents")
    found = items_in(F.col("text"), read(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")
