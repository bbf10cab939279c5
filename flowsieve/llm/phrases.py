"""Phrases whose words occur together more often than chance, by language.

Texts are mined in shards.  A phrase with ``min_count`` occurrences in all texts
has more than a proportional allowance of them in some shard, so phrases within
the allowance of every shard need not be counted.  Of the rest, those that could
still reach ``min_count`` if they used up the allowance of all other shards are
the candidates; a second pass over all texts counts them exactly.  Within a
shard phrases grow word by word: both parts of a longer phrase must have been
kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import read, stored

LONGEST = 5
#: Words that a shard holds, and bytes of text that are cut into words at once.
SHARD_WORDS, SLICE_BYTES = 4_000_000, 1 << 20
#: Candidates are kept as one bit each, chosen by hash, in a table of 32 MB.
SLOT_BITS, SLOTS_A_ROW = 28, 18
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: ASCII letters in lower case, a tab as a space, and every mark that ends a piece as a full stop.
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
PIECE_END = b"."


def _slices(text: bytes) -> Iterator[bytes]:
    """Cuts long texts where a piece ends."""
    begin = 0
    while len(text) - begin > SLICE_BYTES:
        end = text.find(PIECE_END, begin + SLICE_BYTES) + 1 or len(text)
        yield text[begin:end]
        begin = end
    yield text[begin:]


class Shard:
    """Texts of one language as numbers of words."""

    def __init__(self, lang: str):
        self.lang, self.size, self.n_words, self.numbers = lang, 0, 0, []
        self.number_of: dict[bytes, int] = defaultdict(count().__next__)
        self.end = self.number_of[PIECE_END]

    def add(self, text: str) -> None:
        raw = text.encode()
        self.size += len(raw)
        for part in _slices(raw.translate(BYTES)):
            words = part.replace(PIECE_END, b" . ").split()
            numbers = np.fromiter(map(self.number_of.__getitem__, words), np.int32, len(words))
            self.n_words += len(numbers) - int((numbers == self.end).sum())
            self.numbers += [numbers, np.array([self.end], dtype=np.int32)]

    def phrases(self, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By number of words n: n, and the first place, count and slot of every phrase that is wanted.

        ``wanted`` takes counts and slots.  Phrases that hold an unwanted one are left out.
        """
        words = np.concatenate(self.numbers)
        self.numbers = [words]
        keys = pd.util.hash_array(np.array([*self.number_of, self.lang.encode()], dtype=object), categorize=False)
        codes = words
        places = np.flatnonzero(words != self.end)
        for n in range(1, LONGEST + 1):
            same, found = pd.factorize(codes[places])
            counts, first = np.bincount(same, minlength=len(found)), np.zeros(len(found), dtype=np.int64)
            first[same[::-1]] = places[::-1]
            hashes = np.full(len(first), keys[-1])
            for i in range(n):
                hashes = hashes * MULTIPLIER + keys[words[first + i]]
            slots = ((hashes ^ (hashes >> np.uint64(32))) * MIXER) >> np.uint64(64 - SLOT_BITS)
            kept = wanted(counts, slots)
            yield n, first[kept], counts[kept], slots[kept]
            # A phrase of n + 1 words is two phrases of n words, one place apart.
            number = np.full(len(words) + 1, -1, dtype=np.int32)
            number[places] = np.where(kept, np.cumsum(kept) - 1, -1)[same]
            places = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
            codes = number[:-1].astype(np.int64) * int(kept.sum()) + number[1:]

    def named(self, n: int, first: np.ndarray) -> list[str]:
        names, words = list(self.number_of), self.numbers[0]
        columns = [[names[i] for i in words[first + place].tolist()] for place in range(n)]
        return [b" ".join(phrase).decode() for phrase in zip(*columns)]


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[Shard]:
    shards: dict[str, Shard] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            shard = shards.setdefault(lang, Shard(lang))
            shard.add(text)
            if shard.n_words >= SHARD_WORDS:
                yield shards.pop(lang)
    while shards:
        yield shards.popitem()[1]


def _candidates(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each slot that holds a phrase which may have ``min_count`` occurrences."""
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()  # one row per language
    number_of = {row.lang: (i, max(1, row["size"])) for i, row in enumerate(sizes)}

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _shards(batches):
            lang, size = number_of[shard.lang]
            allowance = max(0, -(-min_count * shard.size // size) - 1)
            yield pd.DataFrame({"lang": [lang], "slot": [-1], "more": [allowance]})
            for _, _, counts, slots in shard.phrases(lambda counts, _: counts > allowance):
                yield pd.DataFrame({"lang": lang, "slot": slots.astype(np.int64), "more": counts - allowance})

    mined = texts.mapInPandas(mine, "lang int, slot int, more long")
    sums = stored(mined.groupBy("lang", "slot").agg(F.sum("more").alias("more")), "phrase-candidates")
    lacking = sums.where("slot < 0").select("lang", (F.lit(min_count) - F.col("more")).alias("lacking"))
    frequent = sums.where("slot >= 0").join(F.broadcast(lacking), "lang").where("more >= lacking")

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        slots, bits = rows["slot"].to_numpy(), np.zeros(1 << SLOTS_A_ROW, dtype=bool)
        bits[slots & (len(bits) - 1)] = True
        return pd.DataFrame({"nth": slots[:1] >> SLOTS_A_ROW, "bits": [np.packbits(bits).tobytes()]})

    rows = frequent.select("slot").groupBy(F.shiftright("slot", SLOTS_A_ROW)).applyInPandas(packed, "nth long, bits binary")
    table = np.zeros((1 << (SLOT_BITS - SLOTS_A_ROW), 1 << (SLOTS_A_ROW - 3)), dtype=np.uint8)
    for row in rows.toLocalIterator():  # the table's size is fixed
        table[row.nth] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.reshape(-1)


def frequent_phrases(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, n_words, count) of all phrases of 1 to 5 words with ``min_count`` occurrences in their language.

    Counts are exact and overlap.  The phrase "" of 0 words counts all words of the language.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    candidates = docs.sparkSession.sparkContext.broadcast(_candidates(texts, min_count))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = candidates.value
        is_candidate = lambda _, slots: (table[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1
        for shard in _shards(batches):
            yield pd.DataFrame({"lang": [shard.lang], "phrase": [""], "n_words": [0], "count": [shard.n_words]})
            for n, first, counts, _ in shard.phrases(is_candidate):
                names = pd.Series(shard.named(n, first), dtype=object)
                yield pd.DataFrame({"lang": shard.lang, "phrase": names, "n_words": n, "count": counts})

    found = texts.mapInPandas(tally, "lang string, phrase string, n_words int, count long")
    totals = found.groupBy("lang", "phrase", "n_words").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= min_count) | (F.col("n_words") == 0))


def collocations(
    docs: DataFrame, min_count: int = 100, most: int = 2_000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 5 words in each language: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences is cut in two where its parts, with ``l``
    and ``r`` occurrences, explain it best; ``score`` is a thousand times the
    ratio of ``a`` to what chance gives among ``n`` words.  A phrase that occurs
    only inside one longer phrase is left out.

    Words are split at spaces and tabs and never reach over punctuation or line
    ends; ASCII letters count as lower case.  Null texts are empty, a null
    language is "und", repeated rows count each, other columns are ignored.
    """
    counts = stored(frequent_phrases(docs, min_count, text_col, lang_col), "phrase-counts")
    phrases = counts.where("n_words > 1")
    part = lambda name, count: counts.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = phrases.select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    ).withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring(phrase, length(first) + 2)")
    )
    sizes = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Any longer phrase around a phrase holds one that is longer by one word and at least as frequent.
    shorter = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', n_words - 1)"))
    inside = counts.where("n_words > 2").select("lang", F.explode(shorter).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    strongest = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
        .withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return collocations(read(spark, folder, "documents"))
