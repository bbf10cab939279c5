"""Phrase mining against plain counting."""

import random
import re
from collections import Counter

import pytest

from flowsieve.llm import phrases
from flowsieve.llm.phrases import collocations, phrase_report


def expected(rows, min_count, most=2_000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inside = {}
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                inside[lang, p[i : i + n]] = max(a, inside.get((lang, p[i : i + n]), 0))
    ranked = {}
    for (lang, p), a in frequent.items():
        if inside.get((lang, p), 0) < a:
            parts = [(k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, l, r in parts)
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return [
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, found in sorted(ranked.items())
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)
    ]


def found(frame):
    return [tuple(r) for r in frame.orderBy("lang", "rank").collect()]


@pytest.mark.parametrize("shard_words", [50, 4_000_000])
def test_phrases_match_plain_counts(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    rng = random.Random(4)
    common = ["New York City", "a\tB", "É z", "one two three four five six", "x,y", "and", "the", "é", ". ", "\n", "中文 字"]
    rows = [(rng.choice(["en", "en", "fr", None]), " ".join(rng.choices(common, k=rng.randint(0, 30)))) for _ in range(200)]
    rows += [(None, None), ("en", ""), ("de", " \t.")] + [("fr", "again and again " * 40)] * 3
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, count int").repartition(7)
    assert found(collocations(table, 20)) == expected(rows, 20)
    assert found(collocations(table, 20, most=3)) == expected(rows, 20, 3)
    assert collocations(table.limit(0), 20).isEmpty()


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 100)
    rows = [("en", "some words here. and there, again " * 300), ("en", "no end " * 100)]
    assert found(collocations(spark.createDataFrame(rows, "lang string, text string"), 10)) == expected(rows, 10)


def test_report_covers_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text").collect()
    assert found(phrase_report(spark, f"{data_root}/sf0.01")) == expected([tuple(d) for d in docs], 100)
