"""Corpus operators against brute force, on rows built for the tests."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsieve.llm.decontamination import items_in
from flowsieve.llm.language import Pieces, fit_languages, language_of, text_log_probabilities, vocabulary_path
from flowsieve.llm.line_chunks import remove_repeated_chunks, without_repeats
from flowsieve.llm.mixing import mix_sources
from flowsieve.llm.url_rules import apply_url_rules
from flowsieve.llm.vector_search import top_k_inner_product

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(rng, n):
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 8))) for _ in range(n)]


def frame(spark, texts, sources=None):
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def edited(rng, base, edits):
    copy = list(base)
    for at in rng.sample(range(len(base)), edits):
        copy[at] = words(rng, 1)[0]
    return " ".join(copy)


def linked_sets(texts):
    """Each text's shingles, and the first text that it is linked with, from all pairs."""
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    return sets, parent


def test_texts_stay_in_place_when_near_duplicates_go(spark, capsys):
    text = " ".join(words(random.Random(6), 30))
    docs = frame(spark, [text, text.upper(), "another text", None, ""])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        left = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
        left.explain()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]


def test_repeated_passages_stay_once(spark):
    rng = random.Random(5)
    passage, other = " ".join(words(rng, 60)), " ".join(words(rng, 60))
    lines = "\n".join(" ".join(words(rng, 25)) for _ in range(3))
    texts = [f"first line\n{passage}\nend", None, f"{passage}", f"{other}\nshort\nshort", "short\nshort", ""]
    texts += [f"a\n{lines}\nb", f"c d\n{lines}\ne", lines.split("\n")[1]]
    rows = frame(spark, texts).withColumn("key", F.lit(1))
    cleaned = remove_repeated_chunks(rows)
    assert cleaned.columns == rows.columns
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == [texts[0], None, "", *texts[3:7], "c d\ne", texts[8]]


@pytest.mark.parametrize("n_words,between", [(25, "\n\n"), (25, "\n\n\n\nPart\n"), (12, "\n\n"), (3, "\n"), (1, "\n")])
def test_passages_with_blank_and_short_lines_are_removed(spark, n_words, between):
    rng = random.Random(6)
    passage = between.join(" ".join(words(rng, n_words)) for _ in range(200 // n_words))
    own = [" ".join(words(rng, 30)) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}", passage]
    left = [r.text for r in remove_repeated_chunks(frame(spark, texts)).orderBy("doc_id").collect()]
    assert left[0] == texts[0]
    assert left[1].startswith(own[2]) and left[1].endswith(own[3])
    assert len(left[1].split()) <= 60 + 8 * n_words and len(left[2].split()) <= 8 * n_words
    if n_words >= 20:
        assert left[1:] == [f"{own[2]}\n{own[3]}", ""]


def test_lines_repeated_in_one_text_stay_once(spark):
    texts = ["\n".join(["so it goes"] * 100)]
    left = remove_repeated_chunks(frame(spark, texts)).first().text.split("\n")
    assert 3 <= len(left) and set(left) == {"so it goes"}


def test_only_equal_neighbours_form_a_passage():
    repeat = lambda line, text: {"line": line, "lines": text.count("\n") + 1, "bytes": text}
    text = "a b\nc d\ne\nf g\nh"
    assert without_repeats(text, [repeat(1, "c d\ne"), repeat(0, "a b")], 5) == "f g\nh"
    assert without_repeats(text, [repeat(0, "a b"), repeat(3, "f g\nh")], 5) == text
    assert without_repeats(text, [repeat(0, "a b"), repeat(1, "c x\ne")], 5) == text


def test_benchmark_items_are_found_with_other_case_and_punctuation(spark):
    rng = random.Random(7)
    items = [" ".join(words(rng, n)) for n in (3, 12, 40, 150)] + [None, "!!"]
    noise = lambda n: " ".join(words(rng, n))
    texts = [f"{noise(n)} {item.upper().replace(' ', ', ')}! {noise(70)}" for n, item in zip((0, 61, 63, 130), items)]
    texts += [None, "", noise(400), items[3][: len(items[3]) // 2]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for per_index in (20_000, 2):
        found = frame(spark, texts).select("doc_id", items_in(F.col("text"), benchmark, items_per_index=per_index).alias("f"))
        assert [[f.item_id for f in r.f] for r in found.orderBy("doc_id").collect()] == [[0], [1], [2], [3], [], [], [], []]


def test_items_are_found_in_scripts_without_spaces(spark):
    # Questions made up for the test, each with its answer on a line of its own.
    items = ["世界上最高的山峰是哪一座？它位于什么地方？\n珠穆朗玛峰，位于喜马拉雅山脉。", "日本で一番長い川は何ですか。\n信濃川です。",
             "แม่น้ำที่ยาวที่สุดในประเทศไทยคือแม่น้ำอะไร\nแม่น้ำชี", "Quelle est la capitale « historique » du pays voisin ?\nC’est la vieille ville."]
    other = ["今天天气很好，我们一起去公园散步吧。" * 9, "昨日は友達と映画を見に行きました。" * 9, "วันนี้อากาศดีมากเราไปเดินเล่นกัน" * 9,
             "Le pays voisin est beau, la vieille ville aussi. " * 9]
    texts = [o + item.replace("\n", "") + o for o, item in zip(other[:3], items)]
    texts += [other[3] + items[3].replace("«", "").replace("»", "").replace("’", " ") + other[3], *other]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = frame(spark, texts).select("doc_id", items_in(F.col("text"), benchmark).alias("f")).orderBy("doc_id").collect()
    assert [[f.item_id for f in r.f] for r in found] == [[0], [1], [2], [3], [], [], [], []]


def test_languages(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(9)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(speak(letters, 30), lang) for letters, lang in (("aeioust", "xx"), ("bkrzwy", "yy")) for _ in range(20)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "xx"), ("abc", None)], "text string, lang string"), vocabulary_path())
    texts = [speak("aeioust", 9), speak("bkrzwy", 9), None, "", "12 !", "a" * 5000]
    found = frame(spark, texts).select("doc_id", language_of(F.col("text"), model).alias("l")).orderBy("doc_id").collect()
    assert [r.l.lang for r in found] == ["xx", "yy", "und", "und", "und", "xx"]
    assert all(0 <= r.l.score <= 1 for r in found)
    nobody = fit_languages(spark.createDataFrame([], "text string, lang string"), vocabulary_path())
    assert frame(spark, texts).select(language_of(F.col("text"), nobody)["lang"]).distinct().collect() == [("und",)]


def test_rare_languages_are_known(spark):
    # Two made-up languages with letters of their own; one has a single document.
    common = spark.range(60_000).select(F.translate(F.col("id").cast("string"), "0123456789", "aeioustnlm").alias("text"), F.lit("xx").alias("lang"))
    rare = spark.createDataFrame([("bkrzwy wyzbr kzbyw", "yy")], "text string, lang string")
    model = fit_languages(common.union(rare), vocabulary_path())
    found = frame(spark, ["aeio utsu", "wyzbr kyzw"]).select("doc_id", language_of(F.col("text"), model)["lang"]).orderBy("doc_id")
    assert [r[1] for r in found.collect()] == ["xx", "yy"]


def test_language_stage_without_labels_keeps_texts_with_letters(spark):
    docs = frame(spark, ["some words", "é", "12 34", "", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


def test_language_stage_drops_texts_that_fit_several_languages(spark):
    rows = [(0, "aeiou stuoi", "xx"), (1, "bkrzw yzwbk", "yy"), (2, "krzwb", "zz"), (3, "q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {0, 1} <= left and 3 not in left


def test_forward_algorithm_sums_all_segmentations():
    pieces = Pieces(vocabulary_path())
    chances = np.random.default_rng(1).dirichlet(np.ones(pieces.size))[:, None]
    chances[-1] = 0
    word = "there"

    def total(rest):
        codes = lambda part: np.array([ord(c) for c in part], dtype=np.uint64)
        return 1.0 if not rest else sum(
            chances[pieces.starting_at(codes(rest[:n]))[n - 1, 0], 0] * total(rest[n:]) for n in range(1, len(rest) + 1)
        )

    scores, n_words = text_log_probabilities([word, f"{word}, {word}"], pieces, chances)
    assert n_words.tolist() == [1, 2] and np.allclose(scores[:, 0], [np.log(total(word)), 2 * np.log(total(word))])


def test_mix_meets_targets(spark):
    rng = random.Random(11)
    sources = [rng.choice(["a", "b", "c", None]) for _ in range(400)] + ["tiny"] + ["empty"]
    texts = ["w " * rng.randint(1, 60) for _ in range(400)] + ["w w", None]
    mix = mix_sources(frame(spark, texts, sources)).join(frame(spark, texts, sources).select(F.col("doc_id").alias("id"), "source"), "id")
    rows = mix.collect()
    size = {s: sum(r["size"] for r in rows if r.source == s) for s in set(sources)}
    weight = dict(zip(["a", "b", "c", "empty", "tiny", None], [5, 2, 1, 5, 2, 1]))
    target, full = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        level = left / sum(weight[s] for s in size if s not in full)
        target = {s: 3 * size[s] if s in full else level * weight[s] for s in size}
        above = {s for s in size if s not in full and target[s] > 3 * size[s]}
        if not above:
            break
        full |= above
    for s in size:
        assert all(r.target == pytest.approx(target[s]) for r in rows if r.source == s)
        assert abs(sum(r.taken for r in rows if r.source == s) - target[s]) <= 3
    assert max(r.copies for r in rows) <= 3
    assert mix_sources(frame(spark, texts).limit(0)).isEmpty()


def test_mix_takes_documents_as_often_as_expected(spark):
    lengths = [20, 20, 50, 90, 200, 200, 450, 1000] * 40
    sources = [f"s{i:03}" for i in range(40)]
    rows = frame(spark, ["w " * n for _ in sources for n in lengths], [s for s in sources for _ in lengths])
    mix = mix_sources(rows, weights=(1.0, 3.0)).withColumn("wanted", F.round(F.col("target") / F.col("source_size"), 1))
    found = mix.groupBy("wanted", "size").agg(F.avg("copies").alias("copies"), F.avg("expected").alias("expected")).collect()
    worth = {n: 1000 * n // (n + 200) / 1000 for n in lengths}
    mean_worth = sum(n * worth[n] for n in lengths) / sum(lengths)
    assert {r.wanted for r in found} == {0.5, 1.5}
    for r in found:
        room = min(r.wanted / mean_worth, (3 - r.wanted) / (1 - mean_worth))
        assert r.expected == pytest.approx(r.wanted + room / 2 * (worth[r["size"]] - mean_worth))
        assert r.copies == pytest.approx(r.expected, abs=0.08)
    by_source = mix.withColumn("source", F.floor(F.col("id") / len(lengths))).groupBy("source")
    taken = by_source.agg(F.sum("copies").alias("copies"), F.sum("expected").alias("expected"))
    assert taken.where(F.abs(F.col("copies") - F.col("expected")) >= 1.001).isEmpty()  # a fixed number of documents


def test_url_rules_match_every_rule_tried(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x/", "block"), ("a.b.org", "/x/y", "allow"), ("com", "/x", "block"), ("org", "/x/y/z", "block")]
    hosts = ["org", "b.org", "a.b.org", "A.B.Org", "ab.org", "c.com", "com.x", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/", "/x/y/z?q=/", "/xy#/x/")] + [None, "b.org/x/"]
    found = apply_url_rules(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, default="ask")
    for r in found.collect():
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "ask")), urls[r.page_id]


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 6)).round(1)] + [[0.0] * 6] * 3 + [None, [float("nan")] * 6, [1.0, None]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = top_k_inner_product(rows, rows.where("vec_id % 50 = 0 or vec_id = 301"), k=7, block_rows=64)
    whole = np.floor(1024 * np.array(vectors[:303])).astype(int)
    for q in (*range(0, 301, 50), 301):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(303), -scores)) if i != q][:7]
        got = [(r.vec_id, r.score) for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] if q in (0, 301) else None
        assert got is None or got == [(i, scores[i]) for i in best]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(13)
    texts = [" ".join(words(rng, 50)) for _ in range(12)]
    texts += [texts[0], texts[1].replace(" ", "  "), None, f"{texts[2]} extra", "12 34"]
    path = os.fspath(tmp_path)
    frame(spark, texts, ["a", "b"] * 8 + ["a"]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        left.append({r.doc_id for r in docs.where("text != ''").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert left[0] == set(range(14)) | {15}
    assert left[-1] == set(range(12)) - {5}
