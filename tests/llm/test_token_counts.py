"""Token counts against the tokeniser itself."""

import random

import sentencepiece
from pyspark.sql import functions as F

from flowsieve.llm.language import vocabulary_path
from flowsieve.llm.token_counts import WordLengths, count_tokens, token_report


def texts():
    rng = random.Random(11)
    alphabet = "abcxyzAB  \n\t▁.,<s></s>é́ß中文字เกม🙂\x00　​0123"
    made = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(400)]
    return [None, "", " ", "   ", "\n", "<s> hello </s>", "word " * 50_000, "中" * 20_000, *made, *made[:5]]


def test_counts_equal_the_tokenisers(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts())], "doc_id long, text string, word string")
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    want = {i: len(model.encode(t or "")) for i, t in enumerate(texts())}
    for sample_rows in (0, 50):
        found = count_tokens(rows, vocabulary_path(), sample_rows=sample_rows)
        assert {r.doc_id: r.n_tokens for r in found.collect()} == want
    assert count_tokens(rows.limit(0), vocabulary_path()).isEmpty()


def test_a_full_cache_starts_anew(monkeypatch):
    monkeypatch.setattr(WordLengths, "MOST_WORDS", 3)
    lengths = WordLengths(vocabulary_path())
    text = " ".join(f"word{i}" for i in range(20))
    assert lengths.of_text(text) == len(lengths.model.encode(text))
    assert len(lengths) <= 3


def test_report_covers_every_document(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    found = token_report(spark, small_dir)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = {(d.doc_id, len((d.text or "").encode()), n := len(model.encode(d.text or "")), n > 4096) for d in docs}
    assert {tuple(r) for r in found.collect()} == want
    assert found.where(F.col("over_limit")).count() == sum(w[3] for w in want)
