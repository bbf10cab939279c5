"""Licences named or quoted in text, found through their rarest words.

Licence notices are long and mostly made of common words.  A notice whose key
phrase is present is therefore looked up by its rarest words in the document
only, rare by document frequency in the whole corpus: each occurrence votes for
the place where the notice would have to begin.  Words that agree on the
beginning are a quotation.  Short references such as "under the MIT license" are
found directly.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.spans import find_spans
from flowsieve.llm.tables import read, stored

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that name a licence by themselves.
REFERENCES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


class Notice(NamedTuple):
    label: str
    key_phrase: str
    text: str


#: Opening words of well-known licence notices, lower-cased and without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction"),
    Notice("apache-2", "apache license version 2",
           "licensed under the apache license version 2 0 the license you may not use this file except in "
           "compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met"),
    Notice("gpl-3", "gnu general public license",
           "this work is licensed under the gnu general public license version 3"),
    Notice("gpl", "under the terms of the gnu general public license",
           "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation"),
    Notice("mpl-2", "mozilla public license",
           "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-sa", "attribution sharealike",
           "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
)


def _phrase(phrase: str) -> str:
    return rf"(?<!{WORD})(?i:" + rf"{GAP}++".join(phrase.split()) + rf")(?!{WORD})"


def _holds(phrase: str) -> Column:
    """Whether ``text`` holds the phrase; only texts with all of its words are searched for it."""
    longest_first = sorted(phrase.split(), key=len, reverse=True)
    return reduce(and_, [F.col("lower").contains(word) for word in longest_first]) & F.col("text").rlike(_phrase(phrase))


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}++"))


def _notice_index(spark: SparkSession) -> DataFrame:
    """(notice, label, word, place): the positional index of the fixed notices above."""
    rows = [
        {"notice": i, "label": n.label, "word": word, "place": place}
        for i, n in enumerate(NOTICES)
        for place, word in enumerate(n.text.split())
    ]
    schema = "array<struct<notice:int,label:string,word:string,place:int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def _quoted(found: DataFrame, rare_words: int, agreeing: int) -> DataFrame:
    """(row, quoted, share): labels of quoted notices, and the best share of looked-up words that agree."""
    spark = found.sparkSession
    rarity = found.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    hits = found.select("row", "keys", F.explode("licence_words").alias("w")).select("row", "keys", "w.word", "w.at")
    rarest_first = Window.partitionBy("row", "notice").orderBy("documents", "word")
    # Both the words and the notices are fixed lists.
    return (
        hits.join(F.broadcast(_notice_index(spark).join(rarity, "word")), "word")
        .where(F.array_contains("keys", F.col("notice")))
        .withColumn("rank", F.dense_rank().over(rarest_first))
        .where(F.col("rank") <= rare_words)
        .groupBy("row", "notice", "label", (F.col("at") - F.col("place")).alias("begin"))
        .agg(F.count_distinct("word").alias("votes"))
        .where(F.col("votes") >= agreeing)
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("quoted"),
            F.least(F.max("votes") / F.lit(float(rare_words)), F.lit(1.0)).alias("share"),
        )
    )


def find_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rare_words: int = 12, agreeing: int = 4
) -> DataFrame:
    """Licences of every row's whole text.

    Returns the id column, ``n_words``, ``references`` (spans in words, the
    kind naming the licence), ``quoted`` (labels of notices of which at least
    ``agreeing`` of the ``rare_words`` rarest words that the document shares
    with them stand in their places) and ``score``: 1 with a reference, else the best share of
    those words in place, else 0.

    There is one output row per input row, also for repeated rows.  A null or
    empty text has no words and no licences; null ids stay null; other columns
    are ignored.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    references = F.concat(*[
        find_spans(text, label, i, _phrase(phrase), _holds(phrase), measure=_count_words)
        for i, (label, phrase) in enumerate(REFERENCES.items())
    ])
    keys = F.filter(
        F.array(*[F.when(_holds(n.key_phrase), i) for i, n in enumerate(NOTICES)]), lambda i: i.isNotNull()
    )
    vocabulary = F.array(*[F.lit(word) for word in sorted({w for n in NOTICES for w in n.text.split()})])
    words = F.transform(
        F.regexp_extract_all("text", F.lit(f"{WORD}++"), F.lit(0)), lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at"))
    )
    found = stored(
        texts.withColumn("lower", F.lower("text"))
        .select(
            "id", "text", _count_words(text).cast("bigint").alias("n_words"),
            references.alias("references"), keys.alias("keys"),
            F.array_intersect(F.split("lower", f"{GAP}++"), vocabulary).alias("held"),
        )
        .select(
            F.monotonically_increasing_id().alias("row"), "id", "n_words", "references", "keys", "held",
            F.when(F.size("keys") > 0, F.filter(words, lambda w: F.array_contains(vocabulary, w.word)))
            .alias("licence_words"),
        ),
        "licences",
    )
    quoted = _quoted(found, rare_words, agreeing)
    return found.join(quoted, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "references",
        F.coalesce("quoted", F.array().cast("array<string>")).alias("quoted"),
        F.when(F.size("references") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of words, where licences are named, and which licences apply."""
    labels = lambda found: F.array_join(F.sort_array(F.array_distinct(found)), ",")
    named = F.transform("references", lambda r: r.kind)
    starts = F.transform("references", lambda r: r.start)
    return find_licences(read(spark, folder, "documents")).select(
        "doc_id", "n_words",
        F.size("references").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.concat(named, "quoted")).alias("labels"),
        "score",
    )
