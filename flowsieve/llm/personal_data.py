"""Personal data in text: direct identifiers, and the words that give them away.

Addresses and numbers are found by pattern and by check digit.  A word in the
same document can reveal such an identifier just as well: a street that only
ever occurs together with one phone number identifies its owner.  How strongly a word ``t``
reveals an identifier ``e`` is the share of the identifier's information
content that the word carries,

    PMI(e; t) / IC(e) = 1 - ln(df(t) / df(e, t)) / ln(N / df(e)),

with document frequencies over the whole corpus: 1 for a word that never
occurs without the identifier, near 0 for an ordinary word.  Smoothing draws
words of few documents towards 0, as these tell less.  Words over the
upper threshold are removed, words over the lower one are generalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.spans import SPAN, count_kind, find_spans, spans_text
from flowsieve.llm.tables import read, stored

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LETTERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
TERM = rf"(?<![^{LETTERS}])[^{LETTERS}]++"
KINDS = ("email", "ip", "card", "phone")
TERMS = "array<struct<term:string,start:bigint,end:bigint>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    doubled = F.lit("0246813579")

    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(F.substr(doubled, digit + 1, F.lit(1)).cast("int"))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + value(i))
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def identifiers(text: Column) -> Column:
    """Spans of e-mail and IP addresses, payment card and phone numbers."""
    digit = text.rlike("[0-9]")
    return F.concat(
        find_spans(text, "email", 0, EMAIL, text.contains("@")),
        find_spans(text, "ip", 1, IP, digit, lambda m: m.rlike(IP_IN_RANGE)),
        find_spans(text, "card", 2, CARD, text.rlike("[0-9][ -]?[0-9]"), _is_card),
        find_spans(text, "phone", 3, PHONE, text.contains("+"), lambda m: F.length(_digits(m)).between(10, 15)),
    )


def _entities(spans: Column) -> Column:
    """The distinct identifiers among ``spans``, however they are written."""
    return F.array_distinct(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, F.lower(F.regexp_replace(s.text, r"[\x20()-]+", ""))))
    )


def _terms(text: Column, spans: Column) -> Column:
    """All words of the text outside the identifiers."""
    apart = lambda t: ~F.exists(spans, lambda s: (t.start < s.end) & (s.start < t.end))
    return F.transform(
        F.filter(find_spans(text, "", 0, TERM, F.lit(True)), apart),
        lambda t: F.struct(F.lower(t.text).alias("term"), t.start.alias("start"), t.end.alias("end")),
    ).cast(TERMS)


def _revealing_pairs(
    docs: DataFrame, found: DataFrame, text: Column, generalise_at: float, smoothing: float
) -> tuple[DataFrame, DataFrame]:
    """(entity, term, share): how much of the entity's information each word carries; and words too common for any."""
    size = docs.agg(F.count("*").alias("documents"))
    chance = F.col("with_entity") / F.col("documents")
    entities = stored(
        found.select(F.explode("entities").alias("entity"))
        .groupBy("entity")
        .agg(F.count("*").alias("with_entity"))
        .crossJoin(F.broadcast(size))
        .select("entity", chance.alias("chance"), "with_entity", "documents")
        .where("chance < 1"),
        "identifiers",
    )
    words = stored(
        docs.select(F.explode(F.array_distinct(F.split(F.lower(text), f"[{LETTERS}]+"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term")),
        "words",
    )
    # A word of more documents stays below ``generalise_at`` even if all documents with the identifier hold it.
    most = (F.col("with_entity") + smoothing * F.col("chance")) / F.pow("chance", F.lit(1 - generalise_at)) - smoothing
    # Less common words than one in a thousand documents need no list.
    limit = entities.agg(F.greatest(F.max(most), F.max("documents") / 1000).alias("most"))
    common = stored(words.crossJoin(F.broadcast(limit)).where(F.col("with_term") > F.col("most") + 1e-6).select("term"), "common-words")
    together = (
        found.select("entities", F.explode(F.array_distinct(F.transform("terms", lambda t: t.term))).alias("term"))
        .join(F.broadcast(common), "term", "left_anti")
        .select("term", F.explode("entities").alias("entity"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("both"))
    )
    given_term = (F.col("both") + smoothing * F.col("chance")) / (F.col("with_term") + smoothing)
    revealing = (
        words.join(together, "term")
        .join(entities, "entity")
        .select("entity", "term", (1 - F.ln(given_term) / F.ln("chance")).alias("share"))
        .where(F.col("share") >= generalise_at)
    )
    return revealing, common


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    remove_at: float = 0.95,
    generalise_at: float = 0.75,
    smoothing: float = 1.0,
) -> DataFrame:
    """Personal data of every row's whole text: the id column and ``spans``, an array of spans.

    Kinds: ``email``, ``ip``, ``card``, ``phone``, and for words that reveal
    one of these ``remove`` or ``generalise``, wherever they stand in a document
    that holds it.  Every word is judged, as if it had occurred in ``smoothing``
    further documents without regard to the identifier.

    There is one output row per input row, also for repeated rows, which count
    as documents of their own.  A null or empty text has no spans; null ids
    stay null; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"), identifiers(text).alias("base"))
    found = stored(
        base.select(
            F.monotonically_increasing_id().alias("row"), "id", "base",
            _entities(F.col("base")).alias("entities"),
            F.when(F.size("base") > 0, _terms(F.col("text"), F.col("base")))
            .otherwise(F.array().cast(TERMS)).alias("terms"),
        ),
        "personal-data",
    )
    revealing, common = _revealing_pairs(docs, found, text, generalise_at, smoothing)
    kind = F.when(F.col("share") >= remove_at, "remove").otherwise("generalise")
    terms = (
        found.select("row", "entities", F.inline("terms"))
        .join(F.broadcast(common), "term", "left_anti")
        .select("row", "term", "start", "end", F.explode("entities").alias("entity"))
        .join(revealing, ["entity", "term"])
        .groupBy("row", "start", "end", "term")
        .agg(F.max("share").alias("share"))
        .groupBy("row")
        .agg(
            F.collect_list(
                F.struct(
                    "start", F.when(kind == "remove", 4).otherwise(5).alias("kind_no"), kind.alias("kind"), "end",
                    F.col("term").alias("text"),
                )
            ).cast(f"array<{SPAN}>").alias("terms")
        )
    )
    spans = F.concat("base", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))
    return found.drop("terms").join(terms, "row", "left").select(F.col("id").alias(id_col), F.sort_array(spans).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with identifiers and generalised words replaced by their kind, and revealing words removed.

    Of overlapping spans, the one that starts first counts.
    """
    label = lambda s: F.when(s.kind == "remove", "").when(s.kind == "generalise", "[word]").otherwise(
        F.concat(F.lit("["), s.kind, F.lit("]"))
    )
    piece = lambda start, end: F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(
            s.start >= acc["at"],
            F.struct(s.end.alias("at"), F.concat(acc["out"], piece(acc["at"], s.start), label(s)).alias("out")),
        ).otherwise(acc),
        lambda acc: F.concat(acc["out"], piece(acc["at"], F.length(text).cast("bigint"))),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many identifiers of each kind it holds, and where these and revealing words are."""
    found = find_personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind_no < len(KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base)).cast("bigint").alias("n_terms"),
    )
