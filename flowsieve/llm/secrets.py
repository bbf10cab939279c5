"""Secrets in text: credential patterns, and strings that pass tests of randomness.

Keys and tokens are drawn at random, words are not.  Every long run of
base-16, base-32, base-36 or base-64 characters is tested against the hypothesis that
its characters are independent and uniform over the inferred alphabet: a
chi-squared test of the character counts, a runs test on the upper and lower
half of the alphabet, and a lag-one serial correlation test.  Strings with a
high combined p-value look random.  How high is high enough depends on what
else the corpus holds: for each encoding and length class, the lowest cut is
taken at which the estimated share of non-random strings among those accepted
stays below a given rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.spans import count_kind, find_spans, spans_text
from flowsieve.llm.tables import read, stored

ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Alphabets in the order of their values; each encoding's strings mix character classes,
#: which plain words and plain numbers do not.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base32-lower": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36-lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
CUTS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)


def _upper_tail(z: Column) -> Column:
    """Normal tail probability by the logistic approximation (error below 2e-4)."""
    bounded = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070565716 * F.pow(bounded, 3)))


def _uniformity(code: Column, alphabet: str) -> Column:
    """Chi-squared test of the character counts; scaled to the variance at the string's length."""
    n, k = F.length(code).cast("double"), float(len(alphabet))
    squares = F.aggregate(
        F.array(*[F.lit(c) for c in alphabet]),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(code, c, F.lit(""))), F.lit(2.0)),
    )
    scale = (n - 1) / n
    freedom = (k - 1) / scale
    spread = 2 / (9 * freedom)
    return _upper_tail((F.cbrt((k * squares / n - n) / scale / freedom) - (1 - spread)) / F.sqrt(spread))


def _runs(code: Column, alphabet: str) -> Column:
    half = len(alphabet) // 2
    bits = F.translate(code, alphabet, "0" * half + "1" * half)
    n = F.length(bits).cast("double")
    ones = F.length(F.replace(bits, F.lit("0"), F.lit(""))).cast("double")
    runs = F.length(F.regexp_replace(bits, "0++|1++", "x"))
    mean = 2 * ones * (n - ones) / n + 1
    deviation = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
    return F.least(F.lit(1.0), 2 * _upper_tail(F.abs(runs - mean) / deviation))


def _serial_correlation(code: Column, alphabet: str) -> Column:
    k, n = len(alphabet), F.length(code)
    values = F.transform(
        F.filter(F.split(code, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2
    )
    products = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, F.lit(2), n - 1), lambda a, b: a * b)
    total = F.aggregate(products, F.lit(0.0), lambda a, x: a + x)
    z = F.abs(total) / ((k * k - 1) / 12 * F.sqrt(n - 1.0))
    return F.least(F.lit(1.0), 2 * _upper_tail(z))


def _encoding(text: Column) -> Column:
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    return (
        F.when(mixed & text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(mixed & text.rlike("^[A-Z2-7]+$"), "base32")
        .when(mixed & text.rlike("^[a-z2-7]+$"), "base32-lower")
        .when(mixed & text.rlike("^[A-Z0-9]+$"), "base36")
        .when(mixed & text.rlike("^[a-z0-9]+$"), "base36-lower")
        .when(mixed & text.rlike("[a-z]") & text.rlike("[A-Z]"), "base64")
    )


def randomness(text: Column, encoding: Column) -> Column:
    """Combined p-value of the three tests: high for strings that look random."""
    result = F.lit(None).cast("double")
    for name, alphabet in ALPHABETS.items():
        code = F.lower(text) if name == "hex" else F.translate(text, "-_", "+/")
        tests = [test(code, alphabet) for test in (_uniformity, _runs, _serial_correlation)]
        combined = 1 - F.pow(1 - F.least(*tests), F.lit(3.0))
        result = F.when(encoding == name, combined).otherwise(result)
    return result


def _cell(encoding: Column, text: Column) -> Column:
    return F.concat_ws(":", encoding, F.floor(F.log2(F.length(text))).cast("string"))


def _accepted_from(tested: DataFrame, false_rate: float) -> DataFrame:
    """One row: for each encoding and length class, the p-value from which strings are accepted.

    Random strings have uniform p-values, so those above 0.5 tell how many
    there are in all; accepted strings beyond that number are false.  One more
    is counted, so that a class of a few strings is judged by the tests alone.
    """
    strings = tested.select(F.explode("random").alias("s")).select("s.cell", "s.p")
    counts = strings.groupBy("cell").agg(*[F.count_if(F.col("p") >= cut).alias(f"from_{i}") for i, cut in enumerate(CUTS)])
    random_in_all = (F.col(f"from_{len(CUTS) - 1}") + 1) / (1 - CUTS[-1])
    cut = reduce(
        lambda later, i: F.when(
            F.col(f"from_{i}") - random_in_all * (1 - CUTS[i]) <= false_rate * F.col(f"from_{i}"), F.lit(CUTS[i])
        ).otherwise(later),
        reversed(range(len(CUTS) - 1)),
        F.lit(CUTS[-1]),
    )
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("cell", cut.alias("cut")))).alias("cuts"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_rate: float = 0.05) -> DataFrame:
    """Secrets of every row's whole text: the id column and ``spans``, an array of spans.

    Kinds: ``assign`` (a value of 6 or more characters assigned to a name such
    as password or api_key), ``access`` (cloud access key ids), ``hex`` (24 or
    more lower-case hex digits) and ``random`` (strings of 20 or more
    characters that pass the randomness tests; these may repeat a span of
    another kind).  ``false_rate`` bounds the estimated share of non-random
    strings among those accepted in each encoding and length class.

    There is one output row per input row, also for repeated rows.  A null or
    empty text has no spans; null ids stay null; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    candidates = find_spans(text, "random", 3, CANDIDATE, text.rlike(CANDIDATE))
    tested = F.transform(
        F.filter(F.transform(candidates, lambda s: F.struct(s.alias("span"), _encoding(s.text).alias("encoding"))),
                 lambda s: s.encoding.isNotNull()),
        lambda s: F.struct(
            s.span.alias("span"),
            _cell(s.encoding, s.span.text).alias("cell"),
            randomness(s.span.text, s.encoding).alias("p"),
        ),
    )
    found = stored(
        docs.select(
            F.col(id_col),
            F.concat(
                find_spans(
                    text, "assign", 0, ASSIGNMENT, text.rlike("(?i:passw|secret|token|api_?key)"),
                    lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 6,
                ),
                find_spans(text, "access", 1, ACCESS_KEY, text.contains("AKIA")),
                find_spans(text, "hex", 2, HEX_KEY, text.rlike(HEX_KEY)),
            ).alias("base"),
            tested.alias("random"),
        ),
        "secrets",
    )
    cuts = _accepted_from(found, false_rate)
    accepted = F.transform(F.filter("random", lambda s: s.p >= F.col("cuts")[s.cell]), lambda s: s.span)
    # The joined side is a single row.
    return found.crossJoin(F.broadcast(cuts)).select(id_col, F.sort_array(F.concat("base", accepted)).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    found = scan_secrets(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        count_kind(F.col("spans"), "random").alias("n_random"),
    )
