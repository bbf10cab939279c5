"""URL filter rules applied by a sweep over pages and rules in host order.

A host is written from its last label to its first (``org.example.blog.``), so
that a rule's host is a prefix of every subdomain's: each rule covers an
interval of hosts, and intervals are nested or apart.  Pages sorted the same
way pass the rules in one sweep with a stack of the rule hosts that are still
open.  Within a host, path prefixes nest in the same manner.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.llm.tables import read

#: (host, path prefix, verdict) for the crawl's pages.
CRAWL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-cased) and path of a URL; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*+", 0), upper, upper.lower())
    return host, F.regexp_extract(after, r"^[^/?#]*+([^?#]*+)", 1)


def _reversed_host(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


class _Paths:
    """The path rules of one host; finds the longest that begins a path."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = sorted(rules)
        self.prefixes = [path for path, _ in self.rules]
        self.outer: list[int] = []
        for i, path in enumerate(self.prefixes):
            j = i - 1
            while j >= 0 and not path.startswith(self.prefixes[j]):
                j = self.outer[j]
            self.outer.append(j)

    def longest(self, path: str) -> tuple[str, str] | None:
        i = bisect_right(self.prefixes, path) - 1
        while i >= 0 and not path.startswith(self.prefixes[i]):
            i = self.outer[i]
        return self.rules[i] if i >= 0 else None


def _sweep(rules: list[tuple[str, str, str]], pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``rule`` and ``verdict`` to pages that come in order of ``host_key``."""
    by_host: dict[str, dict[str, str]] = {}
    for host, path, verdict in sorted(rules):  # of equal rules, block comes last and stays
        by_host.setdefault(_reversed_host(host), {})[path] = verdict
    opening = [(key, _Paths(list(paths.items()))) for key, paths in sorted(by_host.items())]
    names = {_reversed_host(host): host for host, _, _ in rules}
    next_rule, open_hosts = 0, []
    for batch in pages:
        found = []
        for key, path in zip(batch["host_key"], batch["path"]):
            while next_rule < len(opening) and opening[next_rule][0] <= key:
                while open_hosts and not opening[next_rule][0].startswith(open_hosts[-1][0]):
                    open_hosts.pop()
                open_hosts.append(opening[next_rule])
                next_rule += 1
            while open_hosts and not key.startswith(open_hosts[-1][0]):
                open_hosts.pop()
            fits = [(names[k] + rule[0], rule[1]) for k, paths in open_hosts if (rule := paths.longest(path))]
            found.append(max(reversed(fits), key=lambda fit: len(fit[0]), default=(None, None)))
        yield batch.assign(rule=[rule for rule, _ in found], rule_verdict=[verdict for _, verdict in found])


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    most_rules: int = 1_000_000,
) -> DataFrame:
    """The verdict on every page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (host, path prefix, verdict).  A rule fits its host and all
    subdomains if the page's path begins with the rule's; the rule with the
    longest text wins, of equally long ones the one with the longer host, and
    of a rule listed twice the verdict that is later in the alphabet.  Pages
    that no rule fits have a null ``rule`` and the ``default`` verdict.

    Every task holds all rules, so at most ``most_rules`` are accepted; a
    longer list is applied in parts by the caller.  There is one output row
    per input row.  A null URL, or one without ``://``, has an empty host and
    path.  Pages are dealt by host and id, so that a large host is spread over
    many tasks.
    """
    rules = list(rules)
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules; at most {most_rules} fit into a task")
    host, path = host_and_path(F.col(url_col))
    keyed = pages.select(F.col(id_col), host.alias("host"), path.alias("path")).withColumn(
        "host_key", F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), "."), F.lit("."))
    )
    in_order = keyed.repartitionByRange("host_key", id_col).sortWithinPartitions("host_key")
    found = [T.StructField("rule", T.StringType()), T.StructField("rule_verdict", T.StringType())]
    swept = in_order.mapInPandas(
        lambda batches: _sweep(rules, batches), T.StructType([*in_order.schema.fields, *found])
    )
    return swept.select(id_col, "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))


def url_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the crawl's rules decides on each page, and how."""
    return apply_url_rules(read(spark, folder, "pages"), CRAWL_RULES)
