"""Allow and block rules for URLs, matched in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A rule list is broadcast whole; a longer one is refused.
MAX_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Covers ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


class UrlTrie:
    """Finds the longest rule that covers a URL; of equally long ones, the one with the longer host."""

    def __init__(self, rules: Sequence[UrlRule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} are broadcast")
        self.root: dict = {"labels": {}, "paths": None}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node["labels"].setdefault(label, {"labels": {}, "paths": None})
            node["paths"] = step = node["paths"] or {"next": {}, "ends": {}, "longest": 0}
            *whole, begun = rule.path.split("/")
            for segment in whole:
                step = step["next"].setdefault(segment, {"next": {}, "ends": {}, "longest": 0})
            if step["ends"].setdefault(begun, rule).verdict != rule.verdict:
                raise ValueError(f"{rule.host}{rule.path} is both allowed and blocked")
            step["longest"] = max(step["longest"], len(begun))

    @staticmethod
    def _longest_path(step: dict | None, segments: list[str]) -> UrlRule | None:
        found = None
        for segment in segments:
            if step is None:
                break
            for n in range(min(len(segment), step["longest"]), -1, -1):
                if (rule := step["ends"].get(segment[:n])) is not None:
                    found = rule
                    break
            step = step["next"].get(segment)
        return found

    def match(self, host: str, path: str) -> UrlRule | None:
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node["labels"].get(label)
            if node is None:
                break
            rule = self._longest_path(node["paths"], segments)
            if rule and (best is None or len(rule.host) + len(rule.path) >= len(best.host) + len(best.path)):
                best = rule
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what stands after the first ``://`` up to ``/?#``, A-Z lower-cased, then up to ``?#``.

    Both are empty for null and for text without ``://``.
    """
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.substring_index(after, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substring(after, F.length(host) + 1, F.length(after))


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url",
                default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null if none covers the URL) and ``verdict``.

    URLs without a covering rule get the default verdict.  Columns of ``pages``
    that bear one of the four names are replaced.
    """
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("struct<rule string, verdict string>")
    def judge(host, path):
        import pandas as pd

        found = [trie.value.match(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                             "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    host, path = url_parts(F.col(url_column))
    return pages.withColumns({"host": host, "path": path}).withColumn("rule", judge("host", "path")).withColumns(
        {"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
