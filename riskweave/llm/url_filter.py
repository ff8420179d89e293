"""URL filtering by given host rules and by token combinations mined from judged URLs.

Host rules judge the URLs that they fit. These URLs are also the labels from
which Spark's FP-growth mines combinations of URL tokens that go with a block. The
words of the rule that judged a URL say nothing new, so they are left out before.
The remaining URLs are judged by the mined combinations, which are looked up in
an inverted index from a token to its combinations.
"""

from __future__ import annotations

import json
import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A combination must occur in this share of the judged URLs, and this share of the URLs with it must be blocked.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95
MAX_TOKENS = 3

# Marks a blocked URL among its tokens; no token holds this character.
_BLOCKED = "=block"


class HostRule(NamedTuple):
    """A verdict for a host with all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(pages: DataFrame, column: str = "url") -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty for NULL and for URLs without ``://``.

    The host ends at the first slash, question mark or hash, and its ASCII letters
    are lower-cased; the path ends at a question mark or hash.
    """
    url = F.coalesce(F.col(column).cast("string"), F.lit(""))
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _by_longest_rule(rules: list[HostRule], value) -> Column:
    """``value`` of the longest rule that fits host and path; NULL if none fits."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host_fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        out = F.when(host_fits & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(out)
    return out


def url_tokens(*columns: str) -> Column:
    """Distinct words of the given text columns, by default host and path, without numbers."""
    words = F.split(F.lower(F.concat_ws("/", *(columns or ("host", "path")))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}")))


def mine_blocked_combinations(
    judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> list[list[str]]:
    """Smallest token combinations that go with a block in ``judged`` (tokens, blocked).

    The support bounds their number whatever the number of URLs. A combination
    is left out if a part of it is enough for a block already.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(_BLOCKED))).otherwise(F.col("tokens"))
    baskets = judged.select(items.alias("items")).filter(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter((F.col("consequent")[0] == _BLOCKED) & (F.size("antecedent") <= MAX_TOKENS))
    kept: list[set[str]] = []
    for found in sorted((sorted(row[0]) for row in rules.select("antecedent").collect()), key=lambda t: (len(t), t)):
        if not any(smaller <= set(found) for smaller in kept):
            kept.append(set(found))
    return [sorted(tokens) for tokens in kept]


def has_combination(tokens: Column, combinations: list[list[str]]) -> Column:
    """Whether ``tokens`` holds all tokens of a combination, by an index from each combination's first token."""
    index: dict[str, list[list[str]]] = {}
    for combination in combinations:
        index.setdefault(combination[0], []).append(combination[1:])
    by_token = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    others = F.flatten(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(by_token, t), F.array().cast("array<array<string>>"))))
    return F.exists(others, lambda rest: F.size(F.array_except(rest, tokens)) == 0)


def with_verdicts(pages: DataFrame, rules: list[HostRule], column: str = "url") -> DataFrame:
    """``pages`` with host, path, ``rule`` (host and path of the longest fitting rule, or NULL) and ``verdict``.

    The verdict is that of the rule. Without one, a URL is blocked if it holds a
    mined combination, and allowed otherwise; so are NULL URLs and URLs without
    a host. Repeated rows are each judged. If no URL fits a rule, nothing is
    mined and the rest is allowed.
    """
    parsed = with_host_and_path(pages, column).withColumns(
        {
            "rule": _by_longest_rule(rules, lambda r: r.host + r.path),
            "verdict": _by_longest_rule(rules, lambda r: r.verdict),
        }
    )
    judged = parsed.filter(F.col("verdict").isNotNull())
    combinations = mine_blocked_combinations(judged.select(F.array_except(url_tokens(), url_tokens("rule")).alias("tokens"), (F.col("verdict") == "block").alias("blocked")))
    mined = F.when(has_combination(url_tokens(), combinations), F.lit("block")).otherwise(F.lit("allow"))
    return parsed.withColumn("verdict", F.coalesce("verdict", mined))
