"""URL filtering: listed rules first, then association rules mined from labels.

A listed rule names a host and the start of a path, and allows or blocks. It
fits the host and all its subdomains; of the rules that fit, the longest wins.

URLs without a listed rule are judged by their tokens (host, its parent
domains, and words of the path). Labelled URLs are transactions of tokens and a
label; FP-growth finds the token combinations that go with unwanted pages.
Rules are kept if they are frequent, confident and clearly above the share of
unwanted pages overall, and a rule goes if a part of its tokens already is one.
An inverted index from each rule's rarest token to the rule finds the rules
that a URL fulfils.

A null URL, or one without ``://``, has an empty host and path and no tokens,
so it is allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LABEL = "\x00unwanted"
#: Share of labelled pages that a combination must cover, share of those that must be unwanted,
#: and how many times the overall share that must be.
MIN_SUPPORT, MIN_CONFIDENCE, MIN_LIFT = 0.0005, 0.5, 1.5
#: Unwanted pages that a combination must have at least, so that small samples give no rules by chance.
MIN_PAGES = 20
#: Most tokens in a rule.
MAX_TOKENS = 4
#: More mined rules than this are refused, as they are sent to every task.
MAX_RULES = 100_000


@dataclass(frozen=True)
class ListedRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Iterable[ListedRule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    fits = [
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    ]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its host, every parent domain, and the words of its path that hold a letter."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda word: word.rlike(r"\p{L}"))
    tokens = F.array_distinct(F.concat(domains, F.transform(words, lambda word: F.concat(F.lit("path:"), word))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(tokens)


def mine_rules(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE, lift: float = MIN_LIFT) -> list[tuple[str, ...]]:
    """Token combinations of unwanted pages from ``labelled`` (tokens, unwanted boolean).

    FP-growth runs over all labelled rows. Only combinations that hold the
    label are collected, and their number is bounded by the support.
    """
    rows = labelled.filter(F.col("unwanted").isNotNull() & (F.size("tokens") > 0))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("unwanted").alias("bad")).first()
    if counts["bad"] < MIN_PAGES:
        return []
    support = max(support, MIN_PAGES / counts["n"])
    items = rows.select(F.when(F.col("unwanted"), F.array_append("tokens", F.lit(_LABEL))).otherwise(F.col("tokens")).alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).freqItemsets
    sets = sets.filter(F.size("items") <= MAX_TOKENS + 1).select(F.sort_array(F.array_remove("items", _LABEL)).alias("tokens"), F.array_contains("items", _LABEL).alias("bad"), "freq")
    rules = sets.groupBy("tokens").agg(F.max(F.when(F.col("bad"), F.col("freq"))).alias("bad"), F.max(F.when(~F.col("bad"), F.col("freq"))).alias("all"))
    least = max(confidence, lift * counts["bad"] / counts["n"])
    good = rules.filter((F.size("tokens") > 0) & (F.col("bad") >= F.lit(least) * F.col("all")))
    found = sorted((tuple(row["tokens"]) for row in good.select("tokens").limit(MAX_RULES + 1).collect()), key=lambda tokens: (len(tokens), tokens))
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules; raise the support")
    kept: list[tuple[str, ...]] = []
    by_token: dict[str, list[set[str]]] = {}
    for tokens in found:
        own = set(tokens)
        if not any(part <= own for token in tokens for part in by_token.get(token, [])):
            kept.append(tokens)
            by_token.setdefault(tokens[0], []).append(own)
    return kept


def matches_mined(tokens: Column, rules: list[tuple[str, ...]]) -> Column:
    """Whether the tokens fulfil a rule: an inverted index gives the rules to try for each token."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[tuple[str, ...]]] = {}
    for rule in rules:
        index.setdefault(rule[-1], []).append(rule)
    entries = [F.struct(F.lit(token).alias("key"), F.array(*[F.array(*map(F.lit, rule)) for rule in own]).alias("value")) for token, own in sorted(index.items())]
    table = F.map_from_entries(F.array(*entries))
    return F.exists(tokens, lambda token: F.coalesce(F.exists(table[token], lambda rule: F.size(F.array_except(rule, tokens)) == 0), F.lit(False)))


def judge_urls(pages: DataFrame, listed: Iterable[ListedRule], mined: list[tuple[str, ...]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the listed rule, or null) and ``verdict`` (allow or block) to ``pages``.

    Columns already so named are replaced.
    """
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    by_method = F.when(matches_mined(url_tokens(F.col("host"), F.col("path")), mined), "block").otherwise("allow")
    return parsed.withColumns({"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], by_method)})
