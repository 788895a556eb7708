"""URL filtering by written rules and by the reputation of hosts.

A host's reputation is the chance that a page of it is bad, learnt from pages
with a known outcome. Few pages say little about a host, so its rate is shrunk
towards that of its registered domain, the domain's towards its suffix, and
the suffix's towards all pages. How hard to shrink follows from how much the
groups of a level really differ. A host is blocked only if its rate exceeds
the limit with high posterior probability.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.binomial import beta_cdf
from tallyloom.llm.quality import base_failed, text_counts
from tallyloom.llm.staging import staged

_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HIDDEN_OR_TAG = r"(?si)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"
# Countries that register names below a general label, as in co.uk, or directly below their own.
_SUFFIX = r"(?:ac|co|com|edu|go|gov|mil|ne|net|or|org)\.[a-z]{2}|[^.]*"
_ADDRESS = r"^(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\[.*\])(?::[0-9]*)?$"


def host(url: Column) -> Column:
    """Lower-case host of a URL; empty without ``://`` and for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Path of a URL up to its query; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/news/`` fits its host and all subdomains when
    the path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def public_suffix(host: Column) -> Column:
    """What domains are registered under: ``org`` or ``co.uk``; empty for an address."""
    return F.when(host.rlike(_ADDRESS), "").otherwise(F.regexp_extract(host, rf"(?:^|\.)({_SUFFIX})$", 1))


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it; an address is a domain of its own."""
    return F.when(host.rlike(_ADDRESS), host).otherwise(F.regexp_extract(host, rf"((?:[^.]+\.)?(?:{_SUFFIX}))$", 1))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(url, bad): whether a page's visible text is junk.

    Junk fails the base quality rules, or a third of its words carry symbols,
    are written in capitals or repeat the word before. Pages without HTML have
    no outcome.
    """
    seen = pages.where(F.col("html").isNotNull())
    text = F.regexp_replace("html", _HIDDEN_OR_TAG, " ")
    junk = base_failed() | F.expr("3 * greatest(n_symbols, n_shouted, n_stuttered) > n_words")
    return seen.select("url", text_counts(text).alias("c")).select("url", "c.*").select("url", junk.alias("bad"))


def host_reputation(hosts: DataFrame, limit: float, confidence: float) -> DataFrame:
    """(host, bad_rate, blocked) from the columns host, n_pages and n_bad.

    ``bad_rate`` is the posterior mean; ``blocked`` says that the rate exceeds
    ``limit`` with a probability of at least ``confidence``.
    """
    levels = hosts.withColumns({"suffix": public_suffix(F.col("host")), "domain": registered_domain(F.col("host"))})
    pages, bad = hosts.agg(F.coalesce(F.sum("n_pages"), F.lit(0)), F.coalesce(F.sum("n_bad"), F.lit(0))).first()
    known = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = levels.groupBy(*filter(None, [level, parent])).agg(F.sum("n_pages").alias("n_pages"), F.sum("n_bad").alias("n_bad"))
        groups = groups.join(known, parent) if parent else groups.withColumns({"prior": F.lit((bad + 1) / (pages + 2)), "known": F.lit(pages + 2.0)})
        strength = F.least(F.lit(_prior_strength(groups)), "known")  # a parent counts for no more than is known of it
        groups = groups.withColumns({"a": F.col("prior") * strength + F.col("n_bad"), "b": (1 - F.col("prior")) * strength + F.col("n_pages") - F.col("n_bad")})
        known = groups.select(level, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"), (F.col("a") + F.col("b")).alias("known"))

    @F.pandas_udf("boolean")
    def exceeds(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([1 - beta_cdf(limit, x, y) >= confidence for x, y in zip(a, b, strict=True)], dtype=bool)

    return groups.select("host", (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_rate"), exceeds("a", "b").alias("blocked"))


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the parent's rate is worth, by the method of moments.

    Groups that differ no more than chance explains get the upper bound.
    """
    expected = F.col("n_pages") * F.col("prior")
    chance = expected * (1 - F.col("prior"))
    excess, scale = groups.agg(F.sum((F.col("n_bad") - expected) ** 2 - chance), F.sum((F.col("n_pages") - 1) * chance)).first()
    correlation = min(0.5, max(0.001, excess / scale)) if scale and scale > 0 else 0.001
    return 1 / correlation - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], limit: float = 0.3, confidence: float = 0.95) -> DataFrame:
    """Allow or block every page by rule, else by its host's reputation.

    ``pages`` needs page_id and url, ``outcomes`` url and bad (boolean; null
    is no outcome); ``rules`` maps host and path beginnings to ``allow`` or
    ``block`` and is a short list. Returns page_id, host, path, rule (null if
    none fits) and verdict. Hosts without outcomes are judged by their domain.
    Null URLs share the empty host. Repeated rows get equal verdicts.
    """
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    seen = outcomes.where("bad is not null").select(host(F.col("url")).alias("host"), F.lit(1).alias("n"), F.col("bad").cast("int").alias("bad"))
    asked = placed.select("host", F.lit(0).alias("n"), F.lit(0).alias("bad"))
    hosts = staged(asked.union(seen).groupBy("host").agg(F.sum("n").alias("n_pages"), F.sum("bad").alias("n_bad")), "hosts")
    blocked = host_reputation(hosts, limit, confidence).where("blocked").select("host", "blocked")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("blocked"), "block").otherwise("allow")
    return placed.withColumn("rule", rule).join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"))
