"""Reputation of web hosts from labelled pages, and rules that override it.

The share of bad pages of a host is estimated from its own labelled pages and a prior: the
estimate of its registered domain, whose prior is that of its suffix, whose prior is the
share of all pages. How many pages a prior is worth is estimated from how much the groups of
a level differ beyond chance (a beta-binomial model fitted by moments). So a host with few
labelled pages is judged by its neighbours, and one with many by itself.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.session import fresh_path

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Some public suffixes of more than one label, under which domains are registered. Pass the list that fits your pages.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br")


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, where a url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (what follows the first ``://``, with A-Z in lower case) and ``path`` (from
    there to ``?`` or ``#``). Both are empty if ``url`` is null or has no ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda i: F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return pages.withColumn("host", F.translate(part(1), _UPPER, _LOWER)).withColumn("path", part(2))


def _rule_of(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. Meant for short lists."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _weight(groups: DataFrame) -> float:
    """How many pages the prior of these groups is worth. ``groups`` has ``n``, ``bad`` and ``prior``."""
    n, prior = F.col("n"), F.col("prior")
    chance = prior * (1 - prior)
    x = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - n * prior, 2) / n).alias("spread"), F.sum(chance).alias("chance"),
        F.sum(chance * (n - 1)).alias("room"),
    ).first()
    if not x.room or x.spread <= x.chance:
        return 1000.0  # no more difference than chance makes
    alike = min(1.0, (x.spread - x.chance) / x.room)
    return min(1000.0, max(1.0, 1 / alike - 1))


def host_reputation(pages: DataFrame, suffixes: Collection[str] = LONG_SUFFIXES) -> DataFrame:
    """A row for each ``host`` of ``pages`` with ``n`` and ``bad`` (labelled pages and the bad ones
    among them), ``bad_share`` and ``deviation``, the mean and standard deviation of the
    posterior, and ``usual_share``, that of all labelled pages. ``pages`` needs ``host`` and ``bad`` (1, 0 or
    null where there is no label). ``suffixes`` lists the public suffixes of more than one label.

    The counts per host are written once; all levels are estimated from them."""
    suffix = "|".join(x.replace(".", r"\.") for x in sorted(suffixes, key=len, reverse=True)) or "(?!)"
    last = rf"((?:{suffix})|[^.]*)$"
    levels = {"suffix": F.regexp_extract("host", rf"(?:^|\.){last}", 1), "domain": F.regexp_extract("host", rf"([^.]*\.)?{last}", 0)}
    found = pages.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad"), F.lit(0))).alias("bad"))
    path = fresh_path(pages.sparkSession, "hosts")
    found.withColumns(levels).write.parquet(path)
    hosts = pages.sparkSession.read.parquet(path)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    usual = F.lit((total.bad or 0) / total.n if total.n else 0.0)
    estimates = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(level, *([above] if above else [])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if above:
            groups = groups.join(estimates.select(above, F.col("bad_share").alias("prior")), above)
        else:
            groups = groups.withColumn("prior", usual)
        weight = F.lit(_weight(groups))
        share = (F.col("bad") + weight * F.col("prior")) / (F.col("n") + weight)
        estimates = groups.withColumn("bad_share", share).withColumn(
            "deviation", F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
        )
    return estimates.select("host", "n", "bad", "bad_share", "deviation", usual.alias("usual_share"))


def judge_pages(
    pages: DataFrame, rules: list[Rule], worse: float = 2.0, sureness: float = 1.64, suffixes: Collection[str] = LONG_SUFFIXES,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_share``.

    ``pages`` needs ``page_id``, ``url`` and ``bad`` (1, 0 or null). The longest rule that fits
    decides; else a host is blocked if its odds of a bad page are over ``worse`` times those of all
    pages, even ``sureness`` standard deviations below the estimate. So the limit fits pages of which
    few are bad as well as those of which most are. Pages without a host are one host; repeated rows are judged each.
    """
    named = with_host_and_path(pages.select("page_id", "url", F.col("bad").cast("int").alias("bad")))
    known = host_reputation(named, suffixes).select("host", "bad_share", "deviation", "usual_share")
    least, usual = F.col("bad_share") - sureness * F.col("deviation"), F.col("usual_share")
    worst = least * (1 - usual) > worse * usual * (1 - least)
    judged = named.join(known, "host").withColumn("found", _rule_of(rules))
    return judged.select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(worst, "block").otherwise("allow")).alias("verdict"), "bad_share",
    )
