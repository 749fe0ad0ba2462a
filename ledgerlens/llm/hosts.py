"""URL filtering by written rules and by an empirical-Bayes reputation of hosts.

Page outcomes are counted per host. A host's share of bad pages is shrunk to
that of its registered domain, the domain's to its public suffix and the suffix's to all
pages. Each level is a beta-binomial whose prior weight is estimated from how much the
groups of that level differ. A host is blocked when the lower bound of its posterior
exceeds a limit, so few bad pages alone don't block it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import ascii_lower
from ledgerlens.llm.storage import checkpointed

#: Second-level names under which country domains register sites.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
BOUND_DEVIATIONS = 1.645
BAD_SHARE_LIMIT = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def text_of(html: Column) -> Column:
    """The words a page shows outside its menus, with a line for each block."""
    hidden = r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    lines = F.regexp_replace(F.regexp_replace(html, hidden, ""), r"(?i)<(?:br|/(?:p|div|li|tr|h[1-6]|title))\b[^>]*>", "\n")
    text = F.regexp_replace(lines, r"</?[A-Za-z!][^>]*>", "")
    for name, mark in (("nbsp", " "), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(mark))
    return F.trim(text)


def domain_of(host: Column) -> Column:
    """The registered domain: two labels, or three where sites register under a shared second level."""
    labels = F.split(host, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_SECOND_LEVELS)
    return F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits: its host or a subdomain, and a path that begins so."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def prior_weight(groups: DataFrame) -> float:
    """How many pages a group's prior is worth, by moments of the groups' bad shares."""
    t = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                   F.sum(F.col("bad") * F.col("bad") / F.greatest("n", F.lit(1))).alias("spread"),
                   F.count_if(F.col("n") > 0).alias("groups")).first()
    if not t["bad"] or t["bad"] == t["n"] or t["groups"] < 2:
        return 100.0
    mean = t["bad"] / t["n"]
    excess = (t["spread"] - t["n"] * mean**2) / (mean * (1 - mean)) - (t["groups"] - 1)
    room = t["n"] - t["squares"] / t["n"] - (t["groups"] - 1)
    alike = min(max(excess / room, 0.001), 0.5) if room > 0 else 0.01
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` (posterior mean) and ``bad_bound`` (its lower bound) for each host.

    ``outcomes`` has a row for each page: ``host`` and ``bad`` (1, 0, or null if unlabelled).
    """
    hosts = checkpointed(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", domain_of(F.col("host")))
        .withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)"))
    )
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    mean = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    table, prior = hosts, F.lit(mean)
    for level in ("suffix", "domain", "host"):
        groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        weight = prior_weight(groups)
        if level == "host":
            good, n = F.col("bad") + prior * weight, F.col("n") + weight
            share = good / n
            bound = share - BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (n + 1))
            return table.select("host", share.alias("bad_share"), bound.alias("bad_bound"))
        counts = groups.select(level, F.col("n").alias(f"{level}_n"), F.col("bad").alias(f"{level}_bad"))
        table = table.join(counts, level)
        prior = (F.col(f"{level}_bad") + prior * weight) / (F.col(f"{level}_n") + weight)


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting one decides,
    and the host's reputation decides the rest. ``outcomes`` (``page_id``, ``bad``) may
    cover any part of the pages. A null url, or one without ``://``, has an empty host and
    path, which is judged like any other host. Repeated pages each get their row.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = outcomes.where("bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").alias("bad"))
    blocked = (
        host_reputation(parts.select("page_id", "host").join(known, "page_id", "left"))
        .where(F.col("bad_bound") > BAD_SHARE_LIMIT).select(F.col("host").alias("bad_host"))
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = reduce(lambda out, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(out), rules, F.lit(None).cast("string"))
    return parts.join(blocked, F.col("host") == F.col("bad_host"), "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(ruled, F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"),
    )
