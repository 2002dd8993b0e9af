"""URL filtering by rules, and by the reputation of hosts where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.session import stage

# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = (
    "co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
    "co.kr", "com.br", "com.cn", "com.tr", "com.mx", "co.in", "co.za",
)

# The level above weighs between these numbers of pages in the estimate for a host.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
# Standard deviations between a posterior's mean and its lower bound.
BOUND_DEVIATIONS = 1.645
ALLOW_FROM = 0.6


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, three under a suffix of two labels."""
    suffix = F.substring_index(host, ".", -2)
    return F.when(suffix.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(suffix)


def public_suffix(host: Column) -> Column:
    """The part of a host under which domains are registered."""
    suffix = F.substring_index(host, ".", -2)
    return F.when(suffix.isin(*TWO_LABEL_SUFFIXES), suffix).otherwise(F.substring_index(host, ".", -1))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, host and path) that fits, and its verdict; both null if none does.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, slash, rest = pattern.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(pattern)).otherwise(rule)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """How likely a page of each host is good, from labelled pages.

    ``outcomes`` has ``url`` and ``good`` (0 or 1; null rows are ignored).
    Returns ``suffix``, ``domain``, ``host``, ``mean`` and ``bound``.  Counts of
    good pages are taken as beta-binomial.  The share of a suffix is shrunk
    towards that of all pages, a domain's towards its suffix's, a host's towards
    its domain's.  How strongly is read from the data at each level: the less
    its shares differ beyond chance, the more the level above weighs.  Rows
    without a host give the estimate for a suffix or a domain of which no host
    (or no domain) is known: ``host`` (and ``domain``) is null there.
    """
    host = url_host(F.col("url"))
    counts = stage(
        outcomes.where("good is not null").select(host.alias("host"), F.col("good").cast("double").alias("good"))
        .groupBy("host").agg(F.count("*").cast("double").alias("n"), F.sum("good").alias("k")),
        "host-outcomes",
    )
    hosts = counts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", public_suffix(F.col("host")))
    total = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("above"))
    suffixes = _shrunk(_summed(hosts, "suffix").join(F.broadcast(total)))
    domains = _shrunk(_summed(hosts, "suffix", "domain").join(_prior(suffixes, "suffix"), "suffix"))
    own = _shrunk(hosts.join(_prior(domains, "domain"), "domain"))
    columns = ["suffix", "domain", "host", "mean", "bound"]
    none = F.lit(None).cast("string")
    return (
        own.select(columns)
        .unionByName(domains.withColumn("host", none).select(columns))
        .unionByName(suffixes.withColumn("host", none).withColumn("domain", none).select(columns))
    )


def _summed(hosts: DataFrame, *keys: str) -> DataFrame:
    return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))


def _prior(level: DataFrame, key: str) -> DataFrame:
    return level.select(key, F.col("mean").alias("above"))


def _shrunk(level: DataFrame) -> DataFrame:
    """Posterior ``mean`` and lower ``bound`` of each row from ``n``, ``k`` and the mean ``above``.

    The strength of the prior comes from the method of moments: the squared
    distances of shares from the level above, beyond those of chance alone.
    """
    chance = F.col("above") * (1 - F.col("above"))
    spread = (F.col("k") - F.col("n") * F.col("above")) ** 2 - F.col("n") * chance
    moments = level.agg(
        F.sum(spread).alias("beyond"), F.sum(F.col("n") * (F.col("n") - 1) * chance).alias("possible")
    )
    # Of two pages of one host, between 0 and 1; unknown where no host has two.
    likeness = F.try_divide("beyond", "possible")
    strength = F.when(likeness > 0, 1 / likeness - 1).otherwise(MOST_STRENGTH)
    strength = F.greatest(F.lit(LEAST_STRENGTH), F.least(F.lit(MOST_STRENGTH), strength))
    moments = moments.select(F.coalesce(strength, F.lit(MOST_STRENGTH)).alias("strength"))
    pages = F.col("n") + F.col("strength")
    mean = (F.col("k") + F.col("strength") * F.col("above")) / pages
    return (
        level.join(F.broadcast(moments)).withColumn("mean", mean)
        .withColumn("bound", F.col("mean") - BOUND_DEVIATIONS * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (pages + 1)))
        .drop("above", "strength")
    )


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], allow_from: float = ALLOW_FROM
) -> DataFrame:
    """Judge the ``url`` of each row of ``pages``.

    Returns ``page_id, host, path, rule, verdict, reputation``.  The longest
    fitting rule decides.  Without one, the page is allowed if the lower bound
    of its host's reputation is at least ``allow_from``; an unknown host has
    that of its domain, or else its suffix, or else is allowed with reputation
    null.  Null urls have an empty host and path.  Repeated rows each come back.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("rule_verdict"))
    known = stage(host_reputation(outcomes), "reputations")
    hosts = judged.where("rule is null").select("host").distinct().select(
        "host", registered_domain(F.col("host")).alias("domain"), public_suffix(F.col("host")).alias("suffix")
    )
    by_host = known.where("host is not null").select("host", F.col("bound").alias("of_host"))
    by_domain = known.where("host is null and domain is not null").select("domain", F.col("bound").alias("of_domain"))
    by_suffix = known.where("domain is null").select("suffix", F.col("bound").alias("of_suffix"))
    reputations = (
        hosts.join(by_host, "host", "left").join(by_domain, "domain", "left").join(by_suffix, "suffix", "left")
        .select("host", F.coalesce("of_host", "of_domain", "of_suffix").alias("reputation"))
    )
    judged = judged.join(reputations, "host", "left")
    allowed = F.col("reputation").isNull() | (F.col("reputation") >= allow_from)
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(allowed, "allow").otherwise("block")).alias("verdict"),
        "reputation",
    )
