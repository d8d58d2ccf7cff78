"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

A host's share of bad pages is uncertain when few of its pages are known. An empirical-Bayes chain
shrinks it: all pages give the prior of a suffix such as ``org``, a suffix that of its registered
domains, a domain that of its hosts. How strongly a level pulls is estimated from how much its groups
differ. A page is blocked if the host is bad even at the lower bound of its posterior; a host without known
pages has that of its domain, else of its suffix, else of all pages, less certain by how much hosts differ.
All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Suffixes of two labels below which domains are registered; any other suffix is the last label.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), LOCATION, 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), LOCATION, 2)


def url_suffix(host: Column) -> Column:
    """The part of a host below which domains are registered."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*DOUBLE_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*DOUBLE_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(length, verdict, rule)`` of the longest of ``rules`` that fits, else null.

    A rule is a verdict (``allow`` or ``block``) and a host with a path, such as ``example.org/fr/``. It
    fits the host and its subdomains where the path starts with the rule's. Of equal rules ``block`` wins.
    """
    found = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(verdict).alias("verdict"),
                                           F.lit(rule).alias("rule"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,verdict:string,rule:string>")


def _shrink(counts: DataFrame, by: list[str], prior: str, out: str) -> tuple[DataFrame, float]:
    """Groups ``by`` of ``counts`` with ``out``: mean and strength of the posterior share of bad pages.

    Also the strength of the prior, which is low if groups differ much.
    """
    groups = counts.groupBy(*by).agg(F.sum("bad").alias("b"), F.sum("n").alias("m"), F.first(prior).alias("p"))
    spread = F.col("p") * (1 - F.col("p"))
    off = (F.col("b") / F.col("m") - F.col("p")) ** 2 * F.col("m")
    # E[off] = spread * (1 + (m - 1) * r) for beta-binomial groups with correlation r.
    beyond, room = groups.agg(F.sum(off - spread), F.sum(spread * (F.col("m") - 1))).first()
    r = min(0.5, max(0.001, beyond / room)) if room else 0.5
    strength = 1 / r - 1
    return groups.select(*by, ((F.col("b") + strength * F.col("p")) / (F.col("m") + strength)).alias(out),
                         (F.col("m") + strength).alias(out + "_strength")), strength


def host_reputation(outcomes: DataFrame, host: str = "host", bad: str = "bad", deviations: float = 1.64,
                    asked: DataFrame | None = None) -> DataFrame:
    """``(host, bad_share, bad_share_low)`` from one row per judged page with a boolean ``bad``.

    ``bad_share`` is the posterior mean, ``bad_share_low`` lies ``deviations`` standard deviations below.
    Rows without an outcome are ignored. Hosts of ``asked``, a table with a ``host``, are added if they have none.
    """
    # Counting leaves out null outcomes; a filter on them would work out every outcome twice.
    counts = (outcomes.groupBy(F.col(host).alias("host"))
              .agg(F.sum(F.col(bad).cast("long")).alias("bad"), F.count(bad).alias("n"))
              .where((F.col("n") > 0) & F.col("host").isNotNull())
              .withColumns({"suffix": url_suffix(F.col("host")), "domain": registered_domain(F.col("host"))}))
    # Every level reads the counts again; stored, they are made from the pages once.
    counts = write_and_read(outcomes.sparkSession, counts, fresh_output_dir(outcomes.sparkSession, "host-outcomes"))
    total_bad, total = counts.agg(F.sum("bad"), F.sum("n")).first()
    overall = ((total_bad or 0) + 0.5) / ((total or 0) + 1)
    counts = counts.withColumn("p0", F.lit(overall))
    suffixes, of_suffix = _shrink(counts, ["suffix"], "p0", "p1")
    counts = counts.join(suffixes.drop("p1_strength"), "suffix")
    domains, of_domain = _shrink(counts, ["domain"], "p1", "p2")
    counts = counts.join(domains.drop("p2_strength"), "domain")
    hosts, of_host = _shrink(counts, ["host"], "p2", "bad_share")
    if asked is not None:
        new = asked.select("host").where(F.col("host").isNotNull()).distinct().join(counts.select("host"), "host", "left_anti")
        new = new.withColumns({"suffix": url_suffix(F.col("host")), "domain": registered_domain(F.col("host"))})
        new = new.join(domains, "domain", "left").join(suffixes, "suffix", "left")

        def strength(known: Column, *below: float) -> Column:
            # Variances of the levels add up: that of the known level, and of each one below it.
            return 1 / (1 / (known + 1) + sum(1 / (s + 1) for s in below)) - 1

        hosts = hosts.unionByName(new.select(
            "host", F.coalesce("p2", "p1", F.lit(overall)).alias("bad_share"),
            F.coalesce(strength(F.col("p2_strength"), of_host), strength(F.col("p1_strength"), of_domain, of_host),
                       strength(F.lit((total or 0) + 1.0), of_suffix, of_domain, of_host)).alias("bad_share_strength")))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("bad_share_strength") + 1))
    return hosts.select("host", "bad_share", (F.col("bad_share") - deviations * deviation).alias("bad_share_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), url: str = "url",
               max_bad_share: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, ``allow`` or ``block``.

    ``outcomes`` has a ``host`` and a boolean ``bad`` for each judged page. Hosts without outcomes
    are judged by their domain, else their suffix, else all pages. Urls that are null or have no ``://`` share the empty host.
    """
    placed = pages.drop("host", "path", "rule", "verdict", "_rule").withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    placed = placed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes, asked=placed).select("host", (F.col("bad_share_low") > max_bad_share).alias("_bad"))
    by_host = F.when(F.col("_bad"), F.lit("block")).otherwise(F.lit("allow"))
    return placed.join(known, "host", "left").select(
        *[c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "_rule")], "host", "path",
        F.col("_rule.rule").alias("rule"), F.coalesce(F.col("_rule.verdict"), by_host).alias("verdict"))
