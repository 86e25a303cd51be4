"""Allow and block web addresses by host and path rules.

Every address is expanded into all pairs of a host suffix and a path prefix that
a rule could name.  Both sides are hashed: addresses and rules meet on the first
four bytes of the digest, and the whole digest confirms the match.  Of all rules
that fit, the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.tables import written

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """All host suffixes joined with all path prefixes of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length(path))
    prefixes = F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row; columns of these names are replaced.

    ``rules`` has ``verdict, host, path``: a rule fits its host and all
    subdomains where the address's path starts with the rule's, which begins with
    a slash.  The longest rule wins, then the one with the longer host, then
    ``block``.  Without a fitting rule, ``rule`` is null and the verdict is the
    default; so it is for null urls and those without ``://``.
    """
    rules = rules.where("host is not null and path is not null").select("verdict", F.lower("host").alias("host"), "path").distinct()
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    named = rules.select(F.sha2(F.concat("host", "path"), 256).alias("rule_digest"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.col("verdict").alias("rule_verdict"))
    named = named.withColumn("prefix", F.substring("rule_digest", 1, 8))

    rows = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    asked = rows.select("host", "path").distinct()
    expanded = asked.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
    digests = expanded.select("host", "path", F.sha2("expression", 256).alias("digest"))
    hits = digests.withColumn("prefix", F.substring("digest", 1, 8)).join(named, "prefix").where("digest = rule_digest")
    strongest = F.struct(F.length("rule").alias("length"), "host_length", (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict")
    judged = hits.groupBy("host", "path").agg(F.max(strongest).alias("best")).select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    # Spark splits an address that most rows share only where no grouping is part of the join.
    judged = written(judged, "judged-addresses")
    added = ("host", "path", "rule", "verdict")
    return rows.join(judged, ["host", "path"], "left").select(
        *[F.col("row").getField(c).alias(c) for c in pages.columns if c not in added],
        "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
