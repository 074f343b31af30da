"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.joins import small_if_counted

RULE_COLUMNS = "host string, path string, verdict string"
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """Host of ``url``, A-Z lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of ``url``: from the end of its host to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _expressions(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix joined to every prefix of the path that is as long as some rule's."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, path.substr(F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule wins, of equally
    long ones that with the longer host, and of one rule given both ways the block. URLs that no
    rule fits get ``default`` and a null rule; null URLs have an empty host and path.

    Each distinct host and path is expanded once. Its expressions meet the rules on the first
    digits of their digests, then the full digests are compared. Repeated rows are kept, and
    columns of the four names are replaced.
    """
    spark = pages.sparkSession
    listed = (rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .where(F.col("host").isNotNull())
              .groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict"))
              .withColumn("rule", F.concat("host", "path"))
              .select("rule", "rule_verdict", F.length("host").alias("host_length"),
                      F.length("path").alias("path_length"), F.sha2("rule", 256).alias("rule_digest")))
    listed = small_if_counted(listed.withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS)))
    path_lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    judged = pages.withColumns({"host": F.coalesce(url_host(F.col(url)), F.lit("")),
                                "path": F.coalesce(url_path(F.col(url)), F.lit(""))}).drop("rule", "verdict")
    if not path_lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    expanded = (judged.select("host", "path").distinct()
                .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), path_lengths)).alias("expression"))
                .select("host", "path", F.sha2("expression", 256).alias("digest"))
                .withColumn("short", F.substring("digest", 1, SHORT_DIGITS)))
    found = (expanded.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
             .groupBy("host", "path")
             .agg(F.max(F.struct((F.col("host_length") + F.col("path_length")).alias("length"), "host_length",
                                 "rule", "rule_verdict")).alias("best"))
             .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict")))
    columns = [c for c in judged.columns if c not in ("host", "path")]
    return (judged.join(found, ["host", "path"], "left")
            .select(*columns, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
