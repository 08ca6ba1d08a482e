"""URL filtering by rules and by the reputation of hosts.

A rule decides where one fits.  Every other page is judged by its host's
record: labelled pages are counted per host, and the share of bad ones is
shrunk towards that of the registered domain, which is shrunk towards that of
the suffix and that towards the whole web (beta-binomial priors whose strength
is estimated from the counts).  A host is blocked only if the lower bound of
that share lies above a limit, so hosts with little evidence stay.

Null urls and urls without ``://`` have an empty host and path; they fit no rule
and are judged by the overall record.  Pages that repeat are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path prefix, verdict): a rule holds for its host and every subdomain.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Suffixes of two labels, under which domains are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none fits."""
    rule = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for name, prefix, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule = rule.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
    return rule


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, three under a suffix of two."""
    labels = F.split(host, r"\.")
    long = F.array_join(F.slice(labels, -2, 2), ".").isin(LONG_SUFFIXES)
    return F.when(F.size(labels) < 2, host).when(long & (F.size(labels) > 2), F.array_join(F.slice(labels, -3, 3), ".")).otherwise(
        F.array_join(F.slice(labels, -2, 2), "."))


def _suffix(domain: Column) -> Column:
    return F.when(F.instr(domain, ".") > 0, F.regexp_extract(domain, r"(?s)^[^.]*\.(.*)$", 1)).otherwise(domain)


def _strength(groups: DataFrame) -> Column:
    """Prior sample size by the method of moments: how alike the groups' shares are beyond chance."""
    n, k, total, bad = F.sum("n"), F.count("*"), F.sum("n"), F.sum("bad")
    mean = bad / total
    # The sum over groups of n (share - mean)^2, written with plain sums
    spread = F.sum(F.col("bad") * F.col("bad") / F.col("n")) - bad * mean
    between = (spread - (k - 1) * mean * (1 - mean)) / F.greatest(n - F.sum(F.col("n") * F.col("n")) / n, F.lit(1.0))
    return F.coalesce(F.least(F.greatest(mean * (1 - mean) / F.greatest(between, F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1e4)), F.lit(1.0))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Shrunk bad shares from labelled pages (``host string, bad int``).

    Returns tables by host, by domain and by suffix, each with the ``share`` and
    its lower bound ``low``, and the overall share.  Hosts without labelled pages
    are in none of them: the caller falls back to the next wider level.
    """
    hosts = (outcomes.where((F.col("host") != "") & F.col("bad").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
             .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", _suffix(F.col("domain"))))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_host, by_domain, by_suffix = (t.agg(_strength(t)).first()[0] for t in (hosts, domains, suffixes))
    seen = suffixes.agg(F.sum("bad"), F.sum("n")).first()
    overall = (seen[0] or 0) / seen[1] if seen[1] else 0.0

    def shrunk(prior: Column, strength: float) -> list[Column]:
        size = F.col("n") + strength
        share = (F.col("bad") + prior * strength) / size
        return [share.alias("share"), (share - z * F.sqrt(share * (1 - share) / (size + 1))).alias("low")]

    suffixes = suffixes.select("suffix", *shrunk(F.lit(overall), by_suffix))
    domains = domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix").select("domain", *shrunk(F.col("prior"), by_domain))
    hosts = hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain").select("host", *shrunk(F.col("prior"), by_host))
    return hosts, domains, suffixes, overall


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                max_bad_share: float = 0.5, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that fits or null, ``verdict`` and ``bad_share``.

    ``outcomes`` holds labelled pages: ``url string, bad int``.
    """
    hosts, domains, suffixes, overall = host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "bad"))
    judged = (pages.select(id_column, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", _suffix(F.col("domain"))))
    for table, key in ((hosts, "host"), (domains, "domain"), (suffixes, "suffix")):
        judged = judged.join(table.select(key, F.struct("share", "low").alias(f"{key}_record")), key, "left")
    record = F.coalesce("host_record", "domain_record", "suffix_record",
                        F.struct(F.lit(overall).alias("share"), F.lit(overall).alias("low")))
    by_record = F.when(record["low"] > max_bad_share, "block").otherwise("allow")
    return judged.select(id_column, "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce(F.col("fit.verdict"), by_record).alias("verdict"), record["share"].alias("bad_share"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every landed page.

    Labels are given per document; the address of a page ends in the number of
    the document that was taken from it, which carries the label over to the page.
    A page counts as bad if its document is of low quality or toxic.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(\.[a-z]+)?/?$", 1)
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)
    outcomes = (pages.select("url", number.try_cast("long").alias("doc_id"))
                .join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad"))
    return filter_urls(pages, outcomes)
