"""URL filter: rules by host and path, and a learned reputation for the hosts without a rule.

Labelled page outcomes (bad or not) are counted by host, registered domain and public suffix.
Each level is a beta-binomial model whose prior mean comes from the level above and whose prior
strength is estimated from how much the groups differ, so a host with few labels is judged mostly
by its domain, and a domain by its suffix. A page is blocked if even the lower posterior bound of
its host's bad share is too high.

A NULL url, or one without ``://``, has an empty host and path; the empty host is a host like any
other. Everything is DataFrame expressions, and hosts are counted in every task before the
shuffle, however many pages one of them has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

#: (rule, verdict): a host, which stands for its subdomains too, followed by the start of a path.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
#: Second-level labels that registries sell names under, such as ``co`` in ``co.uk``.
SHARED_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column) -> Column:
    """The name a registry sold; the host itself for addresses and single labels."""
    shared = "|".join(SHARED_SECOND_LEVELS)
    found = F.regexp_extract(host, rf"([^.:]+\.(?:(?:{shared})\.[a-z]{{2}}|[^.:0-9][^.:]*))(?::\d*)?$", 1)
    return F.when(found == "", host).otherwise(found)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or NULLs."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        of, slash, start = text.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame, name: str) -> DataFrame:
    """Adds the posterior ``{name}_bad`` and its weight ``{name}_n`` to groups with ``n, bad, prior``.

    The prior strength is the moment estimate of the beta-binomial: the more the groups scatter
    about their prior means beyond chance, the weaker the prior.
    """
    p = F.least(F.greatest("prior", F.lit(0.001)), F.lit(0.999))
    scatter = F.sum(F.pow(F.col("bad") - F.col("n") * p, 2) / (p * (1 - p)) - F.col("n"))
    alike = F.coalesce(F.try_divide(scatter, F.sum(F.col("n") * (F.col("n") - 1.0))), F.lit(0.05))
    rho = F.least(F.greatest(alike, F.lit(0.001)), F.lit(0.5))
    strength = groups.agg((1 / rho - 1).alias("strength"))  # a single row
    weight = F.col("n") + F.col("strength")
    return (groups.crossJoin(F.broadcast(strength))
            .withColumn(f"{name}_bad", (F.col("bad") + F.col("strength") * p) / weight)
            .withColumn(f"{name}_n", weight).drop("strength", "prior"))


def host_reputation(pages: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host, host_bad, bad_bound`` from rows of ``host, bad`` (1, 0, or NULL without a label)."""
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn(
        "suffix", F.regexp_replace("domain", r"^[^.]*\.", ""))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))  # a single row
    suffixes = _shrunk(suffixes.crossJoin(F.broadcast(overall)), "suffix").select(
        "suffix", F.col("suffix_bad").alias("prior"))
    domains = _shrunk(domains.join(suffixes, "suffix"), "domain").select("domain", F.col("domain_bad").alias("prior"))
    judged = _shrunk(hosts.join(domains, "domain"), "host")
    spread = F.sqrt(F.col("host_bad") * (1 - F.col("host_bad")) / (F.col("host_n") + 1))
    return judged.select("host", "host_bad", (F.col("host_bad") - deviations * spread).alias("bad_bound"))


def judged(pages: DataFrame, outcomes: DataFrame, max_bad: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's reputation for every page.

    ``outcomes`` has ``outcome_id, bad``. A page's own label is found by the number that ends the
    document part of its path (``/en/123.html``).
    """
    url = F.col("url")
    rule, verdict = matching_rule(F.col("host"), F.col("path"))
    number = F.expr("try_cast(regexp_extract(path, '^/[^/]+/([0-9]+)', 1) as long)")
    known = outcomes.where("outcome_id is not null").groupBy("outcome_id").agg(F.max("bad").alias("bad"))
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(split.select("host", number.alias("outcome_id")).join(known, "outcome_id", "left"))
    learned = F.when(F.col("bad_bound") > max_bad, F.lit("block")).otherwise(F.lit("allow"))
    return split.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
        "host_bad", "bad_bound")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every url of ``pages``; the ``labels`` of the pages' documents are the outcomes."""
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = load_table(spark, data_dir, "labels").select(F.col("doc_id").alias("outcome_id"), bad.alias("bad"))
    return judged(load_table(spark, data_dir, "pages"), outcomes)
