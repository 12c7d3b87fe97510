"""URL filtering by rules and by the reputation of hosts.

A page whose URL a rule fits takes the rule's verdict. Every other page is
judged by its host: the share of good pages among the host's labelled ones,
shrunk towards its registered domain, the domain's towards its suffix and the
suffix's towards all pages. Each level's prior is a beta distribution whose
strength is estimated from how much the groups of that level differ (empirical
Bayes). A host is allowed if the lower posterior bound of its share of good
pages reaches a threshold, so a host with few labels is judged mostly by its
relatives.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.suffixes import SUFFIXES


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"
"""Hosts that are numbers instead of names."""
LEVELS = ("everywhere", "suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def outcomes_by_document(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url, good`` of every page; ``good`` is null where nothing is known.

    A page's path is its language and the id of the document taken from it
    (``/en/123``); that document's quality label is the page's outcome.
    """
    document = F.regexp_extract(url_path(F.col("url")), r"^/[a-z]+/(\d{1,18})", 1).try_cast("long")
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias("document")).agg(F.avg("quality").alias("good"))
    return pages.select("url", document.alias("document")).join(known, "document", "left").select("url", "good")


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Adds the registered ``domain`` and the ``suffix`` of every ``host``; hosts are distinct.

    ``suffixes`` has one ``rule`` a row, in the form of the public suffix list
    (see ``suffixes.py``, whose rules are the default). An exception wins, then
    the longest rule. A port does not belong to either; an address is its own
    domain and suffix.
    """
    if suffixes is None:
        suffixes = hosts.sparkSession.createDataFrame([(rule,) for rule in SUFFIXES], "rule string")
    most_labels = suffixes.agg(F.max(F.size(F.split("rule", r"\.")))).first()[0] or 1
    name = F.regexp_replace("host", r":\d*$", "")
    parts = F.when(name.rlike(ADDRESS), F.array(name)).otherwise(F.split(name, r"\."))

    def last(labels: Column) -> Column:
        return F.array_join(F.slice(parts, F.greatest(F.size(parts) - labels + 1, F.lit(1)), labels), ".")

    def rules(labels: Column) -> Column:
        return F.array(
            F.struct(last(labels).alias("rule"), F.lit(False).alias("exception"), labels.alias("labels")),
            F.struct(F.concat(F.lit("*."), last(labels - 1)).alias("rule"), F.lit(False).alias("exception"), labels.alias("labels")),
            F.struct(F.concat(F.lit("!"), last(labels)).alias("rule"), F.lit(True).alias("exception"), (labels - 1).alias("labels")),
        )

    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most_labels))), rules)
    found = (
        hosts.select("host", F.explode(F.flatten(endings)).alias("ending"))
        .select("host", "ending.*")
        .join(suffixes.select("rule").distinct(), "rule")
        .groupBy("host")
        .agg(F.max(F.struct("exception", "labels"))["labels"].alias("labels"))
    )
    labels = F.coalesce("labels", F.lit(1))
    return hosts.join(found, "host", "left").withColumns({"domain": last(labels + 1), "suffix": last(labels)}).drop("labels")


def host_reputation(outcomes: DataFrame, z: float = 1.64, suffixes: DataFrame | None = None) -> DataFrame:
    """``host, labelled, good_share, lower_bound`` of every host in ``outcomes``.

    ``z`` standard deviations below the posterior mean is the bound. Without
    any labelled page every share is 0.5. Only three numbers, the strengths of
    the priors, pass through the driver. ``suffixes`` is that of ``with_domains``.
    """
    hosts = outcomes.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")
    )
    hosts = with_domains(hosts, suffixes).withColumn("everywhere", F.lit(""))
    parent = hosts.groupBy("everywhere").agg(
        F.when(F.sum("n") > 0, (F.sum("good") + 0.5) / (F.sum("n") + 1)).otherwise(0.5).alias("prior")
    )
    for above, level in zip(LEVELS, LEVELS[1:], strict=False):
        groups = (
            hosts.groupBy(above, level).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(parent, above)
        )
        strength = _prior_strength(groups)
        parent = groups.select(
            level, "n", ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("prior")
        )
        if level != "host":
            parent = parent.drop("n")
    mean = F.col("prior")
    spread = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return parent.select("host", F.col("n").alias("labelled"), mean.alias("good_share"), (mean - z * spread).alias("lower_bound"))


def _prior_strength(groups: DataFrame) -> float:
    """How many labelled pages the prior counts for, by the method of moments.

    Compares how far the groups' shares lie from their priors with what chance
    alone would give: the closer, the stronger the prior.
    """
    p = F.col("prior")
    row = (
        groups.where("n > 0")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum(F.col("n") * (F.col("good") / F.col("n") - p) ** 2 / (p * (1 - p))).alias("spread"),
            F.sum(F.col("n") - 1).alias("more"),
        )
        .first()
    )
    if not row["more"]:
        return 10.0
    correlation = min(max((row["spread"] - row["groups"]) / row["more"], 0.001), 0.9)
    return 1 / correlation - 1


def judged_pages(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    threshold: float = 0.5,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, lower_bound`` of every page.

    Of the rules that fit, the longest wins. ``rules`` is a short list; it
    becomes part of the expression. ``suffixes`` is that of ``with_domains``.
    """
    host, path = F.col("host"), F.col("path")
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(*(F.when(r.fits(host, path), F.lit(r.host + r.path)) for r in by_length), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(r.fits(host, path), F.lit(r.verdict)) for r in by_length), F.lit(None).cast("string"))
    by_host = F.when(F.col("lower_bound") >= threshold, "allow").otherwise("block")
    return (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .join(host_reputation(outcomes, suffixes=suffixes), "host", "left")
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "lower_bound")
    )
