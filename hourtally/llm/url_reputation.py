"""Filtering of web addresses by curated rules and by host reputation.

Reputation is an empirical-Bayes estimate of the share of good pages.  A host's
labelled outcomes are shrunk towards its registered domain, the domain towards
its suffix and the suffix towards all pages.  Each level's prior is a beta
distribution around the estimate of the level above; its strength is fitted to
how much the shares at that level really differ (method of moments for the
beta-binomial).  An address passes when the lower credible bound of its host
reaches the required share, so a host nobody has labelled is judged by its
domain's record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.words import UPPER
from hourtally.plans.workspace import checkpoint_root

# Standard deviations between the estimate and its lower bound (95 percent).
BOUND_DEVIATIONS = 1.645
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Second-level labels under which country registries sell names.
SHARED_SECOND_LEVEL = r"^(ac|co|com|edu|gov|net|org)$"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest fitting rule, or NULL.

    A rule such as ``("example.com/en/", "block")`` fits its host and all
    subdomains where the address's path starts with the rule's path.
    """
    fitting = []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _with_domain(hosts: DataFrame) -> DataFrame:
    """Adds ``domain`` (registered name) and ``suffix``; an IPv4 address is its own domain."""
    labels = F.split("host", r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).rlike(SHARED_SECOND_LEVEL)
    size = F.when(F.col("host").rlike(r"^[0-9.]+$"), F.size(labels)).when(country, 3).otherwise(2)
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - size + 1, F.lit(1)), size), ".")
    return hosts.withColumn("domain", domain).withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.?", ""))


def _shrunk(joined: DataFrame, key: str, kept: tuple[str, ...] = ()) -> DataFrame:
    """(key, share, weight): posterior mean and weight of each key, given its parent's share as ``prior``."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread)
    # Without two outcomes for any key nothing tells the shares apart.
    fit = joined.agg(F.try_divide(excess, F.sum(F.col("n") * (F.col("n") - 1) * spread)).alias("correlation")).first()
    correlation = min(max(fit["correlation"] or 0.0, 1e-4), 0.99)
    strength = 1 / correlation - 1
    weight = F.col("n") + strength
    return joined.select(*kept, key, ((F.col("good") + strength * F.col("prior")) / weight).alias("share"), weight.alias("weight"))


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, share, bound) for every host of ``hosts``.

    ``outcomes`` has ``host`` and ``good`` (1 or 0, NULL rows ignored).  Without
    any outcome every share is one half.
    """
    checkpoint_root(hosts.sparkSession)
    counted = outcomes.where("good is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    asked = hosts.select("host").distinct().withColumn("asked", F.lit(True))
    # Hosts that are not asked for still speak for their domain and suffix.
    known = asked.join(counted, "host", "full").na.fill(0, ["n", "good"])
    known = _with_domain(known).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains, suffixes = known.groupBy("domain", "suffix").agg(*sums), known.groupBy("suffix").agg(*sums)
    total = known.agg(*sums).first()
    base = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    as_prior = lambda parents, parent: parents.select(parent, F.col("share").alias("prior"))
    by_suffix = _shrunk(suffixes.withColumn("prior", F.lit(base)), "suffix").checkpoint()
    by_domain = _shrunk(domains.join(as_prior(by_suffix, "suffix"), "suffix"), "domain").checkpoint()
    by_host = _shrunk(known.join(as_prior(by_domain, "domain"), "domain"), "host", ("asked",)).where("asked")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return by_host.select("host", "share", (F.col("share") - BOUND_DEVIATIONS * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", good_share: float = 0.5
) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share, bound), one row per input row.

    The longest fitting rule decides; without one, ``allow`` when the host's
    lower bound is at least ``good_share``, else ``block``.  ``outcomes`` has
    ``url`` and ``good``.  A NULL address or one without ``://`` has an empty
    host, which has its own record.  Repeated rows are judged alike, other
    columns ignored, and an empty table gives no rows.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    reputation = host_reputation(parsed, outcomes.select(host_of(F.col("url")).alias("host"), "good"))
    judged = parsed.join(reputation, "host").withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_record = F.when(F.col("bound") >= good_share, "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_record).alias("verdict"),
        F.col("share").alias("good_share"), "bound",
    )
