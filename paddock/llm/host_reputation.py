"""URL filtering by rules and by host reputation.

A host is judged by the labelled pages found on it.  Hosts with few labels lean on
their registered domain, domains on their suffix, and suffixes on all pages: each
level is a beta-binomial prior for the one below, as strong as the data say the
units of that level are alike (empirical Bayes).  A host is blocked when even the
optimistic bound of its share of good pages stays under the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.phrase_index import LOWER, UPPER
from paddock.session import materialize

#: Public suffixes of more than one label that are told apart; extend by parameter.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in")


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path prefix`) that fits, else null. A rule covers its host and all subdomains."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, prefix = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(on_host & F.startswith(path, F.lit("/" + prefix)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _suffix_and_domain(host: Column, long_suffixes: tuple[str, ...]) -> tuple[Column, Column]:
    last, labels = F.substring_index(host, ".", -1), F.split(host, r"\.")
    two = F.substring_index(host, ".", -2)
    long = two.isin(*long_suffixes)
    return F.when(long, two).otherwise(last), F.when(long & (F.size(labels) > 2), F.substring_index(host, ".", -3)).otherwise(two)


def _shrink(units: DataFrame, unit: str, parent: str) -> DataFrame:
    """Posterior counts (a, b) of good and bad pages for every `unit`.

    `units` has the unit, its parent, n, good and the parent's mean `prior`.  The
    prior's strength comes from how much the units' shares spread around their
    parents beyond what chance explains (method of moments), between 2 and 1,000 pages.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("good") - F.col("n") * F.col("prior"), F.lit(2)) - F.col("n") * chance
    spread = units.where("n > 1").agg((F.sum(excess) / F.sum(F.col("n") * (F.col("n") - 1) * chance)).alias("alike")).first()
    alike = min(max(spread.alike if spread.alike is not None else 0.0, 1 / 1_001), 1 / 3)  # correlation of pages within a unit
    strength = 1 / alike - 1
    return (units.withColumn("a", F.col("good") + strength * F.col("prior"))
            .withColumn("b", F.col("n") - F.col("good") + strength * (1 - F.col("prior"))))


def host_reputation(outcomes: DataFrame, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> dict[str, DataFrame]:
    """Posterior (a, b) of the share of good pages by `host`, `domain` and `suffix`, and overall as `all`.

    `outcomes` has host and good (1 or 0) for each labelled page.  Without any
    labels, the share of good pages is taken as unknown: a = b = 1.
    """
    suffix, domain = _suffix_and_domain(F.col("host"), long_suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    hosts = materialize(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good"), "host_outcomes")
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    levels = {"all": hosts.sparkSession.range(1).select(F.lit(total.good + 1.0).alias("a"), F.lit(total.n - total.good + 1.0).alias("b"))}
    above = None
    for unit, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [unit] + ([parent] if parent else [])
        units = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if parent:
            units = units.join(above.select(parent, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), parent)
        else:
            units = units.withColumn("prior", F.lit((total.good + 1.0) / (total.n + 2.0)))
        above = materialize(_shrink(units, unit, parent).select(unit, "a", "b"), f"{unit}_reputation")
        levels[unit] = above
    return levels


def _digamma(x: Column) -> Column:
    y = x + 3
    return F.log(y) - 1 / (2 * y) - 1 / (12 * y * y) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _trigamma(x: Column) -> Column:
    y = x + 3
    return 1 / y + 1 / (2 * y * y) + 1 / (6 * y * y * y) + 1 / (x * x) + 1 / ((x + 1) * (x + 1)) + 1 / ((x + 2) * (x + 2))


def upper_bound(a: Column, b: Column, errors: float) -> Column:
    """Upper bound of a beta(a, b) share: its mean log-odds plus `errors` standard deviations, as a share."""
    return 1 / (1 + F.exp(-(_digamma(a) - _digamma(b) + errors * F.sqrt(_trigamma(a) + _trigamma(b)))))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], least_good: float = 0.5,
               errors: float = 1.645, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> DataFrame:
    """`pages` as struct `row`, with host, path, rule, good_bound and verdict (`allow` or `block`).

    `pages` has a url; `outcomes` url and good (1 or 0; rows with a null count for
    nothing).  `rules` maps `host/path prefix` to a verdict, and the longest that
    fits decides.  Otherwise a page is blocked if the upper bound of its host's
    share of good pages is below `least_good`; a host without labels is judged by
    its domain, suffix, or all pages.  Every row comes back, repeated ones too; a
    url that is null or lacks `://` has host and path empty.
    """
    labelled = outcomes.where("url is not null and good is not null").select(url_host(F.col("url")).alias("host"), F.col("good").cast("double").alias("good"))
    levels = host_reputation(labelled, long_suffixes)
    parsed = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    suffix, domain = _suffix_and_domain(F.col("host"), long_suffixes)
    judged = parsed.withColumns({"suffix": suffix, "domain": domain})
    for unit in ("host", "domain", "suffix"):
        bound = upper_bound(F.col("a"), F.col("b"), errors).alias(f"{unit}_bound")
        judged = judged.join(materialize(levels[unit].select(unit, bound), f"{unit}_bounds"), unit, "left")
    overall = levels["all"].select(upper_bound(F.col("a"), F.col("b"), errors)).first()[0]
    judged = judged.withColumns({"good_bound": F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(overall)),
                                 "rule": matching_rule(F.col("host"), F.col("path"), rules)})
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("good_bound") < least_good, "block").otherwise("allow")
    return judged.select("row", "host", "path", "rule", "good_bound", F.coalesce(by_rule, by_host).alias("verdict"))
