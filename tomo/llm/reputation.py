"""Filter pages by url: explicit rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones. Most hosts have few
of those, so each share is shrunk towards its registered domain's, that towards its suffix's,
and that towards the share of all pages. At every level the groups' shares are taken to follow
a beta distribution around their parents' shares; how narrow it is (its strength, in pages) is
estimated from how much the groups really differ. A host is blocked only if the lower bound of
its posterior share is above ``MAX_BAD_SHARE``: little evidence blocks nothing.

Urls without ``://`` have an empty host and path, and so have null ones; they form a host of
their own. Pages that repeat count each time. Without any labelled page nothing is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomo.session import pin

MAX_BAD_SHARE = 0.5
# The bound lies this many standard deviations below the mean: 95 % of the posterior is above.
BOUND_DEVIATIONS = 1.645
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0

# A country's suffix may have a second part, as in co.uk.
SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.)?[a-z]{2}|[^.]+"
ADDRESS = r"^[\d.]+$|^\["


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, host and path) that fits a page's ``host`` and
    ``path``, and its verdict. A rule covers subdomains and all paths that start with its own."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: len(r[1]), reverse=True):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits.append((own & F.startswith("path", F.lit(slash + path)), rule, verdict))
    return tuple(F.coalesce(*[F.when(fit[0], fit[i]) for fit in fits], F.lit(None).cast("string"))
                 for i in (1, 2))


def _shrink(groups: DataFrame) -> DataFrame:
    """``groups`` (``n`` labelled pages, ``bad`` of them, ``prior`` share) with the posterior mean
    ``share`` and the number of pages ``weight`` that it rests on."""
    spread = F.col("prior") * (1 - F.col("prior"))
    apart, within, between = groups.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2), F.sum(spread),
        F.sum(spread * (F.col("n") - 1))).first()
    alike = (apart - within) / between if between else 0.5
    strength = min(max(1 / max(alike, 1e-9) - 1, LEAST_STRENGTH), MOST_STRENGTH)
    weight = F.col("n") + strength
    return groups.withColumn("share", (F.col("bad") + strength * F.col("prior")) / weight).withColumn(
        "weight", weight)


def host_reputations(pages: DataFrame) -> DataFrame:
    """``(host, n_labelled, bad_share, bad_share_bound)`` for every host of ``pages`` (``host``,
    ``bad``: whether a page is bad, null if that is not known)."""
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    hosts = pin(pages.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")).select(
        "*", F.when(name.rlike(ADDRESS), name).otherwise(
            F.regexp_extract(name, rf"(?:^|\.)((?:[^.]+\.)?(?:{SUFFIX}))$", 1)).alias("domain"),
        F.when(name.rlike(ADDRESS), "").otherwise(
            F.regexp_extract(name, rf"(?:^|\.)({SUFFIX})$", 1)).alias("suffix")))
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level, parent] if parent else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(above, parent) if parent else groups.withColumn(
            "prior", F.lit(bad / n if n else 0.0))
        shrunk = _shrink(groups)
        above = shrunk.select(level, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return shrunk.select("host", F.col("n").alias("n_labelled"), F.col("share").alias("bad_share"),
                         (F.col("share") - BOUND_DEVIATIONS * deviation).alias("bad_share_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, n_labelled, bad_share, bad_share_bound)`` for every
    page. ``rules`` is a short list of ``(allow or block, host and path)``; the longest that fits
    decides. ``labelled`` (``url``, ``bad``) holds pages whose outcome is known."""
    judged = pages.select(F.col(f"`{page_id}`").alias("page_id"), url_host(F.col(f"`{url}`")).alias("host"),
                          url_path(F.col(f"`{url}`")).alias("path"))
    rule, verdict = matching_rule(rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("verdict"))
    # Hosts without a labelled page take after their domain.
    seen = judged.select("host", F.lit(None).cast("boolean").alias("bad"))
    reputation = host_reputations(seen.unionByName(labelled.select(url_host(F.col("url")).alias("host"), "bad")))
    by_host = F.when(F.col("bad_share_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return judged.join(reputation, "host").select(
        F.col("page_id").alias(page_id), "host", "path", "rule",
        F.coalesce("verdict", by_host).alias("verdict"), "n_labelled", "bad_share", "bad_share_bound")
