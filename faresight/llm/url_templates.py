"""URL filters: given rules first, then path templates learned for each host.

A host's paths form a tree.  Level by level a segment keeps its name only if it
is frequent and its branch is labelled differently from its siblings; all other
segments, such as numbers and names, become one wildcard branch.  A template is
rejected if nearly all of its labelled addresses are bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.joins import lookup
from faresight.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels that a template needs to be rejected.  A branch with so many, all alike, is
#: always told apart from siblings without labels, so these don't share its verdict.
MIN_LABELS = 10


class Rule(NamedTuple):
    """``host/path`` and whether addresses under it are allowed."""

    prefix: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://`` or for null."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, form, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        name, _, rest = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule.prefix)).otherwise(found)
    return found


def _profile_differs(n: Column, k: Column, all_n: Column, all_k: Column, z: float) -> Column:
    """Two-proportion test of k of n against the other all_k - k of all_n - n."""
    rest = all_n - n
    share = all_k / all_n
    spread = share * (1 - share) * (1 / n + 1 / rest)
    gap = k / n - (all_k - k) / rest
    return (rest > 0) & (spread > 0) & (gap * gap > z * z * spread)


def path_templates(urls: DataFrame, min_urls: int = 5, z: float = 3.3) -> DataFrame:
    """Template of every (host, path), with the template's addresses n and its bad and good labels.

    ``urls`` has host, path and label (1 bad, 0 good, null unknown).  Addresses
    are counted per path before anything else, so a host of any size is a set of
    counters and never one task's rows.
    """
    bad, good = F.sum((F.col("label") == 1).cast("long")), F.sum((F.col("label") == 0).cast("long"))
    paths = urls.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.coalesce(bad, F.lit(0)).alias("bad"),
                                             F.coalesce(good, F.lit(0)).alias("good"))
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    paths = materialize(paths.withColumn("parts", parts).withColumn("template", F.lit("")))
    sums = [F.sum(c).alias(c) for c in ("n", "bad", "good")]
    level = 0
    # A node with fewer addresses than min_urls has no named branch, nor has any below it.
    while not paths.where(F.size("parts") > level).groupBy("host", "template").agg(F.sum("n").alias("n")).where(
            F.col("n") >= min_urls).isEmpty():
        paths = paths.withColumn("part", F.get("parts", F.lit(level)))
        branches = paths.where("part IS NOT NULL").groupBy("host", "template", "part").agg(*sums)
        nodes = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "bad", "good")])
        c = F.col
        own = (c("n") >= min_urls) & (_profile_differs(c("n"), c("bad"), c("all_n"), c("all_bad"), z)
                                      | _profile_differs(c("n"), c("good"), c("all_n"), c("all_good"), z))
        named = materialize(branches.join(nodes, ["host", "template"]).where(own).select(
            "host", "template", "part", F.lit(True).alias("named")))
        step = F.when(F.col("part").isNull(), F.lit("")).when(F.col("named"), F.concat(F.lit("/"), "part")).otherwise(F.lit("/*"))
        paths = lookup(paths, named, ["host", "template", "part"]).withColumn("template", F.concat("template", step))
        paths = materialize(paths.drop("named", "part"))
        level += 1
    rest = F.repeat(F.lit("/*"), F.greatest(F.size("parts") - level, F.lit(0)))
    paths = materialize(paths.select("host", "path", F.concat("template", rest).alias("template"), "n", "bad", "good"))
    totals = paths.groupBy("host", "template").agg(*sums)
    return paths.select("host", "path", "template").join(totals, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Sequence[Rule], reject: float = 0.8, prior: float = 1.0) -> DataFrame:
    """Host, path, rule, template, purity and verdict of every page.

    A page under a rule gets the rule's verdict, and these verdicts label the
    addresses from which the templates learn.  Other pages are blocked if their
    template has at least MIN_LABELS labels and its purity, (bad + prior) /
    (bad + good + 2 * prior), reaches ``reject``; how many of its addresses have
    no label does not matter.  Null and malformed addresses have an empty host
    and path.  Returns page_id and these columns, one row per page.
    """
    host, path = host_and_path(F.col("url"))
    allowed = [r.prefix for r in rules if r.allow]
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = materialize(parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    label = F.when(F.col("rule").isNotNull(), (~F.col("rule").isin(allowed)).cast("int"))
    templates = materialize(path_templates(parsed.select("host", "path", label.alias("label"))))
    purity = (F.col("bad") + prior) / (F.col("bad") + F.col("good") + 2 * prior)
    impure = (F.col("bad") + F.col("good") >= MIN_LABELS) & (purity >= reject)
    block = F.when(F.col("rule").isNotNull(), ~F.col("rule").isin(allowed)).otherwise(impure)
    return lookup(parsed, templates, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"), "template", purity.alias("purity"))
