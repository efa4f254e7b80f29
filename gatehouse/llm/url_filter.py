"""URL filter: fixed rules first, then a tree of path templates per host.

Rules name a host and the start of a path, and speak for the host's subdomains too.
URLs no rule fits are judged by their template: the path with its variable segments
replaced by wildcards.  Labelled URLs show which templates lead to unwanted pages;
branches of the tree whose labels agree statistically share their evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import materialize

#: A segment is variable if its parent has this many different children.
MANY_CHILDREN = 20

#: Weight, in labelled URLs, and value of the share of unwanted pages assumed beforehand.
PRIOR_WEIGHT, PRIOR_SHARE = 4.0, 0.25

#: Templates with a larger smoothed share of unwanted pages are rejected.
REJECT_ABOVE = 0.6


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs of ``host`` and its subdomains below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return (((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_alike(branches: DataFrame) -> DataFrame:
    """Adds ``all_bad`` and ``all_labelled``: the branch's own labels and those of its
    ``siblings`` on the same host whose counts agree with them.

    Two branches agree if their shares of unwanted pages are within two standard
    errors of each other; one without labels agrees with any.  Branches with the same
    counts are compared once, however many there are.
    """
    def agree(one: Column, other: Column) -> Column:
        total, unwanted = one["labelled"] + other["labelled"], one["bad"] + other["bad"]
        gap = one["bad"].cast("double") * other["labelled"] - other["bad"].cast("double") * one["labelled"]
        return gap * gap * total <= F.lit(4.0) * unwanted * (total - unwanted) * one["labelled"] * other["labelled"]

    def pooled(one: Column) -> Column:
        alike = F.filter("kinds", lambda other: agree(one, other))

        def summed(name: str) -> Column:
            return F.aggregate(alike, F.lit(0).cast("bigint"), lambda total, kind: total + kind[name] * kind["branches"])

        return F.struct(one["bad"].alias("bad"), one["labelled"].alias("labelled"),
                        summed("bad").alias("all_bad"), summed("labelled").alias("all_labelled"))

    counts = (branches.groupBy("host", "siblings", "bad", "labelled").agg(F.count("*").alias("branches"))
              .groupBy("host", "siblings")
              .agg(F.collect_list(F.struct("bad", "labelled", "branches")).alias("kinds"))
              .select("host", "siblings", F.explode(F.transform("kinds", pooled)).alias("kind"))
              .select("host", "siblings", "kind.*"))
    return branches.join(counts, ["host", "siblings", "bad", "labelled"])


def _smoothed(share: Column, bad: Column, labelled: Column) -> Column:
    """Share of unwanted pages after ``labelled`` more labels, where ``share`` was assumed."""
    return (bad + PRIOR_WEIGHT * share) / (labelled + PRIOR_WEIGHT)


def _segments(paths: DataFrame, column: str) -> DataFrame:
    """A row per segment of each path, with hashes in place of all that surrounds it.

    ``key`` stands for the whole path, ``parent`` for the segments before this one, ``branch`` for
    these and this one, ``siblings`` for all but this one.  So rows stay small however deep a path is.
    """
    whole = Window.partitionBy("host", "key")
    before = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = F.xxhash64("depth", "segment")
    others = [name for name in paths.columns if name not in ("host", column)]
    return (paths.select("host", F.xxhash64(column).alias("key"), *others,
                         F.posexplode(F.split(column, "/")).alias("depth", "segment"))
            .withColumn("parent", F.coalesce(F.bit_xor(own).over(before), F.lit(0).cast("bigint")))
            .withColumn("branch", F.col("parent").bitwiseXOR(own))
            .withColumn("siblings", F.bit_xor(own).over(whole).bitwiseXOR(own))
            .withColumn("last", F.max("depth").over(whole)))


def _template_shares(urls: DataFrame) -> DataFrame:
    """Smoothed share of unwanted pages for each host and outline.

    An outline is a path with its numbers replaced by ``#``; there are far fewer
    of them than URLs, and the tree is built from their counts alone.

    From the host down, each branch's share starts from that of the branch above
    and moves with the labels of the branch and its similar siblings.  A template
    also counts the similar ones that differ from it in a single segment, at
    whatever level: ``/en/ads/*`` and ``/fr/ads/*`` share their evidence.
    """
    outlines = urls.groupBy("host", "outline").agg(
        F.count(F.when(F.col("unwanted"), 1)).alias("bad"), F.count("unwanted").alias("labelled"))
    steps = _segments(outlines.select("host", "outline"), "outline").select("host", "key", "depth", "segment", "parent")
    crowded = (steps.groupBy("host", "parent").agg(F.approx_count_distinct("segment").alias("children"))
               .where(F.col("children") >= MANY_CHILDREN).select("host", "parent", F.lit(True).alias("crowded")))
    named = (steps.join(crowded, ["host", "parent"], "left")
             .withColumn("segment", F.when(F.col("crowded") | F.col("segment").contains("#"), "*")
                         .otherwise(F.col("segment")))
             .groupBy("host", "key")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("depth", "segment"))),
                                           lambda s: s["segment"]), "/").alias("template")))
    templates = materialize(outlines.withColumn("key", F.xxhash64("outline")).join(named, ["host", "key"]).drop("key"))
    levels = _segments(templates.groupBy("host", "template").agg(
        F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")), "template")
    alike = (_with_alike(levels.select("host", "key", "siblings", "bad", "labelled"))
             .groupBy("host", "key", "bad", "labelled")
             .agg(F.sum(F.col("all_bad") - F.col("bad")).alias("more_bad"),
                  F.sum(F.col("all_labelled") - F.col("labelled")).alias("more_labelled")))

    above = levels.where((F.col("depth") == 0) | (F.col("depth") < F.col("last")))
    branches = _with_alike(above.groupBy("host", F.col("parent").alias("siblings"), "branch").agg(
        F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")))
    inherited = (above.select("host", "key", "depth", "branch")
                 .join(branches.select("host", "branch", "all_bad", "all_labelled"), ["host", "branch"])
                 .groupBy("host", "key")
                 .agg(F.aggregate(F.sort_array(F.collect_list(F.struct("depth", "all_bad", "all_labelled"))),
                                  F.lit(PRIOR_SHARE),
                                  lambda share, step: _smoothed(share, step["all_bad"], step["all_labelled"]))
                      .alias("assumed")))
    judged = alike.join(inherited, ["host", "key"]).select(
        "host", "key", _smoothed(F.col("assumed"), F.col("bad") + F.col("more_bad"),
                                 F.col("labelled") + F.col("more_labelled")).alias("share"))
    return (templates.withColumn("key", F.xxhash64("template")).join(judged, ["host", "key"])
            .select("host", "outline", "template", "share"))


def judge_urls(pages: DataFrame, rules: list[Rule], unwanted: Column | None = None,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that decided (or null) and the ``verdict``.

    Of several rules that fit, the longest wins.  ``unwanted`` labels pages (true,
    false or null for unlabelled); without it the pages that a rule blocks or allows
    are the labels.  Also returns the page's ``template`` and its smoothed ``share``
    of unwanted pages.

    A missing URL, or one without ``://``, has an empty host and path.  Templates with
    few or no labels follow similar branches of their host; hosts without labels are
    allowed.  Repeated rows are kept and count repeatedly; an
    empty table gives an empty one.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda rule: -len(rule.name))

    def decided(value: str) -> Column:
        return F.coalesce(F.lit(None).cast("string"), *[
            F.when(rule.fits(host, path), getattr(rule, value)) for rule in ordered])

    url = F.col(url_column)
    labels = F.lit(None).cast("boolean") if unwanted is None else unwanted
    judged = (pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"),
                           path_of(url).alias("path"), labels.alias("unwanted"))
              .withColumn("rule", decided("name")).withColumn("ruled", decided("verdict"))
              .withColumn("outline", F.regexp_replace("path", "[0-9]+", "#")))
    if unwanted is None:
        judged = judged.withColumn("unwanted", F.col("ruled") == "block")
    shares = _template_shares(judged)
    return judged.join(shares, ["host", "outline"]).select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("share") > REJECT_ABOVE, "block").otherwise("allow")).alias("verdict"),
        "template", "share")
