"""URL filter: rules by host and path, and a tree of path templates for the rest.

Rules judge the addresses they fit. What they say about those is also the
labelled evidence for all others: the paths of a host form a tree, whose
variable segments (numbers, names, anything that takes many values) become
wildcards, and so do branches whose share of blocked pages does not differ
from their siblings'. A template is rejected when its smoothed share of blocked
pages is high enough.

Each level of the tree is counted by grouped sums, so a host that holds a large
part of all pages is added up in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.operators.scans import fixed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame, levels: int, min_values: int, z: float) -> DataFrame:
    """Add ``template`` to distinct paths (``host``, ``path``, ``pages``, ``labelled``, ``blocked``).

    A segment becomes ``*`` when it holds a digit, when its position takes at least
    ``min_values`` values with few pages each, or when the blocked share of its
    branch lies within ``z`` standard errors of all siblings'. Segments below
    ``levels`` are part of the last template.
    """
    tree = paths.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit(""))
    for level in range(levels):
        value = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", F.when(value.rlike("[0-9]"), "*").otherwise(value))
        branches = tree.groupBy("host", "template", "segment").agg(
            F.sum("pages").alias("p"), F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        parents = branches.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("values"), F.sum("p").alias("all_p"), F.sum("n").alias("all_n"),
            F.sum("k").alias("all_k"))
        rate = F.col("all_k") / F.greatest("all_n", F.lit(1))
        error = F.sqrt(rate * (1 - rate) / F.greatest("n", F.lit(1)))
        alike = (F.col("n") > 0) & (F.abs(F.col("k") / F.greatest("n", F.lit(1)) - rate) <= F.lit(z) * error)
        variable = (F.col("values") >= min_values) & (F.col("p") * F.col("values") <= 2 * F.col("all_p"))
        merged = F.when((F.col("segment") != "") & (alike | variable), "*").otherwise(F.col("segment"))
        named = branches.join(parents, ["host", "template"]).select("host", "template", "segment", merged.alias("merged"))
        # each level reads the one above several times, so it is worked out once
        tree = fixed(tree.join(named, ["host", "template", "segment"])
                     .withColumn("template", F.when(F.col("merged") == "", F.col("template"))
                                 .otherwise(F.concat("template", F.lit("/"), "merged")))
                     .drop("merged", "segment"))
    return tree.drop("segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, levels: int = 3, min_values: int = 20,
               z: float = 1.0, smoothing: float = 2.0, reject_at: float = 0.8) -> DataFrame:
    """Judge every page by its ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``purity``, the blocked
    share of the template's labelled pages, smoothed towards one half by
    ``smoothing`` pages. Templates without labelled pages are allowed. Null urls
    and texts that are no url have an empty host and path and are allowed unless
    a rule says otherwise. Repeated rows are judged alike and all returned.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parted.select("*", rule.alias("rule"), said.alias("said"))
    paths = ruled.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("said").alias("labelled"),
        F.count(F.when(F.col("said") == "block", 1)).alias("blocked"))
    named = path_templates(paths, levels, min_values, z)
    purity = (F.sum("blocked") + smoothing / 2) / (F.sum("labelled") + smoothing)
    pure = named.groupBy("host", "template").agg(purity.alias("purity"))
    known = named.select("host", "path", "template").join(pure, ["host", "template"])
    judged = F.coalesce("said", F.when(F.col("purity") >= reject_at, "block").otherwise("allow"))
    return ruled.join(known, ["host", "path"]).select(
        "page_id", "host", "path", "rule", judged.alias("verdict"), "template", "purity")
