"""Allow and block rules for URLs, as set operations on hashed expressions.

A URL stands for many expressions: each of its host's suffixes with each of its
path's folders. Rules are expressions, too. Both meet in an equi-join on a short
prefix of their digests; full digests and the rest of the path then confirm the
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest on which URLs and rules meet.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder).cast("binary"), 256)


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Digests of the last 1 to ``labels`` host labels with the first 0 to ``depth`` folders."""
    names, folders = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders) - 1, F.lit(depth))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, F.greatest(n, F.lit(1))), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: _digest(h, p))))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on each page's URL: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest fitting
    rule wins; between equally long ones that with the longer host, then
    ``block``. URLs without a fitting rule, null ones among them, get a null
    rule and ``otherwise``. Rows with the same id and URL are answered once.
    Rules with a null in any column fit nothing. Other columns are ignored.
    """
    known = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"),
        F.length("host").alias("host_length"),
        "verdict",
        _digest(F.col("host"), F.regexp_extract("path", r"(?s)^(.*/)?", 0)).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"),
        (F.size(F.split("path", "/")) - 1).alias("depth"),
    )
    widest = known.agg(F.max("labels"), F.max("depth")).first()
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    expressions = urls.select(
        "*", F.explode(_expressions(F.col("host"), F.col("path"), widest[0] or 1, widest[1] or 0)).alias("digest")
    )
    short = lambda name: F.substring(name, 1, PREFIX_DIGITS)
    fits = (
        (short("digest") == short("rule_digest"))
        & (F.col("digest") == F.col("rule_digest"))
        & F.startswith(F.col("path"), F.col("rule_path"))
    )
    order = F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")
    return (
        expressions.join(known, fits, "left")
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.when(F.col("rule").isNotNull(), order)).alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    )
