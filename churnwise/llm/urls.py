"""URL filter: block and allow rules, carried over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components

# (verdict, rule): a host with its subdomains, then the beginning of the path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        best = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def plain_address(url: Column) -> Column:
    """The address behind the spellings of a url: no scheme, ``www.`` or ``m.``, query, fragment, closing slash or ``.html``."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"(\.html?|/+)$", "")))


def absolute_url(page: Column, target: Column) -> Column:
    """The url that a link on a page leads to; null for links to anything but pages, such as mail addresses."""
    site, path = F.concat(F.lit("http://"), url_host(page)), url_path(page)
    address, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    whole = F.when(address.startswith("/"), address).otherwise(F.concat(F.regexp_extract(path, r"(?s)^.*/", 0), address))
    parts = F.aggregate(
        F.split(F.regexp_replace(whole, "^/", ""), "/"),
        F.array().cast("array<string>"),
        lambda above, part: F.when(part == "..", F.slice(above, F.lit(1), F.greatest(F.size(above) - 1, F.lit(0))))
        .when(part == ".", above)
        .otherwise(F.concat(above, F.array(part))),
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(address == "", F.concat(site, path, rest))
        .otherwise(F.concat(site, F.lit("/"), F.array_join(parts, "/"), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) edges from each page's url to the plain address behind it and to those its html declares.

    Declared are all canonical links and redirects of a page; relative targets are resolved against its url.
    """
    declared = [F.coalesce(F.regexp_extract_all("html", F.lit(pattern), 1), F.array().cast("array<string>")) for pattern in (CANONICAL, REDIRECT)]
    found = pages.select("url", F.explode(F.array_distinct(F.concat(F.array("url"), *declared))).alias("target")).where("target is not null")
    absolute = found.select("url", absolute_url(F.col("url"), F.col("target")).alias("target"))
    return absolute.select(F.col("url").alias("source"), plain_address(F.col("target")).alias("target"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every page, one row per input row: page_id, host, path, rule, verdict, aliases_of.

    The longest rule that fits a page decides it.  A page without a rule takes
    over what was decided for its aliases: the pages whose urls are connected
    with its own by ``links`` (source, target) in any direction and number of
    steps.  It is blocked if a rule blocks one of them and none is explicitly
    allowed; otherwise it is allowed.  Null urls and urls without ``://`` have an
    empty host and path, fit no rule, and are allowed.
    """
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    judged = own.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("url").alias("address")
    )
    judged = judged.withColumn("best", longest_rule(F.col("host"), F.col("path"), rules))
    component = connected_components(links.select("source", "target")).withColumnRenamed("node", "address")
    decided = judged.where("best is not null and address is not null").groupBy("address", "best.verdict").agg(F.lit(1).alias("one"))
    named = decided.join(component, "address", "left").select(F.coalesce("component", "address").alias("aliases_of"), "verdict")
    spread = named.groupBy("aliases_of").agg(F.min("verdict").alias("inherited"))  # "allow" comes before "block"
    placed = judged.join(component, "address", "left").withColumn("aliases_of", F.coalesce("component", "address"))
    return placed.join(spread, "aliases_of", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "inherited", F.lit("allow")).alias("verdict"), "aliases_of"
    )


def filter_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every row of ``pages``, with the links that the pages declare."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return filter_urls(pages, page_links(pages))
