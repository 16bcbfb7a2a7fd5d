"""Allowing and blocking pages by URL: a few written rules, then a long list.

The list is matched in two steps.  A Bloom filter of its canonical URLs, held
in blocks of four 64-bit words, lets most unlisted pages pass without a join;
its size is fixed, so it can always be broadcast.  The possible hits then meet
the list itself in a hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 65,536 blocks of 256 bits: 2 MB, ten bits a URL up to 1.6 million URLs.  More URLs only mean more hits to join.
BLOCKS = 1 << 16
_WORDS = 4

#: (verdict, host, path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host and path without a leading ``www.`` and trailing slashes; scheme, query and fragment don't count."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def _bits(url: Column) -> tuple[Column, list[Column]]:
    """The block of a URL and its one bit in each word of that block."""
    place = F.xxhash64(url, F.lit("bit"))
    words = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(place, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(_WORDS)
    ]
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int"), words


def bloom_filter(urls: DataFrame) -> DataFrame:
    """Blocks of the filter for the column ``url``; at most ``BLOCKS`` rows."""
    block, words = _bits(F.col("url"))
    rows = urls.select(block.alias("_block"), *[w.alias(f"_w{i}") for i, w in enumerate(words)])
    return rows.groupBy("_block").agg(*[F.bit_or(f"_w{i}").alias(f"_w{i}") for i in range(_WORDS)])


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, listed.

    ``rules`` is a short list written by people; a rule fits its host and all
    subdomains if the path starts with the rule's, and the longest wins.  Other
    pages are blocked if ``listed`` has their canonical URL in its column
    ``url``.  A null URL or one without ``://`` has an empty host and path and
    is allowed.  Repeated pages are judged one by one; an empty list blocks
    nothing; other columns of ``pages`` are not read.
    """
    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    keyed = parts.withColumn("_rule", _rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_url", canonical_url(F.col("host"), F.col("path"))
    )
    known = listed.select(canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("url")).where("url <> ''").distinct()
    block, words = _bits(F.col("_url"))
    probed = keyed.withColumn("_block", block).join(F.broadcast(bloom_filter(known)), "_block", "left")
    hit = F.lit(True)
    for i, word in enumerate(words):
        hit = hit & (F.col(f"_w{i}").bitwiseAND(word) != 0)
    hit = F.coalesce(hit, F.lit(False))
    exact = known.select(F.col("url").alias("_url"), F.lit(True).alias("_listed"))
    possible = probed.where(hit).join(exact, "_url", "left").withColumn("listed", F.coalesce("_listed", F.lit(False)))
    passed = probed.where(~hit).withColumn("listed", F.lit(False))
    columns = ["page_id", "host", "path", "_rule", "listed"]
    return (
        possible.select(columns)
        .unionByName(passed.select(columns))
        .select(
            "page_id",
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
            "listed",
        )
    )
