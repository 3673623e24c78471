"""Judge URLs by a list of blocked and allowed hosts and path prefixes.

A blocked Bloom filter of the listed canonical prefixes passes possible hits
on to an exact join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.llm.columns import ascii_lower

# Words of 64 bits in the filter: 128 KB, whatever the length of the list.
FILTER_WORDS = 16_384


def url_host(url: Column) -> Column:
    """Host of a URL, lower-cased; empty for NULL or text without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty like ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column) -> Column:
    """The one filter word (from 0) in which all bits of ``key`` lie."""
    return F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit word, chosen by a second hash of ``key``."""
    h = F.xxhash64(F.lit(1), key)
    at = [F.shiftright(h, 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), i) for i in at]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2]).bitwiseOR(one[3])


def bloom_words(keys: DataFrame) -> DataFrame:
    """One row with the filter of column ``key``: an array of its words."""
    filled = keys.groupBy(_word(F.col("key")).alias("word")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    words = keys.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"))
    pairs = words.join(filled, "word", "left").agg(
        F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all")
    )
    return pairs.select(F.transform("all", lambda x: x["bits"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. The
    longest fitting rule (host and path together) wins and gives the verdict;
    its ``rule`` is its host and path written together. URLs that no rule fits
    have a NULL rule and the ``default`` verdict; so have NULL URLs and text
    without a host. Of rules listed twice, the smaller verdict text counts;
    rules with a NULL host, path or verdict are ignored. Other columns pass
    through, save those named like the four new ones, which are replaced.

    Every distinct URL is judged once, so pages that share a URL cost one row.
    A URL's candidates are its host suffixes with path prefixes of the shapes
    (labels, path length) that the list has.
    """
    listed = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(F.concat(ascii_lower(F.col("host")), "path").alias("rule"), "verdict", "host", "path")
        .groupBy("rule")
        .agg(
            F.min("verdict").alias("verdict"),
            F.first(F.size(F.split("host", r"\."))).alias("labels"),
            F.first(F.length("path")).alias("length"),
        )
    )
    shapes = listed.agg(F.collect_set(F.struct("labels", "length"))).scalar()
    words = bloom_words(listed.select(F.col("rule").alias("key"))).scalar()
    urls = pages.select("url").where("url is not null").distinct()
    parts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = parts.withColumn("shapes", shapes).withColumn(
        "candidates",
        F.expr(
            "transform(filter(shapes, s -> s.length <= length(path) and s.labels <= size(split(host, '[.]'))),"
            " s -> concat(substring_index(host, '.', -s.labels), substring(path, 1, s.length)))"
        ),
    )
    possible = fitting.withColumn("words", words).select(
        "url",
        F.explode(
            F.filter("candidates", lambda k: F.get("words", _word(k)).bitwiseAND(_bits(k)) == _bits(k))
        ).alias("rule"),
    )
    best = (
        possible.join(listed.select("rule", "verdict"), "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    new = ("host", "path", "rule", "verdict")
    return pages.drop(*new).join(best, "url", "left").select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in new],
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
