"""Extract host relationships from crawled pages: hyperlinks, parent domains and shared text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.operators.joins import lookup_join
from pubweave.workspace import materialize, replace_scratch_table

_URL = r"://([^/?#]*)([^?#]*)"
_IGNORED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_LINKED_HOST = (
    r"""(?i)<a(?=\s)(?![^<>]*\srel\s*=[^<>=]*\b(?:nofollow|sponsored|ugc)\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# HTML tags that delimit passages.
_BLOCK_TAG = (
    r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|li|nav|p|pre|section"
    r"|td|th|title)\b[^<>]*+>"
)


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` hosts of each page's absolute links.

    Links in comments and scripts, and those marked nofollow, sponsored or ugc, are excluded.
    """
    visible_html = F.regexp_replace("html", _IGNORED_MARKUP, "")
    targets = F.array_distinct(
        F.regexp_extract_all(visible_html, F.lit(_LINKED_HOST), 1)
    )
    links_df = pages_df.select(
        extract_host("url").alias("source"), F.explode(targets).alias("target")
    )
    return links_df.filter("source != ''").withColumn(
        "target", _ascii_lower(F.col("target"))
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def build_parent_domain_links(hosts_df: DataFrame) -> DataFrame:
    """Link each ``host`` to its immediate parent domain, if that is also in ``hosts_df``."""
    parent = F.regexp_extract("host", r"(?s)\.(.*)", 1)
    links_df = hosts_df.select(F.col("host").alias("source"), parent.alias("target"))
    return lookup_join(
        links_df,
        hosts_df.select(F.col("host").alias("target")),
        ["target"],
        "left_semi",
    )


def find_shared_text_clusters(pages_df: DataFrame, min_chars: int = 60) -> DataFrame:
    """Return the ``share`` of each host's text found on exactly the hosts of a cluster (``circle``).

    A passage is the text of a block element, lowercased and stripped of markup and punctuation.
    Passages shorter than ``min_chars`` are ignored as boilerplate. Shares use a host's distinct
    passages, weighted by length: a mirror shares all its text, one copied paragraph very little.
    """

    def normalise_text(block: Column) -> Column:
        return F.trim(
            F.regexp_replace(F.lower(block), r"(?:<[^<>]*+>|[^\p{L}\p{N}])++", " ")
        )

    blocks = F.split(F.regexp_replace("html", _IGNORED_MARKUP, ""), _BLOCK_TAG)
    passages_df = (
        pages_df.select(extract_host("url").alias("host"), "html")
        .filter("host != ''")
        .select("host", F.explode(F.transform(blocks, normalise_text)).alias("text"))
        .select(
            "host", F.xxhash64("text").alias("passage"), F.length("text").alias("chars")
        )
    )
    deduped_df = materialize(
        passages_df.filter(F.col("chars") >= min_chars).distinct(), "passages"
    )
    # XOR the host hashes so passages with the same hosts share a cluster id without listing them.
    cluster_id = F.when(F.count("*") > 1, F.bit_xor(F.xxhash64("host"))).alias("circle")
    shared_df = (
        lookup_join(
            deduped_df,
            deduped_df.groupBy("passage").agg(cluster_id).dropna(),
            ["passage"],
            "inner",
        )
        .groupBy("host", "circle")
        .agg(F.sum("chars").alias("chars"))
    )
    totals_df = deduped_df.groupBy("host").agg(F.sum("chars").alias("total"))
    share = (F.col("chars") / F.col("total")).alias("share")
    clusters_df = lookup_join(shared_df, totals_df, ["host"], "inner").select(
        "host", "circle", share
    )
    return replace_scratch_table(deduped_df, clusters_df, "circles")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
