"""Allow or block pages using a site's explicit URL rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.functions.text import any_of
from pubweave.llm.host_graph import (
    extract_host_links,
    extract_host,
    build_parent_domain_links,
    extract_path,
    find_shared_text_clusters,
)
from pubweave.llm.link_trust import PropagationSettings, score_hosts
from pubweave.operators.joins import lookup_join
from pubweave.operators.records import union_by_name
from pubweave.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlPolicy:
    """A site's URL rules and trust propagation seeds.

    ``rules`` maps a domain and path prefix, such as ``example.org/docs/``, to ``allow`` or
    ``block``. Hosts in ``trusted_domains`` seed trust. Hosts with one of the ``blocked_words`` as
    a dot- or hyphen-delimited token seed distrust.
    """

    rules: Mapping[str, str]
    trusted_domains: tuple[str, ...]
    blocked_words: tuple[str, ...]
    propagation: PropagationSettings = PropagationSettings()

    def __post_init__(self) -> None:
        for rule, verdict in self.rules.items():
            if "/" not in rule or verdict not in (ALLOW, BLOCK):
                raise ValueError(
                    f"Not a rule like 'example.org/': 'allow': {rule!r}: {verdict!r}"
                )


def classify_pages(
    pages_df: DataFrame, policy: UrlPolicy, links_df: DataFrame | None = None
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``page_id``, ``url`` and ``html``.

    Hosts are scored on the pages' links (or ``links_df`` from a wider crawl), parent domains and
    shared text. Page ids do not affect the scores.

    Also returns the URL's ``host`` and ``path``, the deciding ``rule`` if any, the ``basis`` of
    the verdict (``rule``, ``seed``, ``propagation`` or ``no host``), and the host's ``trust`` and
    ``distrust``. A rule matches its domain and all subdomains. The longest match takes precedence,
    with ties resolved in favour of blocking. A URL that is null or lacks ``://`` has an empty host
    and path, and a page without a host is blocked. Pages are never truncated, and null ``html``
    contributes no links or text. Rows with null or duplicate ids each get a result, and other
    columns are ignored.
    """
    urls_df = pages_df.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    host = F.col("host")
    hosts_df = (
        materialize(urls_df.select("host").filter(host != "").distinct(), "page-hosts")
        .withColumn(
            "trusted",
            any_of(_is_in_domain(host, domain) for domain in policy.trusted_domains),
        )
        .withColumn("blocked", is_blocked_seed(host, policy))
    )
    links_df = union_by_name(
        extract_host_links(pages_df) if links_df is None else links_df,
        build_parent_domain_links(hosts_df),
    )
    host_scores_df = score_hosts(
        hosts_df, links_df, policy.propagation, find_shared_text_clusters(pages_df)
    )

    matched_rule = _longest_matching_rule(policy.rules)
    host_verdict = F.when(~F.col("blocked"), ALLOW).otherwise(BLOCK)
    basis = (
        F.when(matched_rule.isNotNull(), "rule")
        .when(F.col("is_seed"), "seed")
        .when(host != "", "propagation")
        .otherwise("no host")
    )
    return lookup_join(urls_df, host_scores_df, ["host"]).select(
        *urls_df.columns,
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], host_verdict).alias("verdict"),
        basis.alias("basis"),
        *(
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )


def is_blocked_seed(host: Column, policy: UrlPolicy) -> Column:
    """Check whether any token of the hostname is one of the policy's blocked words."""
    return any_of(
        F.array_contains(F.split(host, "[.:-]"), word) for word in policy.blocked_words
    )


def _is_in_domain(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith(f".{domain}")


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    candidates = []
    for rule in sorted(
        rules, key=lambda pattern: (-len(pattern), rules[pattern] != BLOCK, pattern)
    ):
        domain, _, prefix = rule.partition("/")
        is_match = _is_in_domain(F.col("host"), domain) & F.col("path").startswith(
            f"/{prefix}"
        )
        decision = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        candidates.append(F.when(is_match, decision))
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
