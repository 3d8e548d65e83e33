"""Test URL rules, link extraction, and propagation against the exact solution. All hosts are fictional."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pubweave.llm.host_graph import (
    extract_host_links,
    build_parent_domain_links,
    find_shared_text_clusters,
)
from pubweave.llm.jobs import EXAMPLE_URL_POLICY, url_verdicts
from pubweave.llm.link_trust import BucketedEdges, PropagationSettings, score_hosts
from pubweave.llm.url_filter import UrlPolicy, classify_pages
from pubweave.sql_definitions import build_definition_sql
from pubweave.workspace import materialize
from tests.builders import make_df
from tests.comparison import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    LONG_TEXT,
    generate_random_words,
    write_input_table,
    read_table_rows,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
POLICY = EXAMPLE_URL_POLICY


def pages(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://A.Example.ORG/en/2?x#y", "a.example.org", "/en/2", "org/", "allow"),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://casino.com/fr/a://b", "casino.com", "/fr/a://b", "com/fr/", "allow"),
        ("http://casino.com/FR/", "casino.com", "/FR/", None, "block"),
        ("http://roads.com/de", "roads.com", "/de", None, "allow"),
        ("http://É.org?to=/es/", "É.org", "", None, "allow"),
        ("example.org/es/", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_pages(
        pages(spark, [(n, case[0], None) for n, case in indexed_cases]), POLICY
    )
    assert "Python" not in get_physical_plan(classified_df)
    expected = sort_rows((n, *case[1:]) for n, case in indexed_cases)
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    with pytest.raises(ValueError, match="Not a rule"):
        UrlPolicy({"org": "allow"}, (), ())


def test_extracts_only_followable_external_links(spark):
    html = f"""<a href="/own">x</a><A class=b HREF = 'HTTPS://One.net/a'>x</A><a href=//two.net>
    <a rel="external nofollow" href="http://no.net"><a href="http://no.net" rel=ugc>
    <!-- <a href="http://no.net"> --><script>"<a href='http://no.net'>"</script>
    <abbr href="http://no.net"><a data-href="http://no.net">{LONG_TEXT}<a href="http://3.net?q">"""
    links_df = extract_host_links(
        pages(spark, [(1, "http://own.net/", html), (2, None, html), (3, "x", "")])
    )
    assert collect_sorted_rows(links_df) == [
        ("own.net", host) for host in ("3.net", "one.net", "two.net")
    ]


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_is_higher(spark):
    graph = {
        "library.org": ["news.net"],
        "news.net": ["feeder.net"],
        "feeder.net": ["farm.net"],
        "hidden.net": ["farm.net"],
        "farm.net": ["casino-a.net", "casino-b.net", "victim.net"],
        "casino-a.net": ["victim.net"],
        "casino-b.net": [],
        "victim.net": [],
    }
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in graph[host]),
        )
        for n, host in enumerate(graph)
    ]
    blocked_df = classify_pages(pages(spark, rows), POLICY).filter("verdict = 'block'")
    expected = ["casino-a.net", "casino-b.net", "farm.net", "hidden.net"]
    assert [host for (host,) in collect_sorted_rows(blocked_df, "host")] == expected


@pytest.mark.parametrize("bundle_arcs", [PropagationSettings.bundle_arcs, 8])
def test_ranks_match_exact_solution(spark, configure, bundle_arcs):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, size = random.Random(12), 30
    settings = PropagationSettings(tolerance=1e-6, bundle_arcs=bundle_arcs)
    edges = [
        (rng.choice([0, rng.randrange(size)]), rng.randrange(size)) for _ in range(120)
    ]
    adjacency = np.zeros((size, size))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def compute_exact_ranks(matrix, seeds):
        seed_vector = np.isin(np.arange(size), seeds) / len(seeds)
        transition = (
            settings.damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        return (
            (1 - settings.damping)
            * seed_vector
            @ np.linalg.inv(np.eye(size) - transition)
        )

    seeds = [(n, n < 3, n in (2, 9) or None) for n in range(size)] + [
        (None, True, True)
    ]
    scored_df = score_hosts(
        make_df(spark, seeds, "host int, trusted boolean, blocked boolean"),
        make_df(spark, [*edges, (None, 1)], "source int, target int"),
        settings,
    )
    _, trust, distrust = zip(
        *collect_sorted_rows(scored_df, "host", "trust", "distrust")
    )
    assert trust == pytest.approx(compute_exact_ranks(adjacency, [0, 1]))
    assert distrust == pytest.approx(compute_exact_ranks(adjacency.T, [2, 9]))


def test_propagation_step_shuffles_only_ranks_and_avoids_hub_skew(spark):
    node = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("node")
    constant_cols = F.lit(True).alias("is_trust"), F.lit(0.5).alias("weight")
    edges_df = materialize(
        spark.range(9_000).select(node, F.col("id").alias("onward"), *constant_cols),
        "arcs",
    )
    ranks_df = edges_df.select("is_trust", "node", F.lit(1.0).alias("rank")).distinct()
    contributions_df = BucketedEdges.deal(edges_df, bundle_arcs=50).carry(
        materialize(ranks_df, "ranks")
    )
    assert get_physical_plan(contributions_df).count("Exchange hashpartitioning") == 1
    actual = collect_sorted_rows(
        contributions_df, "node", "rank", F.spark_partition_id()
    )
    assert [row[:2] for row in actual] == [(n, 0.5) for n in range(9_000)]
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values()) < 9_000 / 6
    )


def test_distrust_propagates_to_end_of_long_chain(spark):
    seeds = [(n, False, n == 0) for n in range(100)]
    scored_df = score_hosts(
        make_df(spark, seeds, "host int, trusted boolean, blocked boolean"),
        make_df(spark, [(n + 1, n) for n in range(22)], "source int, target int"),
    )
    expected = [(n, pytest.approx(0.15 * 0.85**n)) for n in range(23)]
    assert (
        collect_sorted_rows(scored_df.filter("blocked"), "host", "distrust") == expected
    )


def make_html_paragraphs(seeds):
    texts = (" ".join(generate_random_words(random.Random(seed), 10)) for seed in seeds)
    return "".join(f"<p>{text}</p>" for text in texts)


def test_links_hosts_by_shared_text_and_parent_domain(spark):
    restyled = (
        make_html_paragraphs([0])
        .upper()
        .replace(" ", ", <b>")
        .replace("<P>", "<li class=x>")
    )
    hidden = f"<script>{make_html_paragraphs([3])}</script><p>Read more</p>"
    rows = [
        (1, "http://a.net/", make_html_paragraphs(range(4)) + "<p>Read more</p>"),
        (1, "http://a.net/again", make_html_paragraphs([0])),
        (2, "http://b.net/", restyled + make_html_paragraphs([1, 2]) + hidden),
        (3, "http://www.a.net/", make_html_paragraphs([2, 9])),
        (4, "http://d.net/", None),
        (5, None, make_html_paragraphs([3])),
    ]
    clusters = {}
    for host, cluster_id, share in collect_sorted_rows(
        find_shared_text_clusters(pages(spark, rows))
    ):
        clusters.setdefault(cluster_id, {})[host] = round(share, 3)
    assert sorted(clusters.values(), key=len) == [
        {"a.net": 0.5, "b.net": 0.667},
        {"a.net": 0.25, "b.net": 0.333, "www.a.net": 0.5},
    ]
    hosts_df = make_df(
        spark, [("a.net",), ("www.a.net",), ("x.b.net",), ("localhost",)], "host string"
    )
    assert collect_sorted_rows(build_parent_domain_links(hosts_df)) == [
        ("www.a.net", "a.net")
    ]


def test_blocks_mirrors_of_blocked_host_but_allows_hosts_that_quote_it(spark):
    sites = {
        "casino.net": range(20),
        "mirror.net": range(20),
        "shop.mirror.net": range(100, 105),
        "critic.net": [0, *range(200, 240)],
        "library.org": range(300, 320),
        "archive.net": range(300, 320),
    }
    rows = [
        (None, f"http://{host}/", make_html_paragraphs(seeds))
        for host, seeds in sites.items()
    ]
    assert collect_sorted_rows(
        classify_pages(pages(spark, rows), POLICY), "host", "verdict", "basis"
    ) == [
        ("archive.net", "allow", "propagation"),
        ("casino.net", "block", "seed"),
        ("critic.net", "allow", "propagation"),
        ("library.org", "allow", "rule"),
        ("mirror.net", "block", "propagation"),
        ("shop.mirror.net", "block", "propagation"),
    ]


def test_ranks_with_shared_text_clusters_match_exact_solution(spark):
    rng = random.Random(2)
    size = 12
    settings = PropagationSettings(damping=0.6, tolerance=1e-7)
    edges = {tuple(rng.sample(range(size), 2)) for _ in range(10)}
    memberships = [
        (n, c, rng.random() / 3) for c in range(3) for n in rng.sample(range(size), 5)
    ]

    def compute_exact_ranks(links, seed):
        transition = np.zeros((size + 3, size + 3))
        transition[
            tuple(
                zip(
                    *links,
                    *((size + cluster_id, n) for n, cluster_id, _ in memberships),
                )
            )
        ] = 1
        transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
        for n, cluster_id, share in memberships:
            transition[n, size + cluster_id] = share
        transition *= settings.damping / np.maximum(
            transition.sum(axis=1, keepdims=True), 1
        )
        return (1 - settings.damping) * np.linalg.inv(np.eye(size + 3) - transition)[
            seed, :size
        ]

    seeds = [(n, n == memberships[0][0], n == memberships[1][0]) for n in range(size)]
    scored_df = score_hosts(
        make_df(spark, seeds, "host int, trusted boolean, blocked boolean"),
        make_df(spark, edges, "source int, target int"),
        settings,
        make_df(spark, memberships, "host int, circle long, share double"),
    )
    _, trust, distrust = zip(
        *collect_sorted_rows(scored_df, "host", "trust", "distrust")
    )
    assert trust == pytest.approx(
        compute_exact_ranks(edges, memberships[0][0]), abs=1e-8
    )
    assert distrust == pytest.approx(
        compute_exact_ranks([edge[::-1] for edge in edges], memberships[1][0]), abs=1e-8
    )


def test_job_matches_sql_rules_and_is_independent_of_page_ids(
    spark, sample_dir, tmp_path
):
    classified_df = url_verdicts(spark, sample_dir)
    rule_matches_df = classified_df.filter("basis = 'rule'").drop(
        "basis", "trust", "distrust"
    )
    assert_matches_sql(
        rule_matches_df, sample_dir, build_definition_sql("rule_verdicts")
    )

    input_pages = read_table_rows(sample_dir, "pages")
    rows = [
        (n % 3 or None, page["url"], page["html"])
        for n, page in enumerate(input_pages[::-1])
    ]
    renumbered_df = url_verdicts(
        spark, write_input_table(tmp_path, "pages", rows, PAGE_SCHEMA)
    )
    expected = [
        pytest.approx(row) for row in collect_sorted_rows(classified_df.drop("page_id"))
    ]
    assert (
        len(expected) == len(input_pages)
        and collect_sorted_rows(renumbered_df.drop("page_id")) == expected
    )


def test_empty_input(spark):
    assert classify_pages(pages(spark, []), POLICY).collect() == []
