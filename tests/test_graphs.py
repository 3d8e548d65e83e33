"""Tests comparing connected components, hierarchies and PageRank with reference solutions."""

import random

import numpy as np
import pytest

from pubweave.operators.components import connected_components
from pubweave.operators.hierarchy import ancestors
from pubweave.operators.pagerank import weighted_pagerank
from pubweave.plans.affiliations.network import collaboration_rank
from pubweave.sql_definitions import build_definition_sql
from tests.brute_force import find_connected_components
from tests.builders import make_df
from tests.comparison import query_tables, collect_sorted_rows


def test_components_of_a_long_chain_and_a_large_star(spark, many_tasks):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7001),
    ]
    degenerate_edges = [(7001, 7000), (8000, 8000), (9000, None), (None, None)]
    components_df = connected_components(
        make_df(spark, edges + degenerate_edges, "a int, b int")
    )
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )
    assert collect_sorted_rows(components_df) == expected


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], "a string, b string")).isEmpty()


def test_ancestors_follow_deep_chains_and_cycles(spark):
    parents = {n: n + 1 for n in range(11)} | {11: 8, 20: None, 21: 21, 22: 99}
    expected = set()
    for start_node in parents:
        node = start_node
        while node in parents and (start_node, node) not in expected:
            expected.add((start_node, node))
            node = parents[node]
    nodes_df = make_df(spark, parents.items(), "id int, parent int")
    assert collect_sorted_rows(ancestors(nodes_df, "id", "parent")) == sorted(expected)


def assert_solves_pagerank(ranks_df, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights += weights.T
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    rows = collect_sorted_rows(ranks_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in rows] == pytest.approx(scores, rel=1e-3)


def test_pagerank_converges_on_slow_mixing_components(spark):
    star = [(0, leaf, 1) for leaf in range(1, 30)]
    path = [(n, n + 1, 1 + 50 * (n % 3 == 0)) for n in range(100, 115)]
    edges = star + path + [(200, 201, 1_000)]
    ranks_df = weighted_pagerank(
        make_df(spark, edges, "a int, b int, w bigint"), hub_partners=20
    )
    assert_solves_pagerank(ranks_df, edges)


def test_collaboration_rank(spark, awkward_dir):
    pairs = query_tables(
        awkward_dir, build_definition_sql("collaboration_pairs")
    ).to_pylist()
    edges = [tuple(pair.values()) for pair in pairs]
    assert_solves_pagerank(collaboration_rank(spark, awkward_dir), edges)


def test_empty_graph_has_no_ranks(spark):
    ranks_df = weighted_pagerank(make_df(spark, [], "a string, b string, w bigint"))
    assert (
        ranks_df.columns == ["node", "partners", "strength", "score"]
        and ranks_df.isEmpty()
    )
