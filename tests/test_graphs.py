"""Tests for graph algorithms on worst-case topologies: long chains, hubs and cycles."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from peerloom import open_tables
from peerloom.functions import graphs
from peerloom.operators import social
from peerloom.plans import analytics
from tests.support import SQL_STATEMENTS, normalize_rows, collect_rows, query


def make_edges_df(session, edges):
    sources, targets = zip(*edges)
    return session.createDataFrame(pa.table({"source": sources, "target": targets}))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = list(itertools.pairwise(range(300)))
    star = [(1000, 1001 + n) for n in range(50)]
    components = [range(300), range(1000, 1051), (-2, -1), (5000,)]
    nodes_df = spark.createDataFrame(
        pa.table({"node": list(itertools.chain(*components))})
    )
    result = graphs.assign_group_representatives(
        nodes_df,
        graphs.connected_components(make_edges_df(spark, [*chain, *star, (-1, -2)])),
    )
    assert normalize_rows(result) == normalize_rows(
        (node, members[0], len(members)) for members in components for node in members
    )


def test_finds_nearest_origin_in_long_ladder_graph(spark):
    rails = [(node, node + 2) for node in range(400)]
    rungs = [(node, node + 1) for node in range(0, 400, 30)]
    edges = [*rails, *rungs, (-1, -2)]
    origins = [0, 1, 400]

    expected, frontier = {}, {origin: (origin, 0) for origin in origins}
    while frontier:
        expected |= frontier
        candidates = [
            (target, (frontier[source][0], frontier[source][1] + 1))
            for edge in edges
            for source, target in (edge, edge[::-1])
            if source in frontier and target not in expected
        ]
        frontier = dict(sorted(candidates, reverse=True))

    result = graphs.find_nearest_origin(
        make_edges_df(spark, edges), spark.createDataFrame(pa.table({"node": origins}))
    )
    assert normalize_rows(result) == normalize_rows(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_reachability_through_chains_branches_and_cycles(spark):
    reaching_node_edges = [
        *itertools.pairwise(range(200)),
        (500, 3),
        (500, 700),
        (501, 502),
        (502, 501),
        (502, 500),
    ]
    other_edges = [(600, 601), (601, 600), (602, 602), (603, 700), (199, 604)]
    targets_df = spark.range(199, 200)
    assert normalize_rows(
        graphs.find_nodes_reaching(
            make_edges_df(spark, reaching_node_edges + other_edges), targets_df
        )
    ) == normalize_rows((node,) for node in [*range(200), 500, 501, 502])


@pytest.mark.parametrize(
    ("school", "long_list"), [("odd", 0), ("crowded", 2), ("odd", 5)]
)
def test_recommended_reviewers_match_sql_at_low_hub_thresholds(
    school, long_list, schools
):
    session, folder = schools[school]
    result = social.recommended_reviewers(open_tables(session, folder), long_list)
    assert normalize_rows(result) == normalize_rows(
        query(folder, SQL_STATEMENTS["recommended_reviewers"])
    )


@pytest.mark.parametrize("school", ["small", "odd", "crowded", "empty"])
def test_reputation_matches_exact_pagerank_within_tolerance(school, schools):
    session, folder = schools[school]
    rows = sorted(collect_rows(analytics.reviewer_reputation(session, folder)))

    names = sorted(
        name for (name,) in collect_rows(query(folder, "SELECT nickname FROM peers"))
    )
    adjacency = np.zeros((len(names), len(names)))
    for _, peer, recommended in collect_rows(query(folder, "FROM recommendations")):
        if peer != recommended and peer in names and recommended in names:
            adjacency[names.index(recommended), names.index(peer)] = 1
    out_links = np.where(adjacency.any(axis=0), adjacency, 1)
    coefficients = np.eye(len(names)) - 0.85 * out_links / out_links.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(names), 0.15))

    assert [row[:2] for row in rows] == list(zip(names, adjacency.sum(axis=1)))
    assert [row[2] for row in rows] == pytest.approx(exact.tolist(), rel=0.001)
