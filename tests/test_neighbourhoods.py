"""Check that community detection avoids rescanning edges and is independent of how they are partitioned."""

import itertools

from peerloom.functions.blocks import rows_per_block
from peerloom.functions.scratch import materialize
from peerloom.models import communities
from peerloom.models.neighbourhoods import neighbourhoods
from tests.support import normalize_rows, count_reads, collect_rows


def test_edges_are_not_rescanned_on_each_iteration(spark, monkeypatch):
    clique_edges = [
        (a, b, 1.2 if a ^ b == 1 else 1.0)
        for a, b in itertools.combinations(range(40), 2)
        if a // 8 == b // 8
    ]
    read_counts = count_reads(monkeypatch, communities)
    edges_df = spark.createDataFrame(
        clique_edges, "source long, target long, weight double"
    )
    labels = dict(
        collect_rows(communities.find_communities(materialize(edges_df), merge=False))
    )
    assert all(
        (labels[a] == labels[b]) == (a // 8 == b // 8)
        for a in range(40)
        for b in range(40)
    )
    assert max(read_counts.values()) <= 2


def test_blockwise_scores_match_brute_force_with_oversized_hub(crowded_spark):
    num_nodes = rows_per_block(crowded_spark) + 20
    weights = {node: {node: float(node % 2)} for node in range(num_nodes)}
    for a, b in itertools.combinations(range(num_nodes), 2):
        if a == 0 or a // 5 == b // 5:
            weights[a][b] = weights[b][a] = 1.0 + a * b % 3
    labels = [node // 2 for node in weights]
    strengths = [sum(neighbours.values()) for neighbours in weights.values()]
    total_strength = sum(strengths)

    def compute_expected_row(node: int) -> tuple:
        def compute_modularity_gain(label: int) -> float:
            members = [
                member
                for member in weights
                if labels[member] == label and member != node
            ]
            weight_to_community = sum(
                weights[node].get(member, 0) for member in members
            )
            return (
                weight_to_community
                - strengths[node]
                * sum(strengths[member] for member in members)
                / total_strength
            )

        best_label = max(
            {labels[neighbour] for neighbour in weights[node]},
            key=lambda label: (
                compute_modularity_gain(label),
                label == labels[node],
                label,
            ),
        )
        return (
            node,
            labels[node],
            best_label,
            compute_modularity_gain(labels[node])
            + weights[node][node]
            - strengths[node] ** 2 / total_strength,
        )

    edges = [
        (node, *edge)
        for node, neighbours in weights.items()
        for edge in neighbours.items()
    ]
    nodes = [
        (node, str(node), len(weights[node]), strengths[node], labels[node])
        for node in weights
    ]
    edges = crowded_spark.createDataFrame(
        edges, "node int, neighbour int, weight double"
    )
    nodes = crowded_spark.createDataFrame(
        nodes, "node int, name string, degree int, strength double, label int"
    )
    with neighbourhoods(materialize(edges), materialize(nodes), total_strength) as (
        members_df,
        score_nodes,
    ):
        assert normalize_rows(
            score_nodes(members_df).select("node", "label", "wish", "fit")
        ) == normalize_rows(map(compute_expected_row, weights))
