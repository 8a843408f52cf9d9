"""Join-based graph algorithms over edge DataFrames with `source` and `target` columns.

High-degree nodes are never processed in a single task: joins salt them, and aggregations combine
their rows map-side before the shuffle.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.linear import weighted_sum_sql, gram_matrix, solve
from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import SaltedJoin, join_spread

_POINTER_JUMPS = 3
_RANK_STEPS_PER_CHECKPOINT = 8
_MAX_NODES = 10**12
_PLAIN_BFS_STEPS = 8
_CHEAP_PATH_JOIN_ROWS = 3_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, deduplicated."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    ).distinct()


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, name: str, shuffled: bool = False
) -> DataFrame:
    """Add `source_{name}` and `target_{name}` columns to edges from a (node, value) DataFrame."""
    joined = edges
    for end in ("source", "target"):
        joined = join_spread(
            joined,
            node_values.toDF(end, f"{end}_{name}"),
            [end],
            gauge=edges,
            shuffled=shuffled,
        )
    return joined


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in `edges` a `label`: a node id that uniquely identifies its connected component.

    The graph is contracted until no edges remain (see Bögeholz, Brand and Todor, 2020). Each iteration
    is expected to shrink it by a constant factor regardless of topology, so even a long chain needs
    only a logarithmic number of iterations.
    """
    edges = materialize(symmetrize_edges(edges))
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(_contract_neighbours(edges, seed=len(label_maps)))
        contracted = with_endpoint_values(
            edges.where("source < target"), label_maps[-1], "label"
        ).selectExpr("source_label AS source", "target_label AS target")
        edges = materialize(
            symmetrize_edges(contracted.where("source <> target")), replacing=edges
        )
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = join_spread(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        ).selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a nearby node as its `label`, so that many nodes share a label.

    Each node points to its first neighbour in a pseudo-random order. Following the pointers quickly
    reaches two nodes that point to each other, and the smaller of the two becomes the label.
    """
    pointers = materialize(
        edges.groupBy("source")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target))"))
        .toDF("node", "label")
    )
    label_join = SaltedJoin(pointers, ["label"])
    walks = pointers
    for _ in range(_POINTER_JUMPS):
        walks = label_join.join(
            walks, pointers.toDF("label", "next"), "left"
        ).selectExpr("node", "label AS previous", "next AS label")
    return materialize(
        walks.selectExpr("node", "least(previous, label) AS label"), replacing=pointers
    )


def assign_group_representatives(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node id and size of its `label` group. Unlabelled nodes are singletons."""
    members = materialize(
        nodes.join(labels, "node", "left").selectExpr(
            "node", "coalesce(label, node) AS label"
        )
    )
    groups = members.groupBy("label").agg(
        *exprs("min(node) AS name", "count(*) AS size")
    )
    return join_spread(members, groups, ["label"]).select("node", "name", "size")


def find_nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each reachable `node`; ties go to the lowest id.

    Runs an undirected multi-source BFS, which can only revisit nodes found in the last two iterations.
    A few iterations cover most of a social graph. The remainder is mostly long chains, so the stride
    is then doubled for as long as the path self-join stays cheap.
    """
    paths = materialize(symmetrize_edges(edges).withColumn("length", lit(1)))
    source_join = SaltedJoin(paths, ["source"])
    levels = [materialize(origins.selectExpr("node", "node AS origin", "0 AS hops"))]
    depth, stride, num_pruned_levels = 0, 1, 0
    while not (frontier := levels[-1].where(f"hops = {depth}")).isEmpty():
        if len(levels) > _PLAIN_BFS_STEPS:
            visited = union_all(levels[num_pruned_levels:]).selectExpr("node AS target")
            paths = materialize(
                join_spread(paths, visited, ["target"], "left_anti"), replacing=paths
            )
            num_pruned_levels = len(levels)
            if _count_joined_paths(paths) <= _CHEAP_PATH_JOIN_ROWS:
                paths = materialize(_with_joined_paths(paths), replacing=paths)
                stride = 2 * stride
        candidates = (
            source_join.join(paths, frontier.withColumnRenamed("node", "source"))
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("min(struct(hops + length AS hops, origin)) AS best"))
            .select("node", "best.origin", "best.hops")
        )
        levels.append(
            materialize(candidates.join(union_all(levels[-2:]), "node", "left_anti"))
        )
        depth += stride
    return union_all(levels)


def _count_joined_paths(paths: DataFrame) -> float:
    """Count the rows that a target-to-source self-join of `paths` would produce, without running the join."""
    return (
        paths.selectExpr(
            "stack(2, target, 1D, 0D, source, 0D, 1D) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(F.expr("sum(arriving) * sum(leaving) AS ways"))
        .selectExpr("coalesce(sum(ways), 0)")
        .first()[0]
    )


def _with_joined_paths(paths: DataFrame) -> DataFrame:
    joined = paths.join(
        paths.select("source", "target", "length").toDF("target", "end", "further"),
        "target",
    )
    return (
        paths.unionByName(
            joined.selectExpr("source", "end AS target", "length + further AS length")
        )
        .groupBy("source", "target")
        .agg(F.expr("min(length) AS length"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank `rank` of each `node`, normalized to a mean of 1, within a relative `tolerance`.

    Dangling nodes distribute their rank uniformly, which only rescales the solution of
    `x = 1 + damping * received(x)`. Let `L` bound the mean length of the walks contributing to any `x`.
    If an iteration changes no `x` by more than `d * (1 + x / L)`, the relative error is at most `2d`,
    or `4d` after rescaling. The convergence criterion therefore guarantees the tolerance.
    """
    max_mean_walk = math.log(_MAX_NODES / (1 - damping) ** 2, 1 / damping) + 2
    transitions = join_spread(
        edges, edges.groupBy("source").count(), ["source"]
    ).select("source", "target", (damping / col("count")).alias("share"))
    # Self-loops with a null `share` carry each node's previous values across iterations.
    transitions = materialize(
        union_all([transitions, nodes.selectExpr("node AS source", "node AS target")])
    )
    source_join = SaltedJoin(transitions, ["source"])
    rank_columns = [f"x{step}" for step in range(_RANK_STEPS_PER_CHECKPOINT + 1)]

    ranks = nodes.selectExpr("node AS source", "1D AS x0")
    history = None
    residual = float("inf")
    while residual > tolerance / (4 + 4 * tolerance):
        for step, (previous, current) in enumerate(pairwise(rank_columns), start=1):
            history_exprs = [
                f"max(IF(share IS NULL, {column}, NULL)) AS {column}"
                for column in rank_columns[:step]
            ]
            # The ranks stay partitioned by the join key, so each iteration needs only one shuffle.
            ranks = (
                source_join.join(transitions, ranks)
                .groupBy(F.expr("target AS source"))
                .agg(
                    *exprs(
                        *history_exprs,
                        f"1 + coalesce(sum(share * {previous}), 0) AS {current}",
                    )
                )
            )
        history = materialize(ranks, replacing=history)
        weights, residual = _extrapolation_weights(
            history, rank_columns, f"1 + abs({rank_columns[-1]}) / {max_mean_walk}D"
        )
        ranks = history.selectExpr(
            "source", f"{weighted_sum_sql(weights, rank_columns[1:])} AS x0"
        )
    return ranks.select("source", col("x0") / ranks.agg(avg("x0")).scalar()).toDF(
        "node", "rank"
    )


def _extrapolation_weights(
    history: DataFrame, rank_columns: list[str], scale: str
) -> tuple[np.ndarray, float]:
    """Return the weights of successive iterates that minimize the residual, and the resulting maximum residual.

    Residuals are relative to each node's `scale`. This is reduced rank extrapolation, which roughly
    halves the number of iterations. To guarantee convergence, it falls back to the last iterate when
    that has a smaller total residual.
    """
    deltas = [f"{current} - {previous}" for previous, current in pairwise(rank_columns)]
    coeffs = solve(
        gram_matrix(history, deltas, f"pow({scale}, -2)"), np.ones(len(deltas))
    )
    candidates = [
        np.eye(len(deltas))[-1],
        *([coeffs / coeffs.sum()] if coeffs.sum() else []),
    ]
    residual_exprs = [
        f"abs({weighted_sum_sql(weights, deltas)})" for weights in candidates
    ]
    norms = history.selectExpr(
        *[f"struct(sum({expr}), max({expr} / ({scale})))" for expr in residual_exprs]
    ).first()
    (_, max_residual), weights = min(
        zip(norms, candidates), key=lambda candidate: candidate[0][0] or 0
    )
    return weights, max_residual or 0.0


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle of three distinct edges as its nodes, starting at the lowest, and its minimum `weight`.

    Each cycle is found only at its lowest-degree node, by joining an incoming and an outgoing edge.
    A hub is therefore never the middle of a path, which avoids enumerating pairs of its neighbours.
    """
    edges = materialize(edges)
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    oriented = shared(
        with_endpoint_values(edges, degrees, "degree").selectExpr(
            "source",
            "target",
            "weight",
            "(source_degree, source) < (target_degree, target) AS rising",
        )
    )
    out_edges = oriented.where("rising").selectExpr(
        "source AS a", "target AS b", "weight AS ab"
    )
    in_edges = oriented.where("NOT rising").selectExpr(
        "source AS c", "target AS a", "weight AS ca"
    )
    paths = shared(out_edges.join(in_edges, "a"))
    closing_edges = edges.selectExpr("source AS b", "target AS c", "weight AS bc")
    return (
        join_spread(paths, closing_edges, ["b", "c"])
        .selectExpr(
            """CASE least(a, b, c) WHEN a THEN array(a, b, c)
                                   WHEN b THEN array(b, c, a)
                                   ELSE array(c, a, b) END AS cycle""",
            "least(ab, bc, ca) AS weight",
        )
        .selectExpr(
            "cycle[0] AS first", "cycle[1] AS second", "cycle[2] AS third", "weight"
        )
    )


def find_nodes_reaching(edges: DataFrame, marked_nodes: DataFrame) -> DataFrame:
    """Return each `node` that is in `marked_nodes` or has a path of any length to one of them.

    An edge to a marked node is kept with a null target. An edge to a node with a single successor is
    redirected to that successor, which halves every chain on each iteration without adding edges. An
    edge to an unmarked node with no successors is dropped.
    """
    edges = materialize(union_all([edges, marked_nodes.toDF("source")]).distinct())
    while True:
        successors = edges.groupBy("source").agg(
            *exprs(
                "count(target) < count(*) AS is_marked",
                "IF(min(target) = max(target), min(target), NULL) AS only_way",
            )
        )
        next_edges = (
            join_spread(
                edges.drop("is_marked"),
                successors.withColumnRenamed("source", "target"),
                ["target"],
                "left",
            )
            .where("target IS NULL OR is_marked IS NOT NULL")
            .selectExpr(
                "source",
                "IF(is_marked, NULL, coalesce(only_way, target)) AS target",
                "is_marked",
            )
        )
        edges = materialize(next_edges, replacing=edges)
        if edges.where("is_marked").isEmpty():
            return edges.where("target IS NULL").selectExpr("source AS node").distinct()
