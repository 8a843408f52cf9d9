"""Community detection in a weighted graph by modularity optimization."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from peerloom.functions.columns import exprs
from peerloom.functions.graphs import assign_group_representatives, with_endpoint_values
from peerloom.functions.ordered import number_rows
from peerloom.functions.scratch import drop_table, materialize
from peerloom.functions.skew import join_spread
from peerloom.models.neighbourhoods import PartitionEvaluator, neighbourhoods
from peerloom.operators.social import edges_between_known_peers
from peerloom.sources.tables import Tables

# Fractions of nodes, in 256ths, that may move per iteration. Each is used until modularity stops improving.
# If all nodes moved at once, neighbours would swap labels indefinitely.
_MOVERS = (192, 64)
_FRIENDSHIP_WEIGHT = 2.0
# Gains below this tolerance are treated as floating-point error.
_ROUNDING = 1e-9


def find_communities(
    edges: DataFrame, min_gain: float = 0.0, merge: bool = True
) -> DataFrame:
    """Assign a community `label` to each `node`, given edges with `source`, `target` and `weight`.

    Uses the Louvain method (Blondel et al., 2008). Each node joins the neighbouring community where
    its edge weight most exceeds the weight expected for that community's size, which prevents a hub
    from absorbing every node. With `merge`, communities are then collapsed into nodes and the process
    repeats, level by level. Each search stops when no iteration improves modularity by more than `min_gain`.

    `edges` is read several times, so it should be materialized.
    """
    # Node IDs follow name order and pseudo-random choices hash the name, so the IDs do not affect the result.
    node_ids = number_rows(
        edges.selectExpr("explode(array(source, target)) AS name").distinct(),
        ["name"],
        "node",
    )
    node_ids = node_ids.withColumn(
        "node", col("node").cast("int" if node_ids.count() < 2**31 else "long")
    )
    # A zero-weight self-loop makes a node's current community one of its candidates.
    ties = _sum_edge_weights(
        with_endpoint_values(edges, node_ids, "node", shuffled=True).selectExpr(
            """stack(4, source_node, target_node, xxhash64(target), weight,
                        target_node, source_node, xxhash64(source), weight,
                        source_node, source_node, xxhash64(source), 0D,
                        target_node, target_node, xxhash64(target), 0D) AS (node, neighbour, lot, weight)"""
        )
    )
    total = ties.agg(F.sum("weight")).first()[0]
    if not total:
        return node_ids.selectExpr("name AS node", "name AS label")

    # Initialize from each node's heaviest edge. Taking the lower ID gives mutual best neighbours the same label.
    initial_label_sql = "least(node, max_by(neighbour, struct(weight, lot)))"
    labels = level_labels = _run_local_moving(
        ties, node_ids, initial_label_sql, total, min_gain
    )[0]
    while merge:
        labelled_edges = with_endpoint_values(
            ties.selectExpr("node AS source", "neighbour AS target", "weight"),
            level_labels,
            "label",
            shuffled=True,
        )
        ties = _sum_edge_weights(
            labelled_edges.selectExpr(
                "source_label AS node", "target_label AS neighbour", "weight"
            ),
            ties,
        )
        level_labels, merge = _run_local_moving(
            ties, node_ids, "any_value(node)", total, min_gain
        )
        if merge:
            merged = join_spread(
                labels, level_labels.toDF("label", "merged"), ["label"]
            )
            labels = materialize(
                merged.selectExpr("node", "merged AS label"), replacing=labels
            )
    drop_table(ties)
    named = with_endpoint_values(
        labels.toDF("source", "target"),
        node_ids.select("node", "name"),
        "name",
        shuffled=True,
    )
    return named.selectExpr("source_name AS node", "target_name AS label")


def _sum_edge_weights(ties: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    return materialize(
        ties.groupBy(*ties.drop("weight").columns).agg(expr("sum(weight) AS weight")),
        replacing,
    )


def _run_local_moving(
    ties: DataFrame,
    node_ids: DataFrame,
    initial_label_sql: str,
    total: float,
    min_gain: float,
) -> tuple[DataFrame, bool]:
    """Return each `node` with its `label` at convergence, and whether any move improved modularity."""
    nodes = materialize(
        ties.groupBy("node")
        .agg(
            *exprs(
                f"{initial_label_sql} AS label",
                "sum(weight) AS strength",
                "count(*) AS degree",
            )
        )
        .join(node_ids.hint("merge"), "node")
    )
    with neighbourhoods(ties, nodes, total) as (members, evaluate):
        result = _maximize_modularity(members, evaluate, total, min_gain)
    drop_table(nodes)
    return result


def _maximize_modularity(
    candidate: DataFrame, evaluate: PartitionEvaluator, total: float, min_gain: float
) -> tuple[DataFrame, bool]:
    best = None
    best_modularity = -1.0
    num_improvements = 0
    move_thresholds = list(_MOVERS)
    for iteration in count():
        evaluated = materialize(evaluate(candidate))
        modularity, pending_moves = evaluated.selectExpr(
            f"sum(fit) / {total}D", "count_if(wish <> label)"
        ).first()
        if modularity > best_modularity + min_gain + _ROUNDING:
            drop_table(best)
            best = evaluated
            best_modularity = modularity
            num_improvements = num_improvements + 1
            move_thresholds = move_thresholds if pending_moves else []
        else:
            drop_table(evaluated)
            del move_thresholds[0]
        if not move_thresholds:
            return best.select("node", "label"), num_improvements > 1
        should_move = f"xxhash64(name, {iteration}) & 255 < {move_thresholds[0]}"
        candidate = best.withColumn(
            "label", expr(f"IF({should_move}, wish, label)")
        ).drop("wish", "fit")


def study_communities(tables: Tables, min_gain: float = 0.0) -> DataFrame:
    """Return each peer's study community, identified by its lowest nickname, and the community's size.

    Edges come from friendships and reviews, with review weights scaled logarithmically.
    An isolated peer forms a singleton community.
    """
    friend_edges = (
        edges_between_known_peers(tables, tables.friends, "peer_1", "peer_2")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
        .withColumn("weight", lit(_FRIENDSHIP_WEIGHT))
    )
    transfers = tables.transferred_points
    review_edges = (
        edges_between_known_peers(
            tables, transfers, "checking_peer", "checked_peer", "points_amount"
        )
        .groupBy("source", "target")
        .agg(expr("log1p(greatest(sum(points_amount), 0)) AS weight"))
        .where("weight > 0")
    )
    labels = find_communities(materialize(friend_edges.union(review_edges)), min_gain)
    communities = assign_group_representatives(
        tables.peers.selectExpr("nickname AS node"), labels
    )
    return communities.toDF("peer", "community", "community_size")
