"""Find the best community for each node of a graph on every local-moving iteration.

Edges are partitioned by node into cached blocks. On each iteration, a node sends its current label only to its
`readers`, the blocks containing its neighbours. Hubs with too many edges for one block use salted joins instead.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, expr

from peerloom.functions.blocks import (
    MESSAGE_SCHEMA,
    BlockPartitioner,
    TablesByTopic,
    to_numpy_arrays,
    route_rows,
    rows_per_block,
)
from peerloom.functions.columns import exprs
from peerloom.functions.scratch import drop_table, materialize
from peerloom.functions.skew import join_spread

PartitionEvaluator = Callable[[DataFrame], DataFrame]


@contextmanager
def neighbourhoods(
    ties: DataFrame, nodes: DataFrame, total: float
) -> Iterator[tuple[DataFrame, PartitionEvaluator]]:
    """Yield the initial community assignment and a function that evaluates any assignment.

    `ties` is a materialized edge list of `node`, `neighbour` and `weight`, with edges in both directions and a
    self-loop at every node. `nodes` is materialized and has `node`, `name`, `degree`, `strength` and `label`.
    Evaluation adds `wish`, each member's best label, and `fit`, which sums to the modularity times `total`.
    """
    spark = ties.sparkSession
    is_hub = col("degree") > rows_per_block(spark)
    num_edges, has_hubs = nodes.agg(F.sum("degree"), bool_or(is_hub)).first()
    hubs, non_hubs = (
        nodes.where(condition).select("node", "name", "strength", "label")
        for condition in (is_hub, ~is_hub)
    )
    ties, hub_ties = ties.select("node", "neighbour", "weight"), None
    if has_hubs:
        # Safe to broadcast: there are fewer hubs than blocks.
        hub_ties = materialize(ties.join(broadcast(hubs), "node", "left_semi"))
        ties = ties.join(broadcast(hubs), "node", "left_anti")

    with BlockPartitioner(spark, num_edges) as partitioner:
        num_blocks = partitioner.count
        hubs = hubs.withColumn(
            "readers", expr(f"CAST(sequence(0, {num_blocks - 1}) AS array<short>)")
        )
        graph = partitioner.prepare(
            lambda block_ties, block_nodes: _partition_graph(
                block_ties, block_nodes, num_blocks
            ),
            *(
                df.withColumn("block", expr(f"int(node % {num_blocks})"))
                for df in (ties, non_hubs)
            ),
        )
        initial_members = partitioner.visit(
            lambda _, tables: tables["members"], graph, schema=hubs.schema.toNullable()
        )
        initial_members = materialize(initial_members.unionByName(hubs))
        schema = initial_members.selectExpr(
            "*", "label AS wish", "strength AS fit"
        ).schema

        def evaluate(members: DataFrame) -> DataFrame:
            volumes = members.groupBy("label").agg(expr("sum(strength) AS volume"))
            assignments = join_spread(
                members, volumes, ["label"], shuffled=True
            ).withColumnRenamed("node", "neighbour")
            messages = assignments.select(
                "neighbour", "label", "volume", "readers"
            ).mapInArrow(_route_to_reader_blocks, MESSAGE_SCHEMA)
            evaluated = partitioner.visit(
                lambda _, tables: _evaluate_block(tables, total),
                graph,
                messages,
                schema=schema,
            )
            return (
                evaluated.unionByName(
                    _evaluate_hubs(hub_ties, hubs, assignments, total)
                )
                if has_hubs
                else evaluated
            )

        yield initial_members, evaluate
    drop_table(initial_members)
    drop_table(hub_ties)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _partition_graph(ties: pa.Table, nodes: pa.Table, num_blocks: int) -> TablesByTopic:
    """Build a block's `members` table with reader blocks, and its `ties` edge list keyed by member index."""
    ties = ties.sort_by([("node", "ascending"), ("neighbour", "ascending")])
    members = nodes.sort_by("node")
    node, neighbour = to_numpy_arrays(ties, "node", "neighbour")
    member_idx = np.searchsorted(members["node"].to_numpy(), node)
    pairs = np.sort(member_idx * num_blocks + neighbour % num_blocks)
    sender, reader = np.divmod(pairs[_run_starts(pairs)], num_blocks)
    readers = pa.ListArray.from_arrays(
        np.r_[_run_starts(sender), len(sender)], reader.astype(np.int16)
    )
    weight = pc.fill_null(ties["weight"], 0.0)
    return {
        "members": members.drop_columns("block").append_column("readers", readers),
        "ties": pa.table(
            {
                "member": member_idx.astype(np.int32),
                "neighbour": neighbour,
                "weight": weight,
            }
        ),
    }


def _route_to_reader_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        readers = batch["readers"]
        exploded = pa.table(batch.drop_columns("readers")).take(
            pc.list_parent_indices(readers)
        )
        yield from route_rows(
            0, "placed", exploded, readers.flatten().to_numpy()
        ).to_batches()


def _candidate_communities(
    members: pa.Table, ties: pa.Table, assignments: pa.Table
) -> tuple[np.ndarray, ...]:
    """Aggregate edges by member and adjacent community.

    Returns arrays of member index, community label, community volume, edge weight, edge weight excluding
    self-loops, and whether the community is the member's current one.
    """
    member_idx, neighbour, weight = to_numpy_arrays(
        ties, "member", "neighbour", "weight"
    )
    label, volume = to_numpy_arrays(assignments, "label", "volume")
    neighbour_idx = pc.index_in(
        ties["neighbour"], assignments["neighbour"].combine_chunks()
    ).to_numpy()
    group_key = member_idx * (np.int64(label.max()) + 1) + label[neighbour_idx]
    order = np.argsort(group_key, kind="stable")
    starts = _run_starts(group_key[order])
    weight = weight[order]
    is_loop = members["node"].to_numpy()[member_idx] == neighbour[order]
    neighbour_idx = neighbour_idx[order[starts]]
    sums = np.add.reduceat(weight, starts), np.add.reduceat(
        np.where(is_loop, 0, weight), starts
    )
    return (
        member_idx[starts],
        label[neighbour_idx],
        volume[neighbour_idx],
        *sums,
        np.logical_or.reduceat(is_loop, starts),
    )


def _evaluate_block(tables: TablesByTopic, total: float) -> pa.Table:
    """Compute the best label and modularity contribution of each member of a block.

    When gains are equal, prefer the member's current community, then the highest label.
    """
    if "members" not in tables:
        return pa.table({})
    members = tables["members"]
    member_idx, label, volume, weight, non_loop_weight, is_current = (
        _candidate_communities(members, tables["ties"], tables["placed"])
    )
    strength = members["strength"].to_numpy()[member_idx]
    starts = _run_starts(member_idx)
    gain = (
        non_loop_weight - strength * (volume - is_current * strength) / total
    ).astype(np.float32)
    is_best = gain == np.maximum.reduceat(gain, starts)[member_idx]
    best_label = np.where(
        is_best[is_current],
        label[is_current],
        np.maximum.reduceat(np.where(is_best, label, -1), starts),
    )
    modularity_term = (
        weight[is_current] - strength[is_current] * volume[is_current] / total
    )
    return pa.table(
        dict(zip(members.column_names, members.columns))
        | {"label": label[is_current], "wish": best_label, "fit": modularity_term}
    )


def _evaluate_hubs(
    ties: DataFrame, hubs: DataFrame, assignments: DataFrame, total: float
) -> DataFrame:
    """Evaluate hubs like `_evaluate_block`, without collecting all of a node's edges in one partition."""
    hubs = broadcast(hubs.drop("label"))
    candidates = (
        join_spread(
            ties,
            assignments.select("neighbour", "label", "volume"),
            ["neighbour"],
            shuffled=True,
        )
        .groupBy("node", "label")
        .agg(
            *exprs(
                "sum(weight) AS weight",
                "sum(IF(node = neighbour, 0, weight)) AS pull",
                "max(volume) AS volume",
                "bool_or(node = neighbour) AS own",
            )
        )
    )
    gain_sql = f"pull - strength * (volume - IF(own, strength, 0)) / {total}D"
    return (
        candidates.join(hubs, "node")
        .groupBy("node")
        .agg(
            *exprs(
                "max(IF(own, label, NULL)) AS label",
                f"max_by(label, struct(float({gain_sql}), own, label)) AS wish",
                f"sum(IF(own, weight - strength * volume / {total}D, 0)) AS fit",
            )
        )
        .join(hubs, "node")
    )
