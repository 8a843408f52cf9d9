"""The curriculum: blocks of tasks, and the forest formed by their prerequisites.

Chains are traversed by pointer jumping. The jump size grows 16x per iteration, so a depth of 250
takes two iterations. There is no depth limit, and cycles and missing parents end a traversal
without raising an error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from peerloom.functions.columns import extract_block
from peerloom.functions.scratch import materialize
from peerloom.sources.tables import Tables

# All jumps in an iteration join the same table, which Spark broadcasts once if it is small enough.
_JUMP_NUMBERS = range(1, 16)


def task_blocks(tables: Tables) -> DataFrame:
    """Return each task's block and attempt count."""
    attempt_counts = tables.checks.groupBy(expr("task AS title")).count()
    return tables.tasks.join(attempt_counts, "title", "left").select(
        "title",
        extract_block("title").alias("block"),
        expr("coalesce(count, 0) AS attempts"),
    )


def block_titles(tables: Tables, block: str) -> DataFrame:
    """Return the task titles in a block, in a column named `task`."""
    return tables.tasks.where(extract_block("title") == block).selectExpr(
        "title AS task"
    )


def _expand_until_converged(
    state: DataFrame, expand: Callable[[DataFrame, int], DataFrame], predicate: Column
) -> DataFrame:
    """Apply `expand` until no row matching `predicate` is at the maximum distance, then return the matching rows."""
    max_distance = 1
    while True:
        state = materialize(expand(state, max_distance), replacing=state)
        max_distance *= len(_JUMP_NUMBERS) + 1
        if state.where(predicate & (col("distance") == max_distance)).isEmpty():
            return state.where(predicate)


def _with_ancestor_jumps(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Add `ancestorN` and `distanceN`, the destination and length of the Nth additional jump."""
    ancestor_col = "ancestor"
    for n in _JUMP_NUMBERS:
        next_jumps = jumps.toDF(f"task{n}", f"ancestor{n}", f"distance{n}")
        paths = paths.join(next_jumps, expr(f"{ancestor_col} = task{n}"), "left")
        ancestor_col = f"ancestor{n}"
    return paths


def _links(tables: Tables) -> DataFrame:
    return tables.tasks.selectExpr(
        "title AS task", "parent_task AS ancestor", "1L AS distance"
    )


def prerequisite_depth(tables: Tables) -> DataFrame:
    """Count each task's direct and indirect prerequisites. Tasks with no path to a root are excluded."""

    def expand_paths(paths: DataFrame, _max_distance: int) -> DataFrame:
        farthest_ancestor_cases = " ".join(
            f"WHEN distance{n} IS NOT NULL THEN ancestor{n}"
            for n in reversed(_JUMP_NUMBERS)
        )
        return _with_ancestor_jumps(paths, paths).selectExpr(
            "task",
            f"CASE {farthest_ancestor_cases} ELSE ancestor END AS ancestor",
            f"distance + {' + '.join(f'coalesce(distance{n}, 0)' for n in _JUMP_NUMBERS)} AS distance",
        )

    rooted_paths = _expand_until_converged(
        _links(tables), expand_paths, col("ancestor").isNull()
    )
    return rooted_paths.selectExpr("task", "int(distance - 1) AS prev_count")


def prerequisite_closure(tables: Tables, only_task: str | None = None) -> DataFrame:
    """Return all direct and indirect prerequisites of every task, or of `only_task`, with the distance in edges.

    A task on a cycle is its own ancestor.
    """
    is_requested = lit(True) if only_task is None else col("task") == only_task

    def expand_paths(paths: DataFrame, max_distance: int) -> DataFrame:
        ancestor_cols_sql = ", ".join(
            ["ancestor", *(f"ancestor{n}" for n in _JUMP_NUMBERS)]
        )
        # For tasks that were not requested, keep only the jump that the next iteration needs.
        is_needed = is_requested | (
            col("distance") == (len(_JUMP_NUMBERS) + 1) * max_distance
        )
        return (
            _with_ancestor_jumps(paths, paths.where(f"distance = {max_distance}"))
            .selectExpr(
                "task",
                "distance",
                f"posexplode(array({ancestor_cols_sql})) AS (leaps, ancestor)",
            )
            .selectExpr(
                "task", "ancestor", f"distance + leaps * {max_distance}L AS distance"
            )
            .where(is_needed & col("ancestor").isNotNull())
            .groupBy("task", "ancestor")
            .agg(expr("min(distance) AS distance"))
        )

    return _expand_until_converged(
        _links(tables), expand_paths, is_requested
    ).withColumn("distance", expr("int(distance)"))


def get_prerequisite_path(tables: Tables, goal: str) -> DataFrame:
    """Return the goal task and its stored prerequisites: `task`, `max_xp` and `distance` from the goal."""
    tasks = tables.tasks.selectExpr("title AS task", "max_xp")
    goal_task = tasks.where(col("task") == goal).selectExpr("task", "0 AS distance")
    prerequisites = (
        prerequisite_closure(tables, goal)
        .where("ancestor <> task")
        .selectExpr("ancestor AS task", "distance")
    )
    return tasks.join(goal_task.union(prerequisites), "task")
