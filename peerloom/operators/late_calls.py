"""Find calls that must be reprocessed because of a late-arriving call with a lower `seq`.

Calls affect each other only within an *attempt*, a (peer, task) pair. An XP award belongs to
the attempt of the check it references.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from peerloom.functions.columns import union_all
from peerloom.functions.skew import join_spread
from peerloom.operators.calls import CALL_KINDS, IS_REVIEW_START
from peerloom.sources.tables import Tables

# The excluded statuses are final: no earlier call can make such a call valid or its referenced check a stored one.
_CAN_CHANGE = "status NOT IN ('invalid', 'unknown_check')"


def disturbed_attempts(
    tables: Tables,
    new_calls: DataFrame,
    journal: DataFrame,
    kind_filter: Column,
    prior_attempts: DataFrame | None,
) -> DataFrame:
    """Return each `attempt` in which a `journal` call matching `kind_filter` has a higher `seq` than a new call.

    Previously affected attempts (`prior_attempts`) are returned whenever they receive a new call, because
    their check ids no longer increase with `seq`.
    """
    min_seq = new_calls.agg(F.min("seq")).first()[0]
    later_calls = journal.where(kind_filter & (col("seq") > min_seq)).where(_CAN_CHANGE)
    calls = _with_attempt_hash(tables, union_all([new_calls, later_calls])).withColumn(
        "arrived", col("status").isNull()
    )
    needs_replay_sql = """min(IF(arrived, seq, NULL)) < max(IF(arrived, NULL, seq))
                      OR (bool_or(arrived) AND count(seq) < count(*)) AS disturbed"""
    return (
        (calls if prior_attempts is None else union_all([calls, prior_attempts]))
        .groupBy("attempt")
        .agg(expr(needs_replay_sql))
        .where("disturbed")
        .select("attempt")
    )


def calls_to_reopen(
    tables: Tables, journal: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the journal calls to reprocess for `attempts`, dropping their results but keeping ids for reuse.

    `earlier_row` is the id of the row a call inserted, and `earlier_check` is the id of the check it created.
    """
    return (
        join_spread(
            _with_attempt_hash(tables, journal.where(_CAN_CHANGE)),
            attempts,
            ["attempt"],
            "left_semi",
        )
        .selectExpr(
            "*",
            "row_id AS earlier_row",
            f"IF({IS_REVIEW_START}, attached_to, NULL) AS earlier_check",
        )
        .drop("attempt", "status", "attached_to", "row_id")
    )


def get_retracted_ids(reopened_calls: DataFrame) -> dict[str, DataFrame]:
    """Return the ids of rows previously inserted by the reopened calls, keyed by table name."""
    ids_by_table = {
        kind: reopened_calls.where(col("kind") == kind).select("earlier_row")
        for kind in CALL_KINDS
    }
    ids_by_table["checks"] = reopened_calls.select("earlier_check")
    return {table: ids.toDF("id").dropna() for table, ids in ids_by_table.items()}


def _with_attempt_hash(tables: Tables, calls: DataFrame) -> DataFrame:
    """Add `attempt`, a hash of peer and task. A collision only causes both attempts to be reprocessed together."""
    check_attempts = tables.checks.selectExpr(
        "id AS check_id", "xxhash64(peer, task) AS attempt"
    )
    awards = join_spread(calls.where("kind = 'xp'"), check_attempts, ["check_id"])
    return (
        calls.where("kind <> 'xp'")
        .withColumn("attempt", xxhash64("peer", "task"))
        .unionByName(awards)
    )
