"""Erase peers from all tables while preserving referential integrity and other peers' results."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from peerloom.functions.columns import union_all
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.schema import STORED_TABLES, Table
from peerloom.sources.tables import Tables

# Other peers' outcomes and balances depend on these tables, so rows are anonymized instead of deleted.
_ANONYMIZED_TABLES = ("p2p", "transferred_points")


def find_inactive_peers(tables: Tables, cutoff: dt.date) -> DataFrame:
    """Return each known `peer` whose latest check or swipe is before `cutoff`. Peers with neither are excluded."""
    return (
        union_all(
            tables[name].select("peer", "date") for name in ("checks", "time_tracking")
        )
        .groupBy("peer")
        .agg(expr("max(date) AS latest"))
        .where(col("latest") < cutoff)
        .join(tables.peers.selectExpr("nickname AS peer"), "peer", "left_semi")
        .select("peer")
    )


def plan_erasure(
    tables: Tables, peers: DataFrame, placeholder: str
) -> dict[str, DataFrame]:
    """Return every table with placeholders applied and an `action` for each row: 'deleted', 'renamed' or null.

    A row is marked for deletion if it references one of the `peers` or one of their checks. In reviews
    of other peers' checks and in the ledger, the name is replaced with `placeholder` instead.
    """
    peers = materialize(peers.where(col("peer") != placeholder))
    check_ids = materialize(
        join_spread(tables.checks, peers, ["peer"], "left_semi").select("id")
    )
    erased_keys = {"peers": peers, "checks": check_ids}

    def plan_table_erasure(table: Table) -> DataFrame:
        df = tables[table.name]
        is_deleted = lit(False)
        is_renamed = lit(False)
        parent_by_column = {field.name: field.parent for field in table.fields}
        if table.name == "peers":
            parent_by_column[table.key] = "peers"
        for column, parent in parent_by_column.items():
            if parent not in erased_keys:
                continue
            is_erased = col(f"{column}_erased")
            erasure_flags = (
                erased_keys[parent]
                .toDF(column)
                .withColumn(f"{column}_erased", lit(True))
            )
            df = join_spread(
                df, erasure_flags, [column], "left", gauge=tables[table.name]
            )
            if parent == "peers" and table.name in _ANONYMIZED_TABLES:
                df = df.withColumn(
                    column, when(is_erased, placeholder).otherwise(col(column))
                )
                is_renamed |= is_erased
            else:
                is_deleted |= is_erased
        return df.select(
            *table.columns,
            when(is_deleted, "deleted").when(is_renamed, "renamed").alias("action"),
        )

    return {name: plan_table_erasure(table) for name, table in STORED_TABLES.items()}


def anonymize_calls(calls: DataFrame, peers: DataFrame, placeholder: str) -> DataFrame:
    """Replace every reference to one of the `peers` in a call journal with `placeholder`."""
    df = calls
    for column in [name for name in ("peer", "checking_peer") if name in calls.columns]:
        replacements = peers.toDF(column).withColumn("stand_in", lit(placeholder))
        joined = join_spread(df, replacements, [column], "left", gauge=calls)
        df = joined.withColumn(column, coalesce("stand_in", column)).select(
            calls.columns
        )
    return df
