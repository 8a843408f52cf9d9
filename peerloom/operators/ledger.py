"""Upsert new transfers into the points ledger, or rebuild it from the review log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.scratch import shared
from peerloom.functions.skew import join_spread
from peerloom.operators.outcomes import prune_to_check_id_ranges, checks_by_id, reviews
from peerloom.sources.tables import Tables

PAIR_KEY = ["checking_peer", "checked_peer"]
# State of a Start event that was already credited and then superseded by a late-arriving Start.
WITHDRAWN = "Withdrawn"


def apply_point_transfers(
    ledger: DataFrame, events: DataFrame, coded: bool = False
) -> DataFrame:
    """Upsert review `events` and return the full ledger, crediting the reviewer one point per Start.

    `events` has `checking_peer`, `peer`, `state` and `new_id`, an unused ledger id that increases over
    time. Existing rows keep their `id`, also returned as `stored_id`; `action` records how each row
    changed. With `coded`, a new pair also gets one point if its first event is a verdict.
    Each `WITHDRAWN` event offsets one Start for the same pair.
    """
    net_starts_sql = f"count_if(state = 'Start') - count_if(state = '{WITHDRAWN}')"
    initial_points_sql = (
        f"{net_starts_sql} + int(min_by(state <> 'Start', new_id))"
        if coded
        else net_starts_sql
    )
    transfers = shared(
        events.groupBy("checking_peer", expr("peer AS checked_peer"))
        .agg(
            *exprs(
                f"{net_starts_sql} AS added",
                f"{initial_points_sql} AS opening",
                "min(new_id) AS new_id",
            )
        )
        .where("opening > 0")
    )
    existing_rows = join_spread(ledger, transfers, PAIR_KEY, "left").selectExpr(
        "id",
        *PAIR_KEY,
        "id AS stored_id",
        "points_amount + coalesce(added, 0) AS points_amount",
        "IF(added > 0, 'updated', 'unchanged') AS action",
    )
    matched_pairs = (
        join_spread(ledger, transfers, PAIR_KEY, "left_semi")
        .select(*PAIR_KEY)
        .distinct()
    )
    inserted_rows = transfers.join(matched_pairs, PAIR_KEY, "left_anti").selectExpr(
        "new_id AS id", *PAIR_KEY, "opening AS points_amount", "'inserted' AS action"
    )
    return union_all([existing_rows, inserted_rows])


def starts_to_ledger_rows(tables: Tables, starts: DataFrame) -> DataFrame:
    """Convert each Start row of a known check to a one-point ledger row with the same `id`."""
    checks = checks_by_id(prune_to_check_id_ranges(tables, starts))
    return join_spread(starts, checks, ["check_id"]).selectExpr(
        "id", "checking_peer", "peer AS checked_peer", "1 AS points_amount"
    )


def rebuild_ledger(tables: Tables, coded: bool = False) -> DataFrame:
    """Rebuild the ledger from the log with one point per review, or one per verdict row if `coded` is set.

    Each pair takes the `id` of its first review row. `verdict_rows` counts the pair's non-Start rows.
    """
    return (
        reviews(tables)
        .groupBy("checking_peer", expr("peer AS checked_peer"))
        .agg(
            *exprs(
                "min(first_row_id) AS id",
                f"{'sum(verdict_rows)' if coded else 'count(*)'} AS points_amount",
                "sum(verdict_rows) AS verdict_rows",
            )
        )
        .where("points_amount > 0")
    )
