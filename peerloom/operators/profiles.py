"""Per-peer summary of progress, reviews, friendships and attendance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import exprs
from peerloom.operators.experience import xp_totals
from peerloom.operators.outcomes import check_facts
from peerloom.operators.points import point_balances
from peerloom.operators.social import friendships
from peerloom.schema import ENTRY
from peerloom.sources.tables import Tables

_COUNT_COLUMNS = [
    "attempts",
    "tasks_passed",
    "xp",
    "reviews_given",
    "points_change",
    "friend_count",
    "recommended_by",
    "campus_days",
]


def peer_profile(tables: Tables) -> DataFrame:
    """Return each peer's totals and last active date. Missing totals default to 0.

    Each source is first aggregated to one row per peer, so it is already partitioned by the join key.
    """
    aggregates = [
        check_facts(tables)
        .groupBy("peer")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count(DISTINCT IF(outcome = 'success', task, NULL)) AS tasks_passed",
                "max(date) AS last_check",
            )
        ),
        xp_totals(tables),
        tables.p2p.groupBy(expr("checking_peer AS peer")).agg(
            expr("count(DISTINCT check_id) AS reviews_given")
        ),
        point_balances(tables.transferred_points),
        friendships(tables)
        .groupBy("peer")
        .agg(expr("count_if(friend <> peer) AS friend_count")),
        tables.recommendations.where("peer <> recommended_peer")
        .groupBy("recommended_peer")
        .agg(expr("count(DISTINCT peer)"))
        .toDF("peer", "recommended_by"),
        tables.time_tracking.groupBy("peer").agg(
            *exprs(
                f"count(DISTINCT IF(state = {ENTRY}, date, NULL)) AS campus_days",
                "max(date) AS last_swipe",
            )
        ),
    ]
    profile_df = tables.peers.selectExpr("nickname AS peer")
    for aggregate_df in aggregates:
        profile_df = profile_df.join(aggregate_df, "peer", "left")
    return profile_df.selectExpr(
        "peer",
        *[f"coalesce({name}, 0) AS {name}" for name in _COUNT_COLUMNS],
        "greatest(last_check, last_swipe) AS last_active",
    )
