"""Experience point (XP) reports: XP earned per check, and peer totals and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from peerloom.functions.columns import exprs
from peerloom.functions.ordered import number_rows
from peerloom.functions.skew import join_spread
from peerloom.operators.outcomes import checks_by_id, successful_checks
from peerloom.sources.tables import Tables


def earned_xp(tables: Tables) -> DataFrame:
    """Return each successful check that has an award, with its highest awarded amount.

    A task passed more than once has one row per pass. Amounts are returned as stored, even if out of range.
    """
    return (
        successful_checks(tables, with_awards=True)
        .where("xp_amount IS NOT NULL")
        .selectExpr("check_id", "peer", "task", "xp_amount AS xp")
        .orderBy("peer", "check_id")
    )


def xp_totals(tables: Tables) -> DataFrame:
    """Return the total XP of each peer with at least one award.

    Includes retakes, duplicate and negative awards, and awards on unsuccessful checks.
    """
    xp_per_check = tables.xp.groupBy("check_id").agg(expr("sum(xp_amount) AS xp"))
    return (
        checks_by_id(tables)
        .join(xp_per_check, "check_id")
        .groupBy("peer")
        .agg(expr("sum(xp) AS xp"))
    )


def top_xp_peer(tables: Tables) -> DataFrame:
    """Return the peer with the most XP, breaking ties by name in ascending order."""
    return xp_totals(tables).orderBy(desc("xp"), "peer").limit(1)


def xp_leaderboard(tables: Tables) -> DataFrame:
    """Return every peer's XP, rank and gap to the next higher total. Tied peers share a rank."""
    totals = (
        tables.peers.selectExpr("nickname AS peer")
        .join(xp_totals(tables), "peer", "left")
        .selectExpr("peer", "coalesce(xp, 0) AS xp")
    )
    numbered_totals = number_rows(totals, [desc("xp"), "peer"], "position")
    rank_bounds = numbered_totals.groupBy("xp").agg(
        *exprs("min(position) AS place", "max(position) + 1 AS place_below")
    )
    next_higher_xp = rank_bounds.selectExpr("place_below AS place", "xp AS better_xp")
    ranks = rank_bounds.join(next_higher_xp, "place", "left")
    return join_spread(numbered_totals, ranks, ["xp"]).selectExpr(
        "peer", "xp", "place", "better_xp - xp AS xp_to_next"
    )
