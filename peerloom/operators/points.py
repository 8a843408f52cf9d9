"""Reports on review points. Each review transfers one point from the checked peer to the reviewer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr

from peerloom.functions.columns import exprs
from peerloom.functions.graphs import find_directed_triangles
from peerloom.operators.outcomes import reviews
from peerloom.sources.tables import Tables


def _group_by_unordered_pair(ledger: DataFrame):
    """Group ledger rows by unordered peer pair; `upward` is true when `low` is the reviewer."""
    return ledger.selectExpr(
        "least(checking_peer, checked_peer) AS low",
        "greatest(checking_peer, checked_peer) AS high",
        "checking_peer < checked_peer AS upward",
        "id",
        "bigint(points_amount) AS points",
    ).groupBy("low", "high")


def net_transfers(tables: Tables) -> DataFrame:
    """Return one net amount per peer pair, in the direction of the pair's oldest ledger row.

    The amount is what `peer1` earned from `peer2` minus what they paid them, over all rows of the pair.
    Self-reviews net to 0.
    """
    return (
        _group_by_unordered_pair(tables.transferred_points)
        .agg(
            *exprs(
                "min_by(upward, id) AS upward",
                "sum(IF(upward, points, -points)) AS net",
            )
        )
        .selectExpr(
            "IF(upward, low, high) AS peer1",
            "IF(upward, high, low) AS peer2",
            "CASE WHEN low = high THEN 0 WHEN upward THEN net ELSE -net END AS points_amount",
        )
    )


def point_balances(transfers: DataFrame) -> DataFrame:
    """Return points earned minus points paid for each peer in `transfers`, which has the ledger schema."""
    return (
        transfers.selectExpr("""stack(2, checking_peer, bigint(points_amount),
                        checked_peer, -bigint(points_amount)) AS (peer, points)""")
        .groupBy("peer")
        .agg(expr("sum(points) AS points_change"))
    )


def points_change(tables: Tables) -> DataFrame:
    """Rank the peers in the ledger by points earned minus points paid."""
    return point_balances(tables.transferred_points).orderBy(
        desc("points_change"), "peer"
    )


def points_change_from_net(tables: Tables) -> DataFrame:
    """Rank peers by balance after netting each ledger row against every row in the reverse direction.

    Negative netted rows and self-pairs are excluded. Of a netted row and its reverse, only the
    non-negative one counts, contributing the signed difference of the two ledger rows. Each pair's
    total can therefore be computed from two row counts and two sums, without a self-join.
    """
    pair_totals = _group_by_unordered_pair(
        tables.transferred_points.where("checking_peer <> checked_peer")
    ).agg(
        *exprs(
            "count_if(upward) AS up_rows",
            "count_if(NOT upward) AS down_rows",
            "sum(IF(upward, points, 0)) AS up_points",
            "sum(IF(upward, 0, points)) AS down_points",
            "sum(IF(upward, points, -points)) FILTER (WHERE points >= 0) AS one_way_points",
        )
    )
    netted = pair_totals.selectExpr(
        "low AS checking_peer",
        "high AS checked_peer",
        """IF(up_rows > 0 AND down_rows > 0,
              up_points * down_rows - down_points * up_rows,
              one_way_points) AS points_amount""",
    ).where("points_amount IS NOT NULL")
    return point_balances(netted).orderBy(desc("points_change"), "peer")


def points_balance_history(tables: Tables) -> DataFrame:
    """Return each peer's daily points earned, points paid and running balance from the review log."""
    # Rows are aggregated per peer and day first, so window partition size is bounded by the number of days.
    running_window = Window.partitionBy("peer").orderBy("date")
    return (
        reviews(tables.including(p2p=tables.p2p.where("state = 'Start'")))
        .selectExpr(
            "date",
            "stack(2, checking_peer, start_rows, 0L, peer, 0L, start_rows) AS (peer, earned, paid)",
        )
        .groupBy("peer", "date")
        .agg(*exprs("sum(earned) AS earned", "sum(paid) AS paid"))
        .withColumn("balance", expr("sum(earned - paid)").over(running_window))
    )


def review_rings(tables: Tables, min_points: int) -> DataFrame:
    """Find three-peer cycles in which each peer paid the next at least `min_points`, a sign of review trading.

    Each cycle starts at the name that sorts first, and `points` is its smallest payment.
    """
    payments = (
        tables.transferred_points.where("checking_peer <> checked_peer")
        .groupBy(*exprs("checked_peer AS source", "checking_peer AS target"))
        .agg(expr("sum(points_amount) AS weight"))
        .where(col("weight") >= min_points)
    )
    return find_directed_triangles(payments).toDF("peer1", "peer2", "peer3", "points")
