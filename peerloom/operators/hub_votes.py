"""Count friend recommendation votes under skew from hubs: peers with very many friends and recommendations.

Joining a hub's recommendations to each of their friends would multiply the two counts. To avoid that fan-out:

1. Group peers with the same set of hub friends into a `circle`, and count hub votes once per circle.
2. Among candidates recommended by the same set of hubs, keep only the first two by name. The second is a
   fallback for when the first is the peer receiving the recommendation.
3. Scan these candidates in name order for each circle, stopping once no remaining one could get more votes.
4. For candidates recommended by non-hub friends, count hub votes only if they could make the candidate win.

Hub sets are identified by 128-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.ordered import number_rows
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread, join_spread_both

_CANDIDATE = "recommended_peer"
_FIRST_READ, _READ_GROWTH = 16, 8


def count_votes(
    friends: DataFrame, recommendations: DataFrame, group_col: str = "peer"
) -> DataFrame:
    """Join friends to their recommendations and count `votes` per `group_col` and `recommended_peer`."""
    return (
        join_spread_both(friends, recommendations, ["friend"])
        .groupBy(group_col, _CANDIDATE)
        .agg(expr("count(*) AS votes"))
    )


def count_contender_votes(
    friends: DataFrame, recommendations: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return vote counts with the same schema as `count_votes`, avoiding the hub fan-out.

    Each peer's top candidate has a row with its exact count. Other rows may undercount, but never overcount.
    """
    hub_friends = materialize(join_spread(friends, hubs, ["friend"], "left_semi"))
    hub_recs = materialize(join_spread(recommendations, hubs, ["friend"], "left_semi"))
    members = materialize(
        _hash_hub_sets(hub_friends, "peer").toDF("peer", "circle", "hubs")
    )
    candidates = materialize(
        _hash_hub_sets(hub_recs, _CANDIDATE).toDF(_CANDIDATE, "backing", "backers")
    )
    representatives = members.groupBy("circle").agg(expr("min(peer) AS peer"))
    circle_hubs = materialize(
        join_spread(hub_friends, representatives, ["peer"]).select("circle", "friend")
    )

    hub_votes = join_spread(
        members, _top_hub_candidates(circle_hubs, hub_recs, candidates), ["circle"]
    )
    non_hub_votes = materialize(
        count_votes(
            friends, join_spread(recommendations, hubs, ["friend"], "left_anti")
        )
    )
    partial_votes = non_hub_votes.union(hub_votes.select(non_hub_votes.columns))

    thresholds = (
        partial_votes.where(f"{_CANDIDATE} <> peer")
        .groupBy("peer")
        .agg(expr("max(votes) AS bar"))
        .join(members, "peer")
    )
    contenders = materialize(
        join_spread(
            join_spread(non_hub_votes, thresholds, ["peer"]),
            candidates,
            [_CANDIDATE],
            gauge=non_hub_votes,
        ).where("votes + least(hubs, backers) >= bar")
    )
    contender_votes = join_spread(
        contenders,
        _count_hub_votes(contenders, circle_hubs, hub_recs),
        ["circle", _CANDIDATE],
    )
    return partial_votes.union(
        contender_votes.selectExpr("peer", _CANDIDATE, "votes + count")
    )


def _hash_hub_sets(edges: DataFrame, group_col: str) -> DataFrame:
    """Return an order-independent hash of the hub set and the hub count for each `group_col` value."""
    hash_parts_sql = ", ".join(f"bit_xor(xxhash64({seed}, friend))" for seed in (1, 2))
    return edges.groupBy(group_col).agg(
        *exprs(f"concat_ws(':', {hash_parts_sql})", "count(*)")
    )


def _top_two_per_group(
    rows: DataFrame, group_col: str, *order: Column | str
) -> DataFrame:
    """Return the first two rows of each group, sorted by `order`.

    Spark applies the limit within each task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return rows.withColumn("place", row_number).where("place <= 2").drop("place")


def _top_hub_candidates(
    circle_hubs: DataFrame, hub_recs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each circle's top two candidates by hub `votes`, breaking ties by ascending name."""
    ranked = number_rows(
        _top_two_per_group(candidates, "backing", _CANDIDATE), [_CANDIDATE], "rank"
    )
    ranked_recs = materialize(
        join_spread(hub_recs, ranked, [_CANDIDATE]).select(
            "friend", _CANDIDATE, "rank", "backers"
        )
    )
    top_two = None
    prev_max_rank = 0
    max_rank = _FIRST_READ
    while True:
        votes = count_votes(
            circle_hubs,
            ranked_recs.where(col("rank").between(prev_max_rank + 1, max_rank)),
            "circle",
        )
        combined_votes = votes if top_two is None else votes.union(top_two)
        top_two = materialize(
            _top_two_per_group(combined_votes, "circle", desc("votes"), _CANDIDATE),
            replacing=top_two,
        )
        remaining = (
            ranked_recs.where(col("rank") > max_rank)
            .groupBy("friend")
            .agg(expr("max(backers) AS backers"))
        )
        # Remaining candidates sort after the current top two and lose ties, so they need more votes than the second.
        active_circles = materialize(
            union_all([join_spread(circle_hubs, remaining, ["friend"]), top_two])
            .groupBy("circle")
            .agg(
                *exprs(
                    "least(count(backers), max(backers)) AS bound",
                    "IF(count(votes) = 2, min(votes), 0) AS bar",
                )
            )
            .where("bound > bar")
        )
        if active_circles.isEmpty():
            return top_two
        circle_hubs = materialize(
            join_spread(circle_hubs, active_circles, ["circle"], "left_semi")
        )
        prev_max_rank = max_rank
        max_rank = max_rank * _READ_GROWTH


def _count_hub_votes(
    contenders: DataFrame, circle_hubs: DataFrame, hub_recs: DataFrame
) -> DataFrame:
    """Count the hubs in each circle that recommend a contender, joining the smaller of the two hub sets first."""
    distinct_pairs = materialize(
        contenders.selectExpr(
            "circle", _CANDIDATE, "hubs <= backers AS from_circle"
        ).distinct()
    )

    def intersect_hub_sets(
        pairs: DataFrame, smaller: DataFrame, join_key: str, larger: DataFrame
    ) -> DataFrame:
        return join_spread(
            materialize(join_spread_both(pairs, smaller, [join_key])),
            larger,
            larger.columns,
            "left_semi",
        )

    vote_dfs = [
        intersect_hub_sets(
            distinct_pairs.where("from_circle"), circle_hubs, "circle", hub_recs
        ),
        intersect_hub_sets(
            distinct_pairs.where("NOT from_circle"), hub_recs, _CANDIDATE, circle_hubs
        ),
    ]
    return union_all(vote_dfs).groupBy("circle", _CANDIDATE).count()
