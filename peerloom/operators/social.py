"""Social graph reports: recommended reviewers, nearest helpers and friend circles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from peerloom.functions import graphs
from peerloom.functions.columns import exprs, union_all
from peerloom.functions.ordered import preceding_max, look_back, total
from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import join_spread, join_spread_both
from peerloom.operators.attendance import visits
from peerloom.operators.hub_votes import count_contender_votes, count_votes
from peerloom.operators.outcomes import filter_checks, successful_checks
from peerloom.sources.tables import Tables

# A peer is a hub if both their friend count and their recommendation count exceed this threshold.
_HUB_SIZE = 100


def friendships(tables: Tables) -> DataFrame:
    """Return deduplicated friendships in both directions, as `peer` and `friend`."""
    return tables.friends.selectExpr(
        "stack(2, peer_1, peer_2, peer_2, peer_1) AS (peer, friend)"
    ).distinct()


def edges_between_known_peers(
    tables: Tables, df: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Convert rows to (`source`, `target`) edges, dropping self-loops and edges with unknown peers."""
    edges_df = df.where(f"{src_col} <> {dst_col}")
    for endpoint_col in (src_col, dst_col):
        peers_df = tables.peers.selectExpr(f"nickname AS {endpoint_col}")
        edges_df = join_spread(
            edges_df, peers_df, [endpoint_col], "left_semi", gauge=df
        )
    return edges_df.selectExpr(
        f"{src_col} AS source", f"{dst_col} AS target", *extra_cols
    )


def recommended_reviewers(tables: Tables, hub_size: int = _HUB_SIZE) -> DataFrame:
    """Return the reviewer most recommended by each peer's friends, breaking ties by lowest nickname.

    A peer's recommendations are joined to their friends unless both counts exceed `hub_size`, which limits
    fan-out to `hub_size` rows per input row. Hub recommendations are searched instead, with the same result.
    """
    friends_df = shared(friendships(tables))
    recs_df = shared(
        tables.recommendations.selectExpr("peer AS friend", "recommended_peer")
        .dropna()
        .distinct()
    )
    hubs_df, popular_df = (
        df.groupBy("friend").count().where(col("count") > hub_size)
        for df in (recs_df, friends_df)
    )
    if (
        hubs_df.isEmpty()
        or (
            hubs_df := materialize(hubs_df.join(popular_df, "friend", "left_semi"))
        ).isEmpty()
    ):
        votes_df = count_votes(friends_df, recs_df)
    else:
        votes_df = count_contender_votes(friends_df, recs_df, hubs_df)
    return (
        votes_df.where("recommended_peer <> peer")
        .groupBy("peer")
        .agg(expr("min(struct(-votes AS against, recommended_peer)) AS best"))
        .selectExpr("peer", "best.recommended_peer", "-best.against AS votes")
        .orderBy("peer")
    )


def _shared_campus_days(tables: Tables, visits_df: DataFrame) -> DataFrame:
    """Return one row per friend pair and `date` both were on campus. `guest` is the one with fewer visits."""
    pairs_df = shared(
        tables.friends.where("peer_1 <> peer_2")
        .selectExpr(
            "least(peer_1, peer_2) AS source", "greatest(peer_1, peer_2) AS target"
        )
        .distinct()
    )
    # The size of each peer's collect_set is bounded by the date range.
    stats_df = visits_df.groupBy("peer").agg(
        expr("struct(count(*) AS visits, collect_set(date) AS dates)")
    )
    source_is_guest = "source_record.visits <= target_record.visits"
    return graphs.with_endpoint_values(pairs_df, stats_df, "record").selectExpr(
        f"IF({source_is_guest}, source, target) AS guest",
        f"IF({source_is_guest}, target, source) AS host",
        "explode(array_intersect(source_record.dates, target_record.dates)) AS date",
    )


def friends_time_together(tables: Tables) -> DataFrame:
    """Return the number of days and total time each pair of friends overlapped on campus.

    The overlap for a `guest` visit is the `host`'s cumulative campus time at its end minus that at its
    start. Both are running totals per host and date, which avoids a pairwise join of visits.
    """
    visits_df = materialize(visits(tables))
    guest_events_df = join_spread_both(
        shared(_shared_campus_days(tables, visits_df)),
        visits_df.withColumnRenamed("peer", "guest"),
        ["guest", "date"],
    ).selectExpr(
        "host", "date", "guest", "stack(2, in_us, -1, out_us, 1) AS (at_us, sign)"
    )
    host_visits_df = visits_df.selectExpr(
        "peer AS host", "date", "in_us AS at_us", "out_us"
    )
    timeline_df = look_back(
        union_all([guest_events_df, host_visits_df]),
        ["host", "date"],
        ["at_us", "guest"],
        begun_us=total("out_us - at_us"),
        leaves_us=preceding_max("out_us"),
    )
    return (
        timeline_df.where("guest IS NOT NULL AND begun_us > 0")
        .groupBy("host", "date", "guest")
        .agg(
            expr(
                "sum(sign * (begun_us - greatest(leaves_us - at_us, 0))) AS together_us"
            )
        )
        .where("together_us > 0")
        .groupBy(
            *exprs("least(host, guest) AS peer1", "greatest(host, guest) AS peer2")
        )
        .agg(*exprs("count(*) AS days_together", "sum(together_us) AS together_us"))
    )


def friend_circles(tables: Tables) -> DataFrame:
    """Return each peer's connected component in the friendship graph, identified by its lowest nickname."""
    components_df = graphs.connected_components(
        edges_between_known_peers(tables, tables.friends, "peer_1", "peer_2")
    )
    circles_df = graphs.assign_group_representatives(
        tables.peers.selectExpr("nickname AS node"), components_df
    )
    return circles_df.toDF("peer", "circle", "circle_size")


def nearest_helper(tables: Tables, task: str) -> DataFrame:
    """For each peer, find the nearest peer in the friendship graph who has passed `task`, if any."""
    peers_df = tables.peers.selectExpr("nickname AS node")
    filtered_tables = filter_checks(tables, lambda df: df.where(col("task") == task))
    passed_df = successful_checks(filtered_tables).selectExpr("peer AS node")
    nearest_df = graphs.find_nearest_origin(
        edges_between_known_peers(tables, tables.friends, "peer_1", "peer_2"),
        origins=peers_df.join(passed_df.distinct(), "node", "left_semi"),
    )
    return peers_df.join(nearest_df, "node", "left").toDF("peer", "helper", "hops")


def reviewer_reputation(
    tables: Tables, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Score peers by running PageRank on the recommendation graph.

    Scores are scaled to a mean of 1 and have a relative error of at most `tolerance`.
    """
    edges_df = shared(
        edges_between_known_peers(
            tables, tables.recommendations, "peer", "recommended_peer"
        ).distinct()
    )
    ranks_df = graphs.page_rank(
        tables.peers.selectExpr("nickname AS node"), edges_df, damping, tolerance
    )
    return ranks_df.join(
        edges_df.groupBy(expr("target AS node")).count(), "node", "left"
    ).selectExpr(
        "node AS peer", "coalesce(count, 0) AS recommended_by", "rank AS score"
    )
