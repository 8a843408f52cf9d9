"""Recommend new reviewers to each peer based on review history."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.ordered import look_back, number_rows, total
from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import join_spread
from peerloom.models.communities import find_communities
from peerloom.operators.outcomes import reviews
from peerloom.sources.tables import Tables

# Score added for each review the peer gave a candidate, since reviews are often reciprocated.
_RECIPROCITY_WEIGHT = 0.1
# Pseudocount added to a community's size to shrink its reviewer shares towards zero.
_PRIOR_MEMBERS = 10

# Force shuffle joins. Every table here has at least one row per peer, and its files can be small enough for
# Spark to broadcast even when the rows, especially the exploded ranks, would not fit on one machine.
_join = partial(join_spread, shuffled=True)


def learn_reviewer_suggestions(
    tables: Tables, before: dt.date, per_peer: int, min_gain: float = 0.0
) -> DataFrame:
    """Return the top `per_peer` new reviewers for each peer, using checks dated earlier than `before`.

    A candidate's score sums three signals: the share of all peers they reviewed, the share of the
    peer's community they reviewed, and the reviews the peer gave them. Every reviewer is a
    candidate, but most can be pruned: for a peer with `n` excluded names, the best by the first
    two signals are within the top `n + per_peer` of the school and community rankings.
    """
    review_pairs = materialize(
        reviews(tables.including(checks=tables.checks.where(col("date") < before)))
        .where("peer <> checking_peer")
        .groupBy("peer", expr("checking_peer AS reviewer"))
        .agg(expr("double(count(*)) AS weight"))
    )
    # Merged communities would be too coarse for personalised suggestions.
    communities = find_communities(
        review_pairs.toDF("source", "target", "weight"), min_gain, merge=False
    )
    peers = materialize(
        review_pairs.groupBy("peer")
        .agg((count("*") + 1 + per_peer).alias("depth"))
        .join(communities.toDF("peer", "label").hint("merge"), "peer")
    )
    school_ranking = number_rows(
        review_pairs.groupBy("reviewer").agg(
            (count("*") / max(peers.count(), 1)).alias("score")
        ),
        [desc("score"), "reviewer"],
        "rank",
    )
    community_ranking = materialize(
        _rank_community_reviewers(review_pairs, peers, school_ranking)
    )

    ranks = peers.selectExpr("peer", "label", "explode(sequence(1, depth)) AS rank")
    candidate_dfs = [
        _join(ranks, school_ranking, ["rank"]),
        _join(ranks, community_ranking, ["label", "rank"]),
        _score_reciprocal_reviewers(
            review_pairs, peers, school_ranking, community_ranking
        ),
    ]
    # Spark applies the per-peer top-k limit before the shuffle for this window.
    score_window = Window.partitionBy("peer").orderBy(desc("score"), "reviewer")
    return (
        union_all(
            [
                *(df.select("peer", "reviewer", "score") for df in candidate_dfs),
                review_pairs,
            ]
        )
        .groupBy("peer", "reviewer")
        .agg(*exprs("max(score) AS score", "count(weight) > 0 AS is_known"))
        .where("NOT is_known AND reviewer <> peer")
        .select("peer", row_number().over(score_window).alias("place"), "reviewer")
        .where(col("place") <= per_peer)
    )


def _rank_community_reviewers(
    review_pairs: DataFrame, peers: DataFrame, school_ranking: DataFrame
) -> DataFrame:
    """Rank each community's reviewers by the smoothed share of members reviewed plus their school-wide score."""
    sizes = peers.groupBy("label").agg(expr("count(*) AS members"))
    coverage = shared(
        _join(review_pairs, peers, ["peer"]).groupBy("label", "reviewer").count()
    )
    scored = _join(
        _join(coverage, sizes, ["label"]), school_ranking, ["reviewer"], gauge=coverage
    ).selectExpr(
        "label", "reviewer", f"-(score + count / (members + {_PRIOR_MEMBERS})) AS cost"
    )
    return look_back(
        scored, ["label"], ["cost", "reviewer"], better=total("1")
    ).selectExpr("label", "reviewer", "-cost AS score", "better + 1 AS rank")


def _score_reciprocal_reviewers(
    review_pairs: DataFrame,
    peers: DataFrame,
    school_ranking: DataFrame,
    community_ranking: DataFrame,
) -> DataFrame:
    """Compute the full score, including reciprocity, for each reviewer a peer has reviewed."""
    reversed_pairs = review_pairs.toDF("reviewer", "peer", "weight")
    candidates = shared(
        _join(
            _join(reversed_pairs, peers, ["peer"]),
            school_ranking.drop("rank"),
            ["reviewer"],
            gauge=reversed_pairs,
        )
    )
    community_scores = community_ranking.selectExpr(
        "label", "reviewer", "score AS local_score"
    )
    return _join(
        candidates, community_scores, ["label", "reviewer"], "left"
    ).selectExpr(
        "peer",
        "reviewer",
        f"coalesce(local_score, score) + {_RECIPROCITY_WEIGHT} * weight AS score",
    )
