"""Tests for reviewer selection with hubs: peers with very large numbers of friends and recommended reviewers."""

import random
from collections import Counter, defaultdict

import pytest

from peerloom import Tables
from peerloom.operators import hub_votes
from peerloom.operators.social import recommended_reviewers
from tests.support import collect_rows


def pick_reviewers_brute_force(
    friends: list[tuple], recommendations: list[tuple], peers=None
) -> list[tuple]:
    friends_by_peer = defaultdict(set)
    candidates_by_peer = defaultdict(set)
    for peer_1, peer_2 in friends:
        friends_by_peer[peer_1].add(peer_2)
        friends_by_peer[peer_2].add(peer_1)
    for peer, candidate in recommendations:
        candidates_by_peer[peer].add(candidate)
    top_reviewers = []
    for peer in sorted(peers or friends_by_peer):
        if votes := Counter(
            name
            for friend in friends_by_peer[peer]
            for name in candidates_by_peer[friend]
            if name != peer
        ):
            top_reviewers.append(
                (peer, *min(votes.items(), key=lambda entry: (-entry[1], entry[0])))
            )
    return top_reviewers


def school(spark, friends: list[tuple], recommendations: list[tuple]) -> Tables:
    return Tables(
        {
            "friends": spark.createDataFrame(friends, "peer_1 string, peer_2 string"),
            "recommendations": spark.createDataFrame(
                recommendations, "peer string, recommended_peer string"
            ),
        }
    )


@pytest.mark.parametrize(("seed", "overlap"), [(1, 0.15), (2, 0.5), (3, 0.9)])
def test_recommended_reviewers_match_brute_force_for_many_hub_sets(
    seed, overlap, spark
):
    rng = random.Random(seed)
    peers = [f"p{number:03}" for number in range(400)]
    hubs = rng.sample(peers, 9)
    friends = [(hub, peer) for hub in hubs for peer in peers if rng.random() < 0.4]
    recommendations = [
        (hub, peer) for hub in hubs for peer in peers if rng.random() < overlap
    ]
    friends += [(rng.choice(peers), rng.choice(peers)) for _ in range(800)]
    recommendations += [
        (rng.choice(peers), rng.choice(peers[-25:])) for _ in range(800)
    ]
    rows = collect_rows(
        recommended_reviewers(school(spark, friends, recommendations), hub_size=20)
    )
    assert rows == pick_reviewers_brute_force(friends, recommendations)


def test_two_large_hubs_with_identical_friends_avoid_join_explosion(spark, monkeypatch):
    peers = [f"p{number:05}" for number in range(15_000)]
    friends = [(hub, peer) for hub in ("east", "west") for peer in peers[:10_000]] + [
        ("p00007", "solo")
    ]
    recommendations = [("east", peer) for peer in peers[:10_000]] + [
        ("west", peer) for peer in peers[5_000:]
    ]
    recommendations.append(("solo", "p09999"))
    join_row_counts = []
    original_join = hub_votes.join_spread_both

    def counting_join(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(hub_votes, "join_spread_both", counting_join)
    rows = collect_rows(recommended_reviewers(school(spark, friends, recommendations)))
    outliers = [row for row in rows if row[1:] != ("p05000", 2)]
    assert len(rows) == 10_000 and sum(join_row_counts) < 20
    assert [rows[0], *outliers] == pick_reviewers_brute_force(
        friends, recommendations, ["p00000", "p00007", "p05000"]
    )
