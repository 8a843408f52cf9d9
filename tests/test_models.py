"""Test models against held-out data or an exact solution, and on edge-case input."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from peerloom import open_tables
from peerloom.models import review_effects
from peerloom.operators.outcomes_sql import CHECK_OUTCOMES, REVIEWS
from peerloom.models.communities import find_communities
from peerloom.plans import learning
from tests.support import normalize_rows, collect_rows, query, write_school

SCHOOLS = ["small", "odd", "crowded", "empty"]


def compute_auc(rows) -> float:
    _, labels, probabilities = map(np.array, zip(*rows))
    positives = labels.sum()
    rank_sum = pd.Series(probabilities).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def compute_bias(rows) -> float:
    return abs(np.mean([probability - label for _, label, probability in rows]))


@pytest.mark.parametrize("school", SCHOOLS)
def test_check_outcomes_are_predicted(school, schools):
    session, folder = schools[school]
    rows = collect_rows(learning.predict_check_outcome(session, folder))
    holdout_sql = f"""SELECT check_id, outcome = 'success' FROM ({CHECK_OUTCOMES})
                   WHERE outcome <> 'pending' AND date >= DATE '2024-07-01'"""
    assert normalize_rows(row[:2] for row in rows) == normalize_rows(
        query(folder, holdout_sql)
    )
    assert all(0 <= probability <= 1 for _, _, probability in rows)
    if school == "small":
        assert compute_auc(rows) >= 0.62
        assert compute_bias(rows) <= 0.05


def test_review_outcomes_do_not_leak_into_same_day_predictions(
    spark, odd_dir, odd_rows, tmp_path
):
    same_day_ids = {
        key for key, _, _, date in odd_rows["checks"] if date == learning.HELD_OUT_FROM
    }
    modified_p2p = [
        (
            key,
            check,
            reviewer,
            "Failure" if check in same_day_ids and state == "Success" else state,
            time,
        )
        for key, check, reviewer, state, time in odd_rows["p2p"]
    ]

    def predict_probabilities(folder):
        return {
            key: probability
            for key, _, probability in collect_rows(
                learning.predict_check_outcome(spark, folder)
            )
        }

    before = predict_probabilities(odd_dir)
    after = predict_probabilities(
        write_school(tmp_path, odd_rows | {"p2p": modified_p2p})
    )
    assert same_day_ids & before.keys()
    assert all(
        after[key] == pytest.approx(before[key], abs=1e-9)
        for key in same_day_ids & before.keys()
    )


@pytest.mark.parametrize("school", SCHOOLS)
def test_dropouts_are_predicted(school, schools):
    session, folder = schools[school]
    rows = collect_rows(learning.predict_dropout(session, folder))
    active_peers_sql = """SELECT peer, NOT bool_or(date - DATE '2024-09-30' BETWEEN 1 AND 90) FROM checks
                GROUP BY peer HAVING bool_or(DATE '2024-09-30' - date BETWEEN 0 AND 89)"""
    assert normalize_rows(row[:2] for row in rows) == normalize_rows(
        query(folder, active_peers_sql)
    )
    assert all(0 <= risk <= 1 for _, _, risk in rows)
    if school == "small":
        assert compute_auc(rows) >= 0.75
        assert compute_bias(rows) <= 0.1


def test_future_data_does_not_leak_into_dropout_risks(spark, data_dir):
    tables = open_tables(spark, str(data_dir / "sf0.001"))
    tables_at_cutoff = {
        name: tables[name].where("date <= '2024-09-30'")
        for name in ("checks", "time_tracking")
    }

    def predict_risks(source):
        return {
            peer: risk
            for peer, _, risk in collect_rows(learning.predict_dropout(spark, source))
        }

    with_future = predict_risks(tables)
    without_future = predict_risks(tables.including(**tables_at_cutoff))
    assert len(set(without_future.values())) > 1
    assert with_future == pytest.approx(without_future, abs=1e-9)


def compute_exact_effects(folder: str) -> dict[tuple[str, str], tuple[int, float]]:
    """Return the review count and effect for each term, fitted by Newton's method with the full Hessian."""
    reviews = collect_rows(
        query(
            folder,
            f"SELECT peer, task, checking_peer, result = 'passed' FROM ({REVIEWS}) WHERE end_us NOTNULL",
        )
    )
    term_to_index = {}
    indices = [
        [
            term_to_index.setdefault(term, len(term_to_index))
            for term in zip(("peer", "task", "reviewer"), review)
        ]
        for review in reviews
    ]
    indices = np.array(indices, dtype=int).reshape(-1, 3)
    passed = np.array([review[3] for review in reviews])
    effects = np.zeros(len(term_to_index))
    for _ in range(8):
        probabilities = 1 / (1 + np.exp(-effects[indices].sum(axis=1)))
        gradient = effects.copy()
        hessian = np.eye(len(term_to_index))
        np.add.at(gradient, indices, (probabilities - passed)[:, None])
        np.add.at(
            hessian,
            (indices[:, :, None], indices[:, None, :]),
            (probabilities * (1 - probabilities))[:, None, None],
        )
        effects -= np.linalg.solve(hessian, gradient)
    return dict(zip(term_to_index, zip(np.bincount(indices.ravel()), effects)))


@pytest.mark.parametrize("school", SCHOOLS)
def test_review_effects_match_exact_solution_within_tolerance(school, schools):
    session, folder = schools[school]
    rows = collect_rows(review_effects.fit_review_effects(open_tables(session, folder)))
    exact = compute_exact_effects(folder)
    assert normalize_rows(row[:3] for row in rows) == normalize_rows(
        (*term, int(count)) for term, (count, _) in exact.items()
    )
    assert all(
        abs(effect - exact[role, name][1]) <= 0.05 for role, name, _, effect in rows
    )


@pytest.mark.parametrize("school", SCHOOLS)
def test_suggestions_are_new_reviewers_and_beat_popularity_baseline(school, schools):
    session, folder = schools[school]
    rows = collect_rows(learning.learn_reviewer_suggestions(session, folder))
    pairs_sql = f"SELECT DISTINCT peer, checking_peer FROM ({REVIEWS}) WHERE peer <> checking_peer AND date"
    train_pairs, holdout_pairs = (
        set(collect_rows(query(folder, f"{pairs_sql} {op} DATE '2024-07-01'")))
        for op in ("<", ">=")
    )
    popularity = Counter(reviewer for _, reviewer in train_pairs)
    by_popularity = sorted(
        popularity, key=lambda reviewer: (-popularity[reviewer], reviewer)
    )
    suggested = defaultdict(dict)
    for peer, rank, reviewer in rows:
        suggested[peer][reviewer] = rank

    baseline_hits = 0
    assert suggested.keys() <= {peer for peer, _ in train_pairs}
    for peer in {peer for peer, _ in train_pairs}:
        candidates = [
            reviewer
            for reviewer in by_popularity
            if reviewer != peer and (peer, reviewer) not in train_pairs
        ]
        assert suggested[peer].keys() <= set(candidates)
        assert sorted(suggested[peer].values()) == list(
            range(1, len(candidates[:5]) + 1)
        )
        baseline_hits += sum(
            (peer, reviewer) in holdout_pairs for reviewer in candidates[:5]
        )
    if school == "small":
        assert (
            sum((peer, reviewer) in holdout_pairs for peer, _, reviewer in rows)
            > 2 * baseline_hits
        )


@pytest.mark.parametrize("school", SCHOOLS)
def test_segments_cluster_peers_with_similar_attendance(school, schools):
    session, folder = schools[school]
    rows = collect_rows(learning.attendance_segments(session, folder))
    features_sql = """SELECT peer, avg(came) / 3.6e9, avg(went - came) / 3.6e9, avg((entries > 1)::INT)
                FROM (SELECT peer, min(time_us) FILTER (state = 1) AS came, max(time_us) AS went,
                             count(*) FILTER (state = 1) AS entries FROM time_tracking GROUP BY peer, date)
                WHERE entries > 0 GROUP BY peer HAVING count(*) >= 5"""
    expected = {
        peer: pytest.approx(means)
        for peer, *means in collect_rows(query(folder, features_sql))
    }
    assert {peer: means for peer, *means, _ in rows} == expected
    if school == "small":
        points, segments = np.array([row[1:4] for row in rows]), np.array(
            [row[4] for row in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.97
        assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("school", SCHOOLS)
def test_communities_partition_friendship_graph_with_high_modularity(school, schools):
    session, folder = schools[school]
    rows = collect_rows(learning.study_communities(session, folder))
    assert normalize_rows(row[:1] for row in rows) == normalize_rows(
        query(folder, "SELECT nickname FROM peers")
    )
    members = defaultdict(list)
    for peer, community, _ in rows:
        members[community].append(peer)
    assert all(
        (min(members[name]), len(members[name])) == (name, size)
        for _, name, size in rows
    )
    if school == "small":
        community_by_peer = {peer: community for peer, community, _ in rows}
        edge_communities = [
            (community_by_peer[a], community_by_peer[b])
            for _, a, b in collect_rows(query(folder, "FROM friends"))
        ]
        degree_shares = np.array(
            list(Counter(itertools.chain(*edge_communities)).values())
        ) / (2 * len(edge_communities))
        assert (
            np.mean([a == b for a, b in edge_communities]) - (degree_shares**2).sum()
            >= 0.6
        )


def test_hub_does_not_merge_planted_communities(spark, tmp_path):
    groups = [[f"{letter}{n}" for n in range(6)] for letter in "abcd"]
    edges = [
        edge for group in groups for edge in itertools.combinations([*group, "hub"], 2)
    ]
    rows_by_table = {
        "peers": [
            (name, dt.date(2000, 1, 1))
            for name in [*itertools.chain(*groups), "hub", "alone"]
        ],
        "friends": [(key, *edge) for key, edge in enumerate(edges)],
    }
    rows = collect_rows(
        learning.study_communities(spark, write_school(tmp_path, rows_by_table))
    )
    assert {peer: community for peer, community, _ in rows if peer != "hub"} == {
        peer: group[0] for group in [*groups, ["alone"]] for peer in group
    }


def test_merge_combines_high_weight_pairs_into_larger_communities(spark):
    clique_edges = [
        (a, b, 5.0 if a // 2 == b // 2 else 1.0)
        for a, b in itertools.combinations(range(30), 2)
        if a // 6 == b // 6
    ]
    edges_df = spark.createDataFrame(
        clique_edges, "source long, target long, weight double"
    )
    for merge, size in [(False, 2), (True, 6)]:
        labels = dict(collect_rows(find_communities(edges_df, merge=merge)))
        assert all(
            (labels[a] == labels[b]) == (a // size == b // size)
            for a in range(30)
            for b in range(30)
        )
