"""Check that sketch-based estimates stay within their error bounds."""

import datetime as dt
import itertools
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from peerloom.operators.curriculum_sql import BLOCK_OF_TASK
from peerloom.operators.outcomes_sql import REVIEWS
from peerloom.plans import analytics
from tests.support import collect_rows, query

pytestmark = pytest.mark.parametrize("school", ["medium", "odd", "empty"])


def group_query_results(folder: str, statement: str) -> dict:
    groups = defaultdict(list)
    for key, value in collect_rows(query(folder, statement)):
        groups[key].append(value)
    return dict(groups)


def test_active_peers_are_within_five_percent(school, schools):
    spark, folder = schools[school]
    entries = group_query_results(
        folder, "SELECT date, peer FROM time_tracking WHERE state = 1"
    )
    rows = collect_rows(analytics.approx_active_peers(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(
        (date, len(peers)) for date, peers in entries.items()
    )
    for date, _, *estimates in rows:
        for days, estimate in zip((1, 7, 30), estimates, strict=True):
            exact = len(
                set().union(
                    *(
                        entries.get(date - dt.timedelta(offset), ())
                        for offset in range(days)
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_review_duration_rank_error_is_within_half_a_percent(school, schools):
    spark, folder = schools[school]
    durations = group_query_results(
        folder,
        f"SELECT task, end_us - start_us FROM ({REVIEWS}) WHERE end_us >= start_us ORDER BY 2",
    )
    rows = collect_rows(analytics.approx_review_durations(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(
        (task, len(values)) for task, values in durations.items()
    )
    for task, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(durations[task], estimate) + 1,
                bisect_right(durations[task], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_block_overlaps_are_within_five_percent_of_the_union(school, schools):
    spark, folder = schools[school]
    peers_by_block = group_query_results(
        folder,
        f"SELECT DISTINCT {BLOCK_OF_TASK} AS block, peer FROM checks WHERE block NOTNULL",
    )
    rows = collect_rows(analytics.approx_block_overlap(spark, folder))

    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(peers_by_block), 2)
    )
    for block1, block2, union_estimate, intersection_estimate in rows:
        peers1 = set(peers_by_block[block1])
        peers2 = set(peers_by_block[block2])
        tolerance = max(2, 0.05 * len(peers1 | peers2))
        assert abs(union_estimate - len(peers1 | peers2)) <= tolerance
        assert abs(intersection_estimate - len(peers1 & peers2)) <= tolerance
        assert 0 <= intersection_estimate <= union_estimate
