"""Reviewer suggestions are computed without collecting per-peer data on a single node."""

from peerloom.plans import learning
from tests.test_physical_plans import explain_plan


def test_exploded_ranks_and_rankings_are_not_broadcast(spark, odd_dir):
    plan = explain_plan(learning.learn_reviewer_suggestions(spark, odd_dir), "simple")
    assert "explode(sequence(1, depth" in plan and "BroadcastExchange" not in plan
