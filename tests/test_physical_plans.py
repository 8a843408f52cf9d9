"""Tests for the physical plan properties that affect performance on a large cluster."""

import re

import pytest

from peerloom import open_tables
from peerloom.functions.spans import covering_spans
from peerloom.operators.calls import decide_award_calls
from peerloom.operators.outcomes import prune_to_check_id_ranges
from peerloom.plans.catalog import JOBS

# Jobs that build a single, lazily evaluated plan on small input.
SINGLE_PLAN_JOBS = """
    net_transfers points_change points_change_from_net earned_xp top_xp_peer most_checked_tasks
    birthday_checks lucky_days finished_block block_participation passed_two_not_third stayed_on_campus
    early_arrivals frequent_leavers early_entry_share net_transfers_coded earned_xp_coded
    stayed_on_campus_coded finished_block_coded recommended_reviewers_coded block_participation_coded
    birthday_checks_coded passed_two_not_third_coded lucky_days_coded early_arrivals_coded
    frequent_leavers_coded early_entry_share_coded malformed_records null_violations domain_violations
    validate_xp xp_violations protocol_violations prerequisite_violations attendance_violations
    ledger_reconciliation task_blocks peer_transcript unlocked_tasks task_difficulty check_activity_totals
    cohort_retention campus_breaks campus_occupancy attendance_streaks reviewer_scorecard
    overlapping_reviews off_campus_reviews friend_review_bias points_balance_history approx_active_peers
    approx_review_durations
""".split()


def explain_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
@pytest.mark.parametrize("school", ["odd", "crowded"])
def test_plan_has_no_python_udf_cartesian_product_or_global_window(
    school, job, schools
):
    plan = explain_plan(JOBS[job](*schools[school]))
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("stayed_on_campus", "EqualTo(date,2023-10-10)"),
        ("frequent_leavers", "GreaterThanOrEqual(date,2023-10-17)"),
        ("frequent_leavers_coded", "GreaterThan(date,2023-10-16)"),
        ("early_arrivals", "LessThan(time_us,32400000000)"),
        ("passed_two_not_third", "In(task, "),
        ("domain_violations", "Not(In(state, "),
        ("most_checked_tasks", "ReadSchema: struct<task:string,date:date>"),
        ("most_checked_tasks", "WindowGroupLimit"),
        ("finished_block", "ReadSchema: struct<check_id:bigint,state:string>"),
        ("top_xp_peer", "TakeOrderedAndProject"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(job, expected, spark, odd_dir):
    assert expected in explain_plan(JOBS[job](spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    "lucky_days lucky_days_coded validate_xp xp_violations prerequisite_violations unlocked_tasks".split(),
)
def test_tasks_table_is_broadcast_to_avoid_skewed_shuffle(job, spark, odd_dir):
    plan = explain_plan(JOBS[job](spark, odd_dir), "simple")
    assert re.search(
        r"BroadcastExchange.*\n(.*(Project|Filter).*\n)*.*FileScan parquet \[title",
        plan,
    )
    assert not re.search(r"hashpartitioning\((coalesce\()?task#\d+, (\)|\d+\))", plan)


def test_large_logs_are_filtered_by_semi_join_before_aggregation(
    crowded_spark, odd_dir
):
    plan = explain_plan(JOBS["passed_two_not_third"](crowded_spark, odd_dir), "simple")
    assert plan.partition("partial_max(p2p_level")[2].count("LeftSemi") == 2


def test_record_parser_codegen_stays_below_jit_method_size_limit(spark, odd_dir):
    code = explain_plan(JOBS["null_violations"](spark, odd_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")[1:]
        if "Scan parquet" in node and f"/{table}.parquet]" in node
    ]


def test_award_calls_push_check_id_range_down_to_history_scans(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    awards_df = spark.range(3, 8).selectExpr(
        "id AS seq", "'xp' AS kind", "id AS check_id", "1 AS xp_amount"
    )
    plan = explain_plan(decide_award_calls(tables, awards_df))
    for table, column in [
        ("checks", "id"),
        ("p2p", "check_id"),
        ("verter", "check_id"),
    ]:
        pushed_filters = f"GreaterThanOrEqual({column},3), LessThanOrEqual({column},7)"
        assert find_table_scans(plan, table) and all(
            pushed_filters in scan for scan in find_table_scans(plan, table)
        )


def test_outlier_ids_get_separate_ranges_on_large_tables(crowded_spark, odd_dir):
    outliers_df = crowded_spark.sql(
        f"SELECT explode(array({-(2**63)}, 5, {2**63 - 1}, NULL))"
    )
    batch_df = (
        crowded_spark.range(10**9, 10**9 + 1000).union(outliers_df).toDF("check_id")
    )
    assert covering_spans(batch_df, "check_id", 4) == [
        (-(2**63),) * 2,
        (5, 5),
        (10**9, 10**9 + 999),
        (2**63 - 1,) * 2,
    ]
    assert covering_spans(batch_df.limit(0), "check_id", 4) == []
    (scan,) = find_table_scans(
        explain_plan(
            prune_to_check_id_ranges(open_tables(crowded_spark, odd_dir), batch_df).p2p
        ),
        "p2p",
    )
    assert "And(GreaterThanOrEqual(check_id,5),LessThanOrEqual(check_id,5))" in scan
