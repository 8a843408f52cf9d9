"""Accept or reject a batch of calls, which are requests to add a review row, a test row or an award.

Calls take effect in `seq` order, but are not processed row by row. Review calls depend only on
earlier review calls in the same *slot* (peer, task and reviewer); test calls on the passed reviews
of their peer and task; awards on the events of their check. Each kind therefore needs one ordered
scan per key, with the stored history aggregated into a single row whose null `seq` sorts before
the calls.

Each call gets a `status`, and accepted calls also get `attached_to`, the id of their check.
`coded` selects the less strict rules described in each function's docstring.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerloom.functions.columns import exprs, union_all
from peerloom.functions.ordered import SkewedWindow, preceding_max, latest, look_back
from peerloom.functions.scratch import shared
from peerloom.functions.skew import join_spread
from peerloom.operators.outcomes import (
    LEVEL_OF_STATE,
    OPEN,
    OUTCOME_OF_LEVELS,
    prune_to_check_id_ranges,
    check_facts,
    checks_by_id,
    filter_checks,
    reviews,
)
from peerloom.schema import CHECK_STATES
from peerloom.sources.tables import Tables

# Each kind of call is named after its target table.
CALL_KINDS = ("p2p", "verter", "xp")
ATTEMPT_KEY = ["peer", "task"]
SLOT_KEY = ["peer", "task", "checking_peer"]
IS_REVIEW_START = "kind = 'p2p' AND state = 'Start'"

_IS_EVENT = f"time_us IS NOT NULL AND state IN {CHECK_STATES}"


def _filter_matching_checks(tables: Tables, keys_df: DataFrame) -> Tables:
    """Filter the tables to the checks matching a row of `keys_df`, i.e. the few that a batch references."""
    return filter_checks(
        tables,
        lambda checks: join_spread(
            checks, shared(keys_df.distinct()), keys_df.columns, "left_semi"
        ),
    )


def _combine_decisions(
    columns: Sequence[str], decisions: DataFrame, invalid_calls: DataFrame
) -> DataFrame:
    return union_all([decisions, invalid_calls]).selectExpr(
        *columns,
        "coalesce(status, 'invalid') AS status",
        "IF(status = 'accepted', attached_to, NULL) AS attached_to",
    )


def with_known_peers(tables: Tables, calls: DataFrame) -> DataFrame:
    """Add `peers_known`: whether both the checked peer and the reviewer of a call are in `peers`."""
    flagged_calls = calls
    for role in ("peer", "checking_peer"):
        known_peers = tables.peers.selectExpr(
            f"nickname AS {role}", f"true AS has_{role}"
        )
        flagged_calls = join_spread(
            flagged_calls, known_peers, [role], "left", gauge=calls
        )
    return flagged_calls.selectExpr(
        *calls.columns, "(has_peer AND has_checking_peer) IS TRUE AS peers_known"
    )


def with_usable_flag(tables: Tables, calls: DataFrame) -> DataFrame:
    """Add `usable`: whether a review call is complete and references known peers and a known task."""
    return (
        with_known_peers(tables, calls)
        .join(
            tables.tasks.selectExpr("title AS task", "true AS has_task"), "task", "left"
        )
        .selectExpr(
            *calls.columns,
            f"(peers_known AND has_task AND {_IS_EVENT}) IS TRUE AS usable",
        )
    )


def track_review_state(calls: DataFrame, review_id_sql: str) -> DataFrame:
    """Run usable review calls through each slot's Start/verdict state machine.

    Adds `was_open`, `accepted` and `review`, the value of the SQL expression `review_id_sql` at the
    Start that opened an accepted call's review. Whether accepted or not, a Start leaves its slot open
    and a verdict leaves it closed, so acceptance depends only on the previous call.
    """
    calls = shared(calls)
    slot_window = SkewedWindow(calls, SLOT_KEY, ["seq"])
    decisions = slot_window.look_back(
        calls, was_open=latest("state = 'Start'")
    ).selectExpr("*", "(state = 'Start') <> (was_open IS TRUE) AS accepted")
    opened_review_sql = f"IF(accepted AND state = 'Start', {review_id_sql}, NULL)"
    return slot_window.look_back(
        decisions, review=latest(opened_review_sql)
    ).withColumn("review", expr(f"coalesce({opened_review_sql}, review)"))


def decide_review_calls(
    tables: Tables, calls: DataFrame, coded: bool = False
) -> DataFrame:
    """Accept or reject `p2p` calls, each of which has a `new_check_id` to use if it creates a check.

    A Start creates a check unless its slot has one open ('already_open'). A verdict closes the open
    check, or is rejected as 'not_open'. With `coded`, every Start creates a check and a verdict is
    attached to the peer's latest check on the task, or is rejected as 'no_check'. `check_date` is
    the date of the call's check.
    """
    flagged_calls = shared(with_usable_flag(tables, calls))
    usable_calls = flagged_calls.where("usable").selectExpr(
        "*", "struct(new_check_id AS check_id, date) AS check"
    )
    history = _filter_matching_checks(tables, calls.select(*ATTEMPT_KEY))
    timeline = (
        _attach_to_latest_check(history, usable_calls)
        if coded
        else _attach_to_open_review(history, usable_calls)
    )
    decisions = timeline.where("seq IS NOT NULL").selectExpr(
        *calls.columns,
        "status",
        "review.check_id AS attached_to",
        "review.date AS check_date",
    )
    return _combine_decisions(
        [*calls.columns, "check_date"], decisions, flagged_calls.where("NOT usable")
    )


def _attach_to_open_review(history: Tables, usable_calls: DataFrame) -> DataFrame:
    open_reviews = (
        reviews(history)
        .where("start_rows > 0")
        .groupBy(*SLOT_KEY)
        .agg(
            *exprs(
                "struct(max(check_id) AS check_id, max_by(date, check_id) AS date) AS check",
                "max_by(level, check_id) AS level",
            )
        )
        .where(f"level = {OPEN}")
        .selectExpr(*SLOT_KEY, "'Start' AS state", "check")
    )
    status_sql = "CASE WHEN accepted THEN 'accepted' WHEN was_open THEN 'already_open' ELSE 'not_open' END"
    return track_review_state(
        union_all([usable_calls, open_reviews]), "check"
    ).withColumn("status", expr(status_sql))


def _attach_to_latest_check(history: Tables, usable_calls: DataFrame) -> DataFrame:
    latest_checks = history.checks.groupBy(*ATTEMPT_KEY).agg(
        *exprs(
            "struct(max(id) AS check_id, max_by(date, id) AS date) AS check",
            "'Start' AS state",
        )
    )
    opened_check_sql = "IF(state = 'Start', check, NULL)"
    return (
        look_back(
            union_all([usable_calls, latest_checks]),
            ATTEMPT_KEY,
            ["seq"],
            earlier=latest(opened_check_sql),
        )
        .selectExpr("*", f"coalesce({opened_check_sql}, earlier) AS review")
        .selectExpr("*", "IF(review IS NULL, 'no_check', 'accepted') AS status")
    )


def decide_test_calls(
    tables: Tables,
    calls: DataFrame,
    review_calls: DataFrame | None = None,
    coded: bool = False,
) -> DataFrame:
    """Accept or reject `verter` calls based on the stored rows and any earlier decided `review_calls`.

    A call is attached to the check with the latest passed review for its peer and task, or with
    `coded` to the highest check id with a passed review. If there is none, its status is
    'no_passed_review'.
    """
    pass_sort_key = "struct(check_id)" if coded else "struct(date, time_us, check_id)"
    is_valid = expr(f"(peer IS NOT NULL AND task IS NOT NULL AND {_IS_EVENT}) IS TRUE")
    valid_calls = calls.where(is_valid)
    history = _filter_matching_checks(tables, valid_calls.select(*ATTEMPT_KEY))
    stored_passes = (
        history.p2p.where("state = 'Success'")
        .groupBy("check_id")
        .agg(expr("max(time_us) AS time_us"))
        .join(checks_by_id(history), "check_id")
        .groupBy(*ATTEMPT_KEY)
        .agg(expr(f"max({pass_sort_key}) AS pass"))
    )
    timeline_dfs = [valid_calls, stored_passes]
    if review_calls is not None:
        timeline_dfs.append(
            review_calls.where("status = 'accepted' AND state = 'Success'")
            .selectExpr(
                *ATTEMPT_KEY,
                "seq",
                "check_date AS date",
                "time_us",
                "attached_to AS check_id",
            )
            .selectExpr(*ATTEMPT_KEY, "seq", f"{pass_sort_key} AS pass")
        )
    decisions = (
        look_back(
            union_all(timeline_dfs),
            ATTEMPT_KEY,
            ["seq"],
            last_pass=preceding_max("pass"),
        )
        .where("kind IS NOT NULL")
        .selectExpr(
            *calls.columns,
            "IF(last_pass IS NULL, 'no_passed_review', 'accepted') AS status",
            "last_pass.check_id AS attached_to",
        )
    )
    return _combine_decisions(calls.columns, decisions, calls.where(~is_valid))


def get_award_limits(tables: Tables) -> DataFrame:
    """Return the stage levels and `max_xp` of each check on a known task, for validating awards."""
    return (
        check_facts(tables)
        .join(tables.tasks.selectExpr("title AS task", "max_xp"), "task")
        .select("check_id", "p2p_level", "verter_level", "max_xp")
    )


def _award_status_sql(coded: bool) -> str:
    pending_status = "accepted" if coded else "check_pending"
    return f"""
        CASE WHEN max_xp IS NULL THEN 'unknown_check'
             WHEN xp_amount > max_xp THEN 'above_max'
             ELSE CASE {OUTCOME_OF_LEVELS}
                  WHEN 'failure' THEN 'check_failed'
                  WHEN 'pending' THEN '{pending_status}'
                  ELSE 'accepted' END
        END AS status"""


def validate_xp(awards: DataFrame, limits: DataFrame, coded: bool = False) -> DataFrame:
    """Add a `status` to awards: 'accepted' if within the maximum and on a successful check.

    `limits` comes from `get_award_limits`. With `coded`, a check only has to be free of failures.
    """
    return join_spread(awards, limits, ["check_id"], "left").selectExpr(
        *awards.columns, _award_status_sql(coded)
    )


def decide_award_calls(
    tables: Tables,
    calls: DataFrame,
    event_calls: DataFrame | None = None,
    coded: bool = False,
) -> DataFrame:
    """Apply the `validate_xp` rules to `xp` calls, using each check's outcome as of the call.

    That outcome comes from the stored rows and any earlier decided `event_calls`. Checks created by
    those calls are visible to later calls. History reads are pruned to the id ranges around the
    referenced checks.
    """
    is_valid = expr("check_id IS NOT NULL AND xp_amount IS NOT NULL")
    valid_calls = calls.where(is_valid)
    timeline_dfs = [
        valid_calls,
        get_award_limits(
            _filter_matching_checks(
                prune_to_check_id_ranges(tables, valid_calls),
                valid_calls.select("check_id"),
            )
        ),
    ]
    if event_calls is not None:
        timeline_dfs.append(
            event_calls.where("status = 'accepted'")
            .join(tables.tasks.selectExpr("title AS task", "max_xp"), "task", "left")
            .selectExpr(
                "attached_to AS check_id",
                "seq",
                f"IF({IS_REVIEW_START}, max_xp, NULL) AS max_xp",
                f"IF(kind = 'p2p', {LEVEL_OF_STATE}, NULL) AS p2p_level",
                f"IF(kind = 'verter', {LEVEL_OF_STATE}, NULL) AS verter_level",
            )
        )
    running_maxima = {
        name: preceding_max(name) for name in ("p2p_level", "verter_level", "max_xp")
    }
    decisions = (
        look_back(union_all(timeline_dfs), ["check_id"], ["seq"], **running_maxima)
        .where("kind IS NOT NULL")
        .selectExpr(*calls.columns, _award_status_sql(coded), "check_id AS attached_to")
    )
    return _combine_decisions(calls.columns, decisions, calls.where(~is_valid))


def with_check_references(decisions: DataFrame) -> DataFrame:
    """Add a reference to each accepted call's check: `start_seq` if a call created it, else `stored_check_id`."""
    created_checks = decisions.where(
        f"{IS_REVIEW_START} AND status = 'accepted'"
    ).selectExpr("attached_to", "seq AS start_seq")
    return join_spread(decisions, created_checks, ["attached_to"], "left").selectExpr(
        "*", "IF(start_seq IS NULL, attached_to, NULL) AS stored_check_id"
    )
