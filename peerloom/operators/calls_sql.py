"""DuckDB SQL queries for call statuses."""

from peerloom.operators.outcomes_sql import CHECK_OUTCOMES, REVIEWS

# Common table expressions: the deduplicated calls, and the valid review and test calls.
CALLS = """
calls AS (SELECT DISTINCT * FROM check_calls),
events AS (FROM calls WHERE time_us IS NOT NULL AND state IN ('Start', 'Success', 'Failure')),
review_calls AS (
    FROM events WHERE kind = 'p2p' AND task IN (SELECT title FROM tasks)
    AND peer IN (SELECT nickname FROM peers) AND checking_peer IN (SELECT nickname FROM peers)
),
test_calls AS (FROM events WHERE kind = 'verter' AND peer IS NOT NULL AND task IS NOT NULL)"""

# Group each slot's calls into cycles that end with a verdict. A cycle's first Start opens its review.
_DECIDED_REVIEWS = f"""{CALLS},
still_open AS (
    FROM (FROM ({REVIEWS}) WHERE start_us IS NOT NULL
          QUALIFY check_id = max(check_id) OVER (PARTITION BY peer, task, checking_peer))
    WHERE end_us IS NULL
), cycles AS (
    SELECT *, count(*) FILTER (state <> 'Start') OVER (
        PARTITION BY peer, task, checking_peer ORDER BY seq NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cycle
    FROM (SELECT seq, peer, task, checking_peer, state, date, time_us, NULL AS stored_id FROM review_calls
          UNION ALL SELECT NULL, peer, task, checking_peer, 'Start', date, NULL, check_id FROM still_open)
), decided_reviews AS (
    SELECT seq, peer, task, state, time_us,
           CASE WHEN first(state) OVER same <> 'Start' THEN 'not_open'
                WHEN state = 'Start' AND row_number() OVER same > 1 THEN 'already_open'
                ELSE 'accepted' END AS status,
           if(status = 'accepted', first(stored_id) OVER same, NULL) AS stored_check_id,
           if(status = 'accepted', first(seq) OVER same, NULL) AS start_seq,
           first(date) OVER same AS check_date
    FROM cycles WINDOW same AS (PARTITION BY peer, task, checking_peer, cycle ORDER BY seq NULLS FIRST)
)"""

ADD_P2P_EVENTS = f"""
WITH {_DECIDED_REVIEWS}
SELECT seq, coalesce(status, 'invalid') AS status, stored_check_id, start_seq
FROM calls LEFT JOIN decided_reviews USING (seq) WHERE kind = 'p2p'
"""

ADD_P2P_EVENTS_CODED = f"""
WITH {CALLS}, decided AS (
    SELECT seq,
           (SELECT max(s.seq) FROM review_calls s
            WHERE s.peer = c.peer AND s.task = c.task AND s.state = 'Start' AND s.seq <= c.seq) AS start_seq,
           (SELECT max(id) FROM checks s WHERE s.peer = c.peer AND s.task = c.task) AS newest
    FROM review_calls c
)
SELECT calls.seq,
       CASE WHEN decided.seq IS NULL THEN 'invalid' WHEN coalesce(start_seq, newest) IS NULL THEN 'no_check'
            ELSE 'accepted' END AS status,
       if(start_seq IS NULL, newest, NULL) AS stored_check_id, start_seq
FROM calls LEFT JOIN decided ON decided.seq = calls.seq WHERE kind = 'p2p'
"""

_STORED_PASSES = """
SELECT peer, task, date, time_us, check_id FROM p2p JOIN checks ON checks.id = check_id WHERE state = 'Success'
"""


def _test_statuses_sql(order_by: str) -> str:
    return f"""
    WITH {CALLS}, decided AS (
        SELECT seq, first(p.check_id ORDER BY {order_by}) AS chosen
        FROM test_calls LEFT JOIN ({_STORED_PASSES}) p USING (peer, task) GROUP BY seq
    )
    SELECT calls.seq,
           CASE WHEN decided.seq IS NULL THEN 'invalid' WHEN chosen IS NULL THEN 'no_passed_review'
                ELSE 'accepted' END AS status,
           chosen AS check_id
    FROM calls LEFT JOIN decided ON decided.seq = calls.seq WHERE kind = 'verter'
    """


ADD_VERTER_EVENTS = _test_statuses_sql("p.date DESC, p.time_us DESC, p.check_id DESC")
ADD_VERTER_EVENTS_CODED = _test_statuses_sql("p.check_id DESC")


def _award_statuses_sql(awards_relation: str, pending_status: str) -> str:
    return f"""
    SELECT a.*, CASE WHEN a.check_id IS NULL OR a.xp_amount IS NULL THEN 'invalid'
                     WHEN title IS NULL THEN 'unknown_check' WHEN a.xp_amount > max_xp THEN 'above_max'
                     WHEN outcome = 'failure' THEN 'check_failed' WHEN outcome = 'pending' THEN '{pending_status}'
                     ELSE 'accepted' END AS status
    FROM {awards_relation} a LEFT JOIN ({CHECK_OUTCOMES}) o ON o.check_id = a.check_id LEFT JOIN tasks ON title = o.task
    """


_AWARD_CALLS = (
    "(SELECT DISTINCT seq, check_id, xp_amount FROM check_calls WHERE kind = 'xp')"
)
ADD_XP_AWARDS = _award_statuses_sql(_AWARD_CALLS, "check_pending")
ADD_XP_AWARDS_CODED = _award_statuses_sql(_AWARD_CALLS, "accepted")
VALIDATE_XP = _award_statuses_sql("xp", "check_pending")
VALIDATE_XP_CODED = _award_statuses_sql("xp", "accepted")

REPLAY_CALLS = f"""
WITH {_DECIDED_REVIEWS},
passes AS (
    SELECT peer, task, date, time_us, check_id AS stored_check_id, NULL AS start_seq, NULL AS since
    FROM ({_STORED_PASSES})
    UNION ALL SELECT peer, task, check_date, time_us, stored_check_id, start_seq, seq
    FROM decided_reviews WHERE status = 'accepted' AND state = 'Success'
), decided_tests AS (
    SELECT seq, state, if(p.peer IS NULL, 'no_passed_review', 'accepted') AS status, stored_check_id, start_seq
    FROM test_calls c LEFT JOIN passes p ON p.peer = c.peer AND p.task = c.task AND (since > seq) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY seq ORDER BY p.date DESC, p.time_us DESC, start_seq DESC NULLS LAST, stored_check_id DESC
    ) = 1
), stage_rows AS (
    SELECT 'p2p' AS stage, check_id, state, NULL AS since FROM p2p
    UNION ALL SELECT 'verter', check_id, state, NULL FROM verter
    UNION ALL SELECT 'p2p', stored_check_id, state, seq FROM decided_reviews
    UNION ALL SELECT 'verter', stored_check_id, state, seq FROM decided_tests
), decided_awards AS (
    SELECT seq, a.check_id, CASE
        WHEN max(max_xp) IS NULL THEN 'unknown_check' WHEN max(xp_amount) > max(max_xp) THEN 'above_max'
        WHEN bool_or(r.state = 'Failure') THEN 'check_failed'
        WHEN bool_or(stage = 'p2p' AND r.state = 'Success')
             AND bool_or(r.state = 'Success') FILTER (stage = 'verter') IS NOT FALSE THEN 'accepted'
        ELSE 'check_pending' END AS status
    FROM calls a LEFT JOIN checks c ON c.id = a.check_id LEFT JOIN tasks ON title = c.task
    LEFT JOIN stage_rows r ON r.check_id = a.check_id AND (since > seq) IS NOT TRUE
    WHERE kind = 'xp' AND a.check_id IS NOT NULL AND xp_amount IS NOT NULL GROUP BY 1, 2
)
SELECT seq, kind, coalesce(status, 'invalid') AS status, stored_check_id, start_seq
FROM calls LEFT JOIN (
    SELECT seq, status, stored_check_id, start_seq FROM decided_reviews
    UNION ALL SELECT seq, status, stored_check_id, start_seq FROM decided_tests
    UNION ALL SELECT seq, status, if(status = 'accepted', check_id, NULL), NULL FROM decided_awards
) USING (seq)
"""
