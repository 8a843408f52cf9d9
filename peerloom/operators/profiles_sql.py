"""DuckDB SQL for peer profiles."""

from peerloom.operators.outcomes_sql import FIRST_PASSES
from peerloom.operators.points_sql import POINTS_CHANGE
from peerloom.operators.social_sql import FRIENDSHIPS

PEER_PROFILE = f"""
SELECT nickname AS peer,
    (SELECT count(*) FROM checks c WHERE c.peer = nickname) AS attempts,
    (SELECT count(*) FROM ({FIRST_PASSES}) p WHERE p.peer = nickname) AS tasks_passed,
    (SELECT coalesce(sum(xp_amount), 0)::BIGINT FROM xp JOIN checks c ON c.id = check_id
     WHERE c.peer = nickname) AS xp,
    (SELECT count(DISTINCT check_id) FROM p2p WHERE checking_peer = nickname) AS reviews_given,
    coalesce((SELECT b.points_change FROM ({POINTS_CHANGE}) b WHERE b.peer = nickname), 0) AS points_change,
    (SELECT count(*) FROM ({FRIENDSHIPS}) f WHERE f.peer = nickname AND friend <> f.peer) AS friend_count,
    (SELECT count(DISTINCT r.peer) FROM recommendations r
     WHERE recommended_peer = nickname AND r.peer <> recommended_peer) AS recommended_by,
    (SELECT count(DISTINCT date) FROM time_tracking t WHERE t.peer = nickname AND state = 1) AS campus_days,
    (SELECT max(date) FROM (SELECT peer, date FROM checks UNION ALL SELECT peer, date FROM time_tracking) a
     WHERE a.peer = nickname) AS last_active
FROM peers
"""
