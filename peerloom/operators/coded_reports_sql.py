"""DuckDB SQL queries for the coded reports, with their default parameters inlined."""

from peerloom.operators.curriculum_sql import TASK_BLOCKS
from peerloom.operators.progress_sql import BLOCKS_STARTED
from peerloom.operators.social_sql import FRIENDSHIPS

_CHECKS = "(SELECT id AS check_id, peer, task, date FROM checks)"

NET_TRANSFERS_CODED = """
SELECT id, reverse_id, peer1, peer2, there::BIGINT - coalesce(back, 0) AS points_amount
FROM transferred_points AS ledger(id, peer1, peer2, there)
LEFT JOIN transferred_points AS mirror(reverse_id, peer2, peer1, back) USING (peer1, peer2)
"""

EARNED_XP_CODED = f"""
SELECT id AS award_id, peer, task, xp_amount AS xp FROM {_CHECKS} JOIN xp USING (check_id)
WHERE peer IN (SELECT nickname FROM peers)
"""

STAYED_ON_CAMPUS_CODED = """
SELECT peer FROM time_tracking GROUP BY peer HAVING max(state) FILTER (date = DATE '2023-10-10') = 1
"""

FINISHED_BLOCK_CODED = f"""
SELECT review.id AS p2p_id, test.id AS verter_id, peer, date AS day
FROM {_CHECKS} JOIN p2p review USING (check_id) JOIN verter test USING (check_id, state)
WHERE state = 'Success' AND task = (SELECT max(title) FROM ({TASK_BLOCKS}) WHERE block = 'G')
"""

RECOMMENDED_REVIEWERS_CODED = f"""
SELECT f.peer, recommended_peer, count(*) AS votes
FROM ({FRIENDSHIPS}) f JOIN recommendations r ON r.peer = friend AND recommended_peer <> f.peer GROUP BY ALL
"""

BLOCK_PARTICIPATION_CODED = f"""
WITH begun AS ({BLOCKS_STARTED}),
counted AS (SELECT *, if((SELECT bool_or(one) FROM begun), one, two) AS counts FROM begun)
SELECT round(avg(100 * one::INT))::BIGINT AS block1_pct,
       round(avg(100 * (counts AND two)::INT))::BIGINT AS block2_pct,
       round(avg(100 * counts::INT))::BIGINT AS both_pct, 100 - both_pct AS neither_pct
FROM counted HAVING bool_or(counts)
"""

BIRTHDAY_CHECKS_CODED = f"""
SELECT 100 * count(DISTINCT peer) FILTER (state = 'Success') // (SELECT count(*) FROM peers) AS success_pct,
       100 * count(DISTINCT peer) FILTER (state = 'Failure') // (SELECT count(*) FROM peers) AS failure_pct
FROM {_CHECKS} JOIN p2p USING (check_id) JOIN peers ON nickname = peer
WHERE strftime(date, '%m-%d') = strftime(birthday, '%m-%d') HAVING count(*) > 0
"""

PASSED_TWO_NOT_THIRD_CODED = f"""
SELECT peer FROM {_CHECKS} SEMI JOIN xp USING (check_id) GROUP BY peer
HAVING list_has_all(list(task), ['G3_text_tools', 'NET1_sockets'])
   AND NOT list_contains(list(task), 'DB1_flat_store')
"""

LUCKY_DAYS_CODED = f"""
SELECT date AS day, count(*) AS hits
FROM {_CHECKS} JOIN p2p USING (check_id) JOIN xp USING (check_id) JOIN tasks ON title = task
WHERE state = 'Success' AND 10 * xp_amount::BIGINT >= 8 * max_xp::BIGINT GROUP BY date HAVING hits >= 2
"""

EARLY_ARRIVALS_CODED = """
SELECT peer, count(*) FILTER (time_us < epoch_us(TIME '09:00:00')) AS swipes FROM time_tracking
GROUP BY peer HAVING swipes >= 1
"""

FREQUENT_LEAVERS_CODED = """
SELECT DISTINCT peer, count(*) AS exits FROM time_tracking
WHERE state = 2 AND DATE '2024-10-10' - date < 360 GROUP BY peer, date HAVING exits >= 2
"""

EARLY_ENTRY_SHARE_CODED = """
SELECT strftime(date, '%Y-%m') AS month, count(*) AS swipes,
       count(*) FILTER (time_us < epoch_us(TIME '12:00:00')) AS early_swipes,
       round(100 * early_swipes / swipes)::BIGINT AS early_pct
FROM time_tracking JOIN peers ON nickname = peer AND month(birthday) = month(date) GROUP BY 1
"""
