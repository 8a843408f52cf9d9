"""DuckDB SQL for the peer review reports."""

from peerloom.operators.attendance_sql import VISITS
from peerloom.operators.outcomes_sql import REVIEWS
from peerloom.operators.social_sql import FRIENDSHIPS

REVIEWER_SCORECARD = f"""
SELECT checking_peer, count(*) AS reviews, count(*) FILTER (result = 'passed') AS passed,
       count(*) FILTER (result = 'failed') AS failed, count(*) FILTER (result = 'unfinished') AS unfinished,
       count(DISTINCT peer) AS peers_reviewed,
       count(*) FILTER (result = 'passed' AND test_failed) AS overruled,
       median(end_us - start_us) FILTER (end_us >= start_us) / 1e6 AS median_seconds
FROM (SELECT *, check_id IN (SELECT check_id FROM verter WHERE state = 'Failure') AS test_failed
      FROM ({REVIEWS}))
GROUP BY checking_peer
"""

OVERLAPPING_REVIEWS = f"""
WITH timed AS (FROM ({REVIEWS}) WHERE end_us > start_us)
SELECT a.check_id, checking_peer, date, a.start_us, a.end_us, count(*) AS overlap_count
FROM timed a JOIN timed b USING (checking_peer, date)
WHERE a.check_id <> b.check_id AND a.start_us < b.end_us AND b.start_us < a.end_us
GROUP BY ALL
"""

OFF_CAMPUS_REVIEWS = f"""
WITH stays AS ({VISITS})
FROM (SELECT check_id, checking_peer, peer, date, start_us,
             EXISTS (FROM stays s WHERE s.peer = r.peer AND s.date = r.date
                     AND in_us <= start_us AND start_us < out_us) AS peer_present,
             EXISTS (FROM stays s WHERE s.peer = r.checking_peer AND s.date = r.date
                     AND in_us <= start_us AND start_us < out_us) AS reviewer_present
      FROM ({REVIEWS}) r WHERE start_us IS NOT NULL)
WHERE NOT (peer_present AND reviewer_present)
"""

FRIEND_REVIEW_BIAS = f"""
SELECT checking_peer, count(friend) AS friend_reviews, count(*) - count(friend) AS other_reviews,
       avg((result = 'passed')::INT) FILTER (friend IS NOT NULL) AS friend_pass_rate,
       avg((result = 'passed')::INT) FILTER (friend IS NULL) AS other_pass_rate
FROM ({REVIEWS}) r LEFT JOIN ({FRIENDSHIPS}) f ON f.peer = r.peer AND friend = checking_peer
WHERE result <> 'unfinished' AND r.peer <> checking_peer
GROUP BY checking_peer HAVING friend_reviews > 0 AND other_reviews > 0
"""
