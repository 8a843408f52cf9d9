"""DuckDB SQL for the social graph reports, using their default parameters."""

from peerloom.operators.attendance_sql import VISITS
from peerloom.operators.outcomes_sql import FIRST_PASSES

FRIENDSHIPS = """
SELECT DISTINCT unnest([peer_1, peer_2]) AS peer, unnest([peer_2, peer_1]) AS friend FROM friends
"""

_KNOWN_PEER_FRIENDSHIPS = f"""
FROM ({FRIENDSHIPS}) WHERE peer IN (SELECT nickname FROM peers) AND friend IN (SELECT nickname FROM peers)
"""

RECOMMENDED_REVIEWERS = f"""
SELECT f.peer, recommended_peer, count(DISTINCT friend) AS votes
FROM ({FRIENDSHIPS}) f JOIN recommendations r ON r.peer = friend AND recommended_peer <> f.peer
GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY f.peer ORDER BY votes DESC, recommended_peer) = 1
"""

FRIENDS_TIME_TOGETHER = f"""
WITH stays AS ({VISITS})
SELECT peer1, peer2, count(DISTINCT date) AS days_together, sum(length)::BIGINT AS together_us
FROM (SELECT f.peer AS peer1, friend AS peer2, a.date,
             least(a.out_us, b.out_us) - greatest(a.in_us, b.in_us) AS length
      FROM ({FRIENDSHIPS}) f JOIN stays a ON a.peer = f.peer
      JOIN stays b ON b.peer = friend AND b.date = a.date)
WHERE peer1 < peer2 AND length > 0 GROUP BY ALL
"""

FRIEND_CIRCLES = f"""
WITH RECURSIVE links AS ({_KNOWN_PEER_FRIENDSHIPS}),
reach(peer, origin) AS (
    SELECT nickname, nickname FROM peers WHERE nickname NOT IN (SELECT peer FROM links WHERE friend < peer)
    UNION
    SELECT friend, origin FROM reach JOIN links USING (peer) WHERE origin < friend
)
SELECT peer, min(origin) AS circle, count(*) OVER (PARTITION BY min(origin)) AS circle_size
FROM reach GROUP BY peer
"""

NEAREST_HELPER = f"""
WITH RECURSIVE links AS ({_KNOWN_PEER_FRIENDSHIPS}),
nearest(peer, helper, hops) USING KEY (peer) AS (
    SELECT peer, peer, 0 FROM ({FIRST_PASSES}) WHERE task = 'G10_capstone'
    UNION ALL
    SELECT friend, min(helper), min(hops) + 1 FROM nearest JOIN links USING (peer)
    WHERE friend NOT IN (SELECT peer FROM recurring.nearest) GROUP BY friend
)
SELECT nickname AS peer, helper, hops FROM peers LEFT JOIN nearest ON nearest.peer = nickname
"""
