"""DuckDB SQL queries for the review points reports, using their default parameters."""

from peerloom.operators.coded_reports_sql import NET_TRANSFERS_CODED

_PAIR_TOTALS = """
SELECT checking_peer, checked_peer, sum(points_amount)::BIGINT AS points FROM transferred_points GROUP BY ALL
"""

NET_TRANSFERS = f"""
WITH pairs AS (
    SELECT checking_peer AS peer1, checked_peer AS peer2 FROM transferred_points
    QUALIFY id = min(id) OVER (PARTITION BY list_sort([checking_peer, checked_peer]))
)
SELECT peer1, peer2, there.points - coalesce(back.points, 0) AS points_amount
FROM pairs
JOIN ({_PAIR_TOTALS}) there ON (there.checking_peer, there.checked_peer) = (peer1, peer2)
LEFT JOIN ({_PAIR_TOTALS}) back ON (back.checking_peer, back.checked_peer) = (peer2, peer1)
"""

POINTS_CHANGE = """
SELECT peer, sum(sign * points_amount::BIGINT)::BIGINT AS points_change
FROM (SELECT unnest([checking_peer, checked_peer]) AS peer, unnest([1, -1]) AS sign, points_amount
      FROM transferred_points)
GROUP BY peer
"""

POINTS_CHANGE_FROM_NET = f"""
SELECT peer, sum(sign * points_amount)::BIGINT AS points_change
FROM (SELECT unnest([peer1, peer2]) AS peer, unnest([1, -1]) AS sign, points_amount
      FROM ({NET_TRANSFERS_CODED}) WHERE peer1 <> peer2 AND points_amount >= 0)
GROUP BY peer
"""

POINTS_BALANCE_HISTORY = """
WITH days AS (
    SELECT person AS peer, date, count(*) FILTER (earns) AS earned, count(*) FILTER (NOT earns) AS paid
    FROM (SELECT unnest([checking_peer, peer]) AS person, unnest([true, false]) AS earns, date
          FROM p2p JOIN checks ON checks.id = check_id WHERE state = 'Start')
    GROUP BY ALL
)
SELECT *, sum(earned - paid) OVER (PARTITION BY peer ORDER BY date)::BIGINT AS balance FROM days
"""

REVIEW_RINGS = f"""
WITH pays AS (
    SELECT checked_peer AS payer, checking_peer AS payee, points FROM ({_PAIR_TOTALS})
    WHERE points >= 3 AND payer <> payee
)
SELECT a.payer AS peer1, b.payer AS peer2, c.payer AS peer3, least(a.points, b.points, c.points) AS points
FROM pays a JOIN pays b ON b.payer = a.payee JOIN pays c ON c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
"""
