"""DuckDB SQL for the rows that a repair deletes or updates."""

from peerloom.operators.calls_sql import VALIDATE_XP

_IS_PASSED = "check_id IN (SELECT check_id FROM p2p WHERE state = 'Success')"
# (table name, valid rows, deduplication key, sort order). The first row per key is kept.
_DEDUP_SPECS = [
    ("p2p", "p2p", "check_id, checking_peer, state, time_us", "id"),
    ("verter", f"(FROM verter WHERE {_IS_PASSED})", "check_id, state, time_us", "id"),
    ("time_tracking", "time_tracking", "peer, date, time_us, state", "id"),
    ("recommendations", "recommendations", "peer, recommended_peer", "id"),
    ("friends", "friends", "list_sort([peer_1, peer_2])", "id"),
    ("xp", "(FROM awards WHERE status = 'accepted')", "check_id", "xp_amount DESC, id"),
    ("transferred_points", "transferred_points", "checking_peer, checked_peer", "id"),
]
_DUPLICATE_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}', id, 'repeated', first(id) OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS kept, NULL
        FROM {relation} QUALIFY kept <> id"""
    for name, relation, partition_by, order_by in _DEDUP_SPECS
)

REPAIR_DATASET = f"""
WITH awards AS ({VALIDATE_XP})
SELECT 'transferred_points' AS table_name, min(id) AS id, 'summed' AS action, NULL::BIGINT AS kept_id,
       sum(points_amount)::BIGINT AS new_points
FROM transferred_points GROUP BY checking_peer, checked_peer HAVING count(*) > 1
UNION ALL SELECT 'verter', id, 'invalid', NULL, NULL FROM verter WHERE NOT {_IS_PASSED}
UNION ALL SELECT 'xp', id, 'invalid', NULL, NULL FROM awards WHERE status <> 'accepted'
UNION ALL {_DUPLICATE_ROWS}
"""
