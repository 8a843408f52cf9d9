"""DuckDB SQL for the row counts of the published reports."""

from peerloom.operators import (
    activity_sql,
    attendance_sql,
    curriculum_sql,
    experience_sql,
    points_sql,
    progress_sql,
    social_sql,
)

_REPORTS = {
    "net_transfers": points_sql.NET_TRANSFERS,
    "points_change": points_sql.POINTS_CHANGE,
    "points_change_from_net": points_sql.POINTS_CHANGE_FROM_NET,
    "earned_xp": experience_sql.EARNED_XP,
    "top_xp_peer": experience_sql.TOP_XP_PEER,
    "most_checked_tasks": activity_sql.MOST_CHECKED_TASKS,
    "birthday_checks": activity_sql.BIRTHDAY_CHECKS,
    "lucky_days": activity_sql.LUCKY_DAYS,
    "finished_block": progress_sql.FINISHED_BLOCK,
    "block_participation": progress_sql.BLOCK_PARTICIPATION,
    "passed_two_not_third": progress_sql.PASSED_TWO_NOT_THIRD,
    "prerequisite_depth": curriculum_sql.PREREQUISITE_DEPTH,
    "recommended_reviewers": social_sql.RECOMMENDED_REVIEWERS,
    "stayed_on_campus": attendance_sql.STAYED_ON_CAMPUS,
    "early_arrivals": attendance_sql.EARLY_ARRIVALS,
    "frequent_leavers": attendance_sql.FREQUENT_LEAVERS,
    "early_entry_share": attendance_sql.EARLY_ENTRY_SHARE,
}

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _REPORTS.items()
)
