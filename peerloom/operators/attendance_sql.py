"""DuckDB reference queries for the attendance reports, using their default parameters."""

_WITH_NEXT_SWIPE = """
SELECT *, lead(state) OVER day AS next_state, lead(time_us) OVER day AS next_us FROM time_tracking
WINDOW day AS (PARTITION BY peer, date ORDER BY time_us, id)
"""

VISITS = f"""
SELECT peer, date, time_us AS in_us, next_us AS out_us FROM ({_WITH_NEXT_SWIPE}) WHERE state = 1 AND next_state = 2
"""

CAMPUS_BREAKS = f"""
SELECT id AS exit_id, peer, date, time_us AS out_us, next_us AS back_us, next_us - time_us AS duration_us
FROM ({_WITH_NEXT_SWIPE}) WHERE state = 2 AND next_state = 1
"""

STAYED_ON_CAMPUS = f"""
SELECT DISTINCT peer FROM time_tracking ANTI JOIN ({CAMPUS_BREAKS}) USING (peer, date)
WHERE state = 1 AND date = DATE '2023-10-10'
"""

FREQUENT_LEAVERS = f"""
SELECT peer, count(*) AS breaks FROM ({CAMPUS_BREAKS})
WHERE DATE '2024-10-10' - date BETWEEN 0 AND 359 GROUP BY peer HAVING breaks > 2
"""

EARLY_ARRIVALS = """
SELECT peer, count(*) AS arrivals FROM time_tracking
WHERE state = 1 AND time_us < epoch_us(TIME '09:00:00') GROUP BY peer HAVING arrivals >= 1
"""

EARLY_ENTRY_SHARE = """
SELECT monthname(birthday) AS month, count(*) AS entries,
       count(*) FILTER (time_us < epoch_us(TIME '12:00:00')) AS early_entries,
       round(100 * early_entries / entries)::BIGINT AS early_pct
FROM time_tracking JOIN peers ON nickname = peer WHERE state = 1 GROUP BY 1
"""

DAILY_ATTENDANCE = f"""
SELECT peer, date, first_in_us, last_out_us, coalesce(stays, 0) AS visits,
       coalesce(length, 0)::BIGINT AS present_us, swipes - 2 * visits AS unpaired
FROM (SELECT peer, date, min(time_us) FILTER (state = 1) AS first_in_us,
             max(time_us) FILTER (state = 2) AS last_out_us, count(*) AS swipes
      FROM time_tracking GROUP BY ALL)
LEFT JOIN (SELECT peer, date, count(*) AS stays, sum(out_us - in_us) AS length FROM ({VISITS}) GROUP BY ALL)
USING (peer, date)
"""

CAMPUS_OCCUPANCY = f"""
WITH stays AS (FROM ({VISITS}) WHERE out_us > in_us),
arrivals AS (
    SELECT a.date, a.peer, a.in_us, count(*) AS present
    FROM stays a JOIN stays b ON a.date = b.date AND b.in_us <= a.in_us AND a.in_us < b.out_us GROUP BY ALL
)
SELECT date, max(present) AS peak, first(in_us ORDER BY present DESC, in_us) AS peak_us,
       count(DISTINCT peer) AS visitors
FROM arrivals GROUP BY date
"""

ATTENDANCE_STREAKS = """
WITH days AS (SELECT DISTINCT peer, date FROM time_tracking WHERE state = 1),
firsts AS (FROM days a ANTI JOIN days b ON a.peer = b.peer AND b.date = a.date - 1),
lasts AS (FROM days a ANTI JOIN days b ON a.peer = b.peer AND b.date = a.date + 1),
runs AS (
    SELECT f.peer, f.date AS began, min(l.date) AS ended, ended - began + 1 AS length
    FROM firsts f JOIN lasts l ON f.peer = l.peer AND l.date >= f.date GROUP BY 1, 2
)
SELECT peer, sum(length)::BIGINT AS days_attended, count(*) AS streaks, max(length) AS longest_days,
       first(began ORDER BY length DESC, began) AS first_day,
       first(ended ORDER BY length DESC, began) AS last_day
FROM runs GROUP BY peer
"""
