"""Campus attendance reports derived from entry and exit swipes.

For a given peer and day, a *visit* is an entry directly followed by an exit, and a *break* is an exit
directly followed by an entry. Swipes can be missing or duplicated, so some belong to neither.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, unix_date

from peerloom.functions.columns import (
    HOUR_US,
    exprs,
    time_to_microseconds,
    rounded_percent,
)
from peerloom.functions.ordered import latest, look_back, total
from peerloom.functions.scratch import shared
from peerloom.schema import ENTRY, EXIT
from peerloom.sources.tables import Tables

BEFORE_NOON = f"time_us < {12 * HOUR_US}"
_ENDS_VISIT = f"previous_state = {ENTRY} AND state = {EXIT}"
_ENDS_BREAK = f"previous_state = {EXIT} AND state = {ENTRY}"


def entries(tables: Tables) -> DataFrame:
    return tables.time_tracking.where(f"state = {ENTRY}")


def _with_previous_swipe(swipes: DataFrame) -> DataFrame:
    """Add the ID, time and state of the previous swipe for the same peer and day."""
    return look_back(
        swipes,
        ["peer", "date"],
        ["time_us", "id"],
        gauge=swipes,
        previous_id=latest("id"),
        previous_us=latest("time_us"),
        previous_state=latest("state"),
    )


def visits(tables: Tables) -> DataFrame:
    """Return visits of positive duration as half-open intervals [`in_us`, `out_us`)."""
    return (
        _with_previous_swipe(tables.time_tracking)
        .where(f"{_ENDS_VISIT} AND previous_us < time_us")
        .selectExpr("peer", "date", "previous_us AS in_us", "time_us AS out_us")
    )


def campus_breaks(tables: Tables) -> DataFrame:
    """Return one row for each time a peer left campus and re-entered on the same day."""
    return (
        _with_previous_swipe(tables.time_tracking)
        .where(_ENDS_BREAK)
        .selectExpr(
            "previous_id AS exit_id",
            "peer",
            "date",
            "previous_us AS out_us",
            "time_us AS back_us",
            "time_us - previous_us AS duration_us",
        )
    )


def stayed_on_campus(tables: Tables, day: dt.date) -> DataFrame:
    """Return peers who entered on `day` and took no break.

    The final exit does not count as a break, and peers who never swiped out are included.
    """
    return (
        _with_previous_swipe(tables.time_tracking.where(col("date") == day))
        .where(f"state = {ENTRY}")
        .groupBy("peer")
        .agg(expr(f"count_if({_ENDS_BREAK}) AS breaks"))
        .where("breaks = 0")
        .select("peer")
    )


def frequent_leavers(
    tables: Tables, days: int, more_than: int, today: dt.date
) -> DataFrame:
    """Return peers with more than `more_than` breaks in the last `days` days, including `today`."""
    in_date_range = col("date").between(today - dt.timedelta(days - 1), today)
    return (
        campus_breaks(
            tables.including(time_tracking=tables.time_tracking.where(in_date_range))
        )
        .groupBy("peer")
        .agg(expr("count(*) AS breaks"))
        .where(col("breaks") > more_than)
    )


def early_arrivals(tables: Tables, before: dt.time, at_least: int) -> DataFrame:
    """Return peers with `at_least` or more entries before the given time of day.

    Every entry counts, including re-entries on the same morning.
    """
    return (
        entries(tables)
        .where(col("time_us") < time_to_microseconds(before))
        .groupBy("peer")
        .agg(expr("count(*) AS arrivals"))
        .where(col("arrivals") >= at_least)
        .orderBy("peer")
    )


def early_entry_share(tables: Tables) -> DataFrame:
    """Compute the percentage of entries made before noon, grouped by the peer's birth month."""
    per_peer = (
        entries(tables)
        .groupBy(expr("peer AS nickname"))
        .agg(*exprs("count(*) AS entries", f"count_if({BEFORE_NOON}) AS early_entries"))
    )
    return (
        per_peer.join(tables.peers, "nickname")
        .groupBy(expr("month(birthday) AS number"))
        .agg(*exprs("sum(entries) AS entries", "sum(early_entries) AS early_entries"))
        .orderBy("number")
        .select(
            expr("date_format(make_date(2000, number, 1), 'MMMM') AS month"),
            "entries",
            "early_entries",
            rounded_percent("early_entries", "entries").alias("early_pct"),
        )
    )


def daily_attendance(tables: Tables) -> DataFrame:
    """Return the first entry, last exit, visit count and time present per peer and day.

    `unpaired` counts swipes that are not part of a visit, such as duplicates or either end of an
    overnight stay.
    """
    return (
        _with_previous_swipe(tables.time_tracking)
        .groupBy("peer", "date")
        .agg(
            *exprs(
                f"min(time_us) FILTER (WHERE state = {ENTRY}) AS first_in_us",
                f"max(time_us) FILTER (WHERE state = {EXIT}) AS last_out_us",
                f"count_if({_ENDS_VISIT}) AS visits",
                f"sum(IF({_ENDS_VISIT}, time_us - previous_us, 0)) AS present_us",
                f"count(*) - 2 * count_if({_ENDS_VISIT}) AS unpaired",
            )
        )
    )


def campus_occupancy(tables: Tables) -> DataFrame:
    """Return each day's peak occupancy, the time it was first reached, and the distinct visitor count."""
    visit_intervals = shared(visits(tables))
    occupancy_deltas = (
        visit_intervals.selectExpr(
            "date", "stack(2, in_us, 1, out_us, -1) AS (at_us, change)"
        )
        .groupBy("date", "at_us")
        .agg(expr("sum(change) AS change"))
    )
    peaks = (
        look_back(occupancy_deltas, ["date"], ["at_us"], before=total("change"))
        .groupBy("date")
        .agg(
            expr("max(struct(before + change AS present, -at_us AS earliness)) AS top")
        )
        .selectExpr("date", "top.present AS peak", "-top.earliness AS peak_us")
    )
    visitor_counts = visit_intervals.groupBy("date").agg(
        expr("count(DISTINCT peer) AS visitors")
    )
    return peaks.join(visitor_counts, "date")


def attendance_streaks(tables: Tables) -> DataFrame:
    """Return each peer's longest streak of consecutive days on campus, breaking ties by earliest start."""
    # Gaps and islands: a streak's days share an anchor. One row per day keeps window partitions small.
    day_number = row_number().over(Window.partitionBy("peer").orderBy("date"))
    return (
        entries(tables)
        .select("peer", "date")
        .distinct()
        .withColumn("anchor", unix_date("date") - day_number)
        .groupBy("peer", "anchor")
        .agg(
            *exprs(
                "count(*) AS days", "min(date) AS first_day", "max(date) AS last_day"
            )
        )
        .groupBy("peer")
        .agg(
            *exprs(
                "sum(days) AS days_attended",
                "count(*) AS streaks",
                "max(days) AS longest_days",
                "min(struct(-days, first_day, last_day)) AS best",
            )
        )
        .select(
            "peer",
            "days_attended",
            "streaks",
            "longest_days",
            "best.first_day",
            "best.last_day",
        )
    )
