"""Streaming views of campus presence and gate traffic, built from `time_tracking` rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from peerloom.functions.columns import HOUR_US, exprs, union_all
from peerloom.functions.scratch import materialize, shared
from peerloom.schema import ENTRY, EXIT
from peerloom.sources.dataset import Change, Dataset, append_change, upsert_change
from peerloom.streaming.sink import Sink

_PRESENCE = "campus_presence"
_TRAFFIC = "gate_traffic"
_ARRIVALS = "hourly_arrivals"
_IS_SWIPE = f"state IN ({ENTRY}, {EXIT})"


def start_campus_presence(swipes: DataFrame, sink: Sink) -> StreamingQuery:
    """Track each peer's latest swipe by event time, so late data never overwrites a newer swipe."""
    presence = (
        swipes.where(_IS_SWIPE)
        .groupBy("peer")
        .agg(
            *exprs(
                "max(struct(date, time_us, id, state)) AS latest", "count(*) AS swipes"
            )
        )
        .selectExpr(
            "peer",
            f"latest.state = {ENTRY} AS on_campus",
            "latest.date AS last_date",
            "latest.time_us AS last_us",
            "swipes",
        )
    )
    return sink.start(
        presence,
        lambda updates: [upsert_change(_PRESENCE, updates, ["peer"])],
        "update",
    )


def read_campus_presence(dataset: Dataset) -> DataFrame:
    return dataset.read(_PRESENCE)


def start_gate_traffic(swipes: DataFrame, sink: Sink) -> StreamingQuery:
    """Count entries, exits and distinct arriving peers per hour.

    Arrivals are deduplicated against a table, of which a batch reads only its own date range. This avoids
    holding a set of visitors per hour, and a shared badge's swipes are pre-aggregated before the shuffle.
    """
    dataset, hour_key = sink.dataset, ["date", "hour"]

    def build_changes(batch: DataFrame) -> list[Change]:
        peer_counts = materialize(
            batch.groupBy(*hour_key, "peer").agg(
                *exprs(
                    f"count_if(state = {ENTRY}) AS entries",
                    f"count_if(state = {EXIT}) AS exits",
                )
            )
        )
        counts = [peer_counts]
        arrivals = peer_counts.where("entries > 0").select(*hour_key, "peer")
        if dataset.has(_TRAFFIC):
            date_filter = col("date").between(
                *peer_counts.selectExpr("min(date)", "max(date)").first()
            )
            arrivals = shared(
                arrivals.join(
                    dataset.read(_ARRIVALS).where(date_filter),
                    arrivals.columns,
                    "left_anti",
                )
            )
            counts.append(dataset.read(_TRAFFIC).where(date_filter))
        sum_exprs = [
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("entries", "exits", "peers_in")
        ]
        traffic = (
            union_all([*counts, arrivals.withColumn("peers_in", lit(1))])
            .groupBy(*hour_key)
            .agg(*exprs(*sum_exprs, "count(peer) > 0 AS changed"))
            .where("changed")
            .drop("changed")
        )
        return [
            upsert_change(_TRAFFIC, traffic, hour_key),
            append_change(_ARRIVALS, arrivals),
        ]

    swipes_with_hour = swipes.where(_IS_SWIPE).withColumn(
        "hour", expr(f"int(time_us div {HOUR_US})")
    )
    return sink.start(swipes_with_hour, build_changes)


def read_gate_traffic(dataset: Dataset) -> DataFrame:
    return dataset.read(_TRAFFIC)
