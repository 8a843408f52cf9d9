"""Run a streaming job until all available data is processed, and return its output table.

Without an `inbox`, a job backfills from the source's historical data. With one, it streams the Parquet
files in `inbox/NAME` for each input table NAME. Runs on the same target are incremental: backfill once,
then run with the inbox to ingest new data. To run a job continuously, call its
`start_*` function in `peerloom.streaming` with a `Sink` that has a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from peerloom.functions.concurrency import map_concurrently
from peerloom.sources.dataset import Dataset, Source, open_tables
from peerloom.sources.streams import stream_table
from peerloom.streaming import campus, checks, deliveries, inserts, reviews, school
from peerloom.streaming.sink import Sink


def _open_streams_and_sink(
    spark: SparkSession,
    source: str,
    target: str | None,
    inbox: str | None,
    *followed: str
) -> tuple[list[DataFrame], Sink]:
    """Return an input stream for each table in `followed`, and the job's sink."""
    history = Dataset(spark, source)
    dataset = Dataset.at(spark, target)
    backfill_dir = dataset.folder.resolve("backfill")
    return map_concurrently(
        spark, lambda table: stream_table(history, table, backfill_dir, inbox), followed
    ), Sink(dataset)


def go_live(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    checked: bool = False,
) -> DataFrame:
    """Backfill the tables and ledger, update them incrementally, and return each peer's standing.

    The first run on a target writes the historical data. Every run then ingests new checks, reviews, tests
    and awards from `inbox`, which defaults to the target's `inbox` directory. If `checked`, rows with a missing
    value, an invalid state, a duplicate key or a foreign key violation are quarantined in `rejected_rows`.
    """
    sink = Sink(Dataset.at(spark, target))
    input_stream = school.read_arrivals(
        spark, inbox or sink.dataset.folder.resolve("inbox")
    )
    school.start_school(
        open_tables(spark, source), input_stream, sink, checked
    ).awaitTermination()
    return school.read_standings(sink.dataset)


def stream_ledger(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the points ledger as review rows arrive."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "p2p")
    reviews.start_ledger(open_tables(spark, source), *streams, sink).awaitTermination()
    return reviews.read_ledger(sink.dataset)


def stream_p2p_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Build reviews and their verdicts from review calls, handling duplicate and late-arriving calls."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "check_calls")
    reviews.start_p2p_calls(
        open_tables(spark, source), *streams, sink
    ).awaitTermination()
    return reviews.read_p2p_calls(sink.dataset)


def stream_xp_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Validate incoming XP awards and route them to accepted or rejected."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "xp")
    checks.start_xp_gate(open_tables(spark, source), *streams, sink).awaitTermination()
    return checks.read_xp_gate(sink.dataset)


def stream_check_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each check's outcome as review and test rows arrive."""
    streams, sink = _open_streams_and_sink(
        spark, source, target, inbox, "p2p", "verter"
    )
    checks.start_check_outcomes(
        open_tables(spark, source), *streams, sink
    ).awaitTermination()
    return checks.read_check_outcomes(sink.dataset)


def stream_most_checked_tasks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each day's most frequently checked tasks as checks arrive."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "checks")
    checks.start_most_checked_tasks(*streams, sink).awaitTermination()
    return checks.read_most_checked_tasks(sink.dataset)


def stream_campus_presence(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track which peers are on campus as swipes arrive."""
    streams, sink = _open_streams_and_sink(
        spark, source, target, inbox, "time_tracking"
    )
    campus.start_campus_presence(*streams, sink).awaitTermination()
    return campus.read_campus_presence(sink.dataset)


def stream_gate_traffic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count entries, exits and distinct arrivals per hour as swipes arrive."""
    streams, sink = _open_streams_and_sink(
        spark, source, target, inbox, "time_tracking"
    )
    campus.start_gate_traffic(*streams, sink).awaitTermination()
    return campus.read_gate_traffic(sink.dataset)


def stream_import_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load records from incoming files into typed staging tables."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "import_lines")
    deliveries.start_import_files(*streams, sink).awaitTermination()
    return deliveries.read_import_files(sink.dataset)


def stream_checked_inserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Enforce not-null, state, primary key and foreign key constraints on incoming rows for all ten tables."""
    streams, sink = _open_streams_and_sink(spark, source, target, inbox, "legacy_rows")
    inserts.start_checked_inserts(*streams, sink).awaitTermination()
    return inserts.read_checked_inserts(sink.dataset)
