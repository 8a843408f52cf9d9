"""Streaming views of peer reviews: the points ledger, and the reviews that calls open and close."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peerloom.functions.columns import exprs
from peerloom.functions.scratch import materialize, shared
from peerloom.operators.calls import SLOT_KEY, track_review_state, with_usable_flag
from peerloom.operators.ledger import PAIR_KEY, starts_to_ledger_rows
from peerloom.sources.dataset import ShallowClone, Change, Dataset, upsert_change
from peerloom.sources.tables import Tables
from peerloom.streaming.call_log import (
    CALL_COLUMNS,
    build_log_changes,
    with_affected_calls,
)
from peerloom.streaming.sink import Sink
from peerloom.streaming.totals import ChainedQuery, KeyedTotals

_LEDGER, _REVIEWS = "ledger", "reviews"
_LEDGER_COLUMNS = (
    "checking_peer string, checked_peer string, added long, points_amount long"
)
UNUSABLE_CALLS = "unusable_calls"


def start_ledger(tables: Tables, p2p: DataFrame, sink: Sink) -> ChainedQuery:
    """Maintain a ledger with one row per pair: its stored points plus one for each streamed Start.

    The pairs' totals are keyed state, seeded with the stored ledger. A batch reads only the relevant
    ranges of checks, never scans the ledger, and writes only the pairs that it increments.
    """
    ledger = KeyedTotals(
        sink.dataset, _LEDGER, StructType.fromDDL(_LEDGER_COLUMNS), PAIR_KEY
    )

    def build_changes(starts: DataFrame) -> list[ShallowClone]:
        return ledger.raised_by(
            starts_to_ledger_rows(tables, starts).withColumn("added", lit(1))
        )

    def build_initial_changes() -> list[ShallowClone]:
        return ledger.raised_by(tables.transferred_points.withColumn("added", lit(0)))

    return ledger.run_behind(
        lambda: sink.start(
            p2p.where("state = 'Start'"), build_changes, opening=build_initial_changes
        )
    )


def read_ledger(dataset: Dataset) -> DataFrame:
    return dataset.read(_LEDGER)


def start_p2p_calls(tables: Tables, calls: DataFrame, sink: Sink) -> StreamingQuery:
    """Build reviews and their verdicts from review calls, which may be duplicated or late.

    A late call can change the effect of every later call with the same peer, task and reviewer. The calls
    are therefore logged, and those that a batch can affect are read back and reprocessed.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        flagged_calls = materialize(with_usable_flag(tables, shared(batch.distinct())))
        affected_calls = with_affected_calls(
            sink.dataset, flagged_calls.where("usable")
        )
        return [
            upsert_change(
                _REVIEWS,
                _starts_with_verdicts(affected_calls.select(CALL_COLUMNS)),
                ["start_seq"],
            ),
            *build_log_changes(affected_calls),
            upsert_change(
                UNUSABLE_CALLS,
                flagged_calls.where("NOT usable").drop("usable"),
                ["seq"],
            ),
        ]

    return sink.start(calls.where("kind = 'p2p'"), build_changes)


def _starts_with_verdicts(calls: DataFrame) -> DataFrame:
    """Return one row per Start. A row with `opened` false retracts any review previously published for it."""
    return (
        track_review_state(calls, "seq")
        .where("accepted OR state = 'Start'")
        .groupBy(expr("IF(state = 'Start', seq, review) AS start_seq"), *SLOT_KEY)
        .agg(
            *exprs(
                "min_by(date, seq) AS date",
                "min_by(time_us, seq) AS start_us",
                "max(nullif(state, 'Start')) AS verdict",
                "max(IF(state = 'Start', NULL, seq)) AS verdict_seq",
                "bool_and(accepted) AS opened",
            )
        )
    )


def read_p2p_calls(dataset: Dataset) -> DataFrame:
    return dataset.read(_REVIEWS).where("opened").drop("opened")
