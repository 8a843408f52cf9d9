"""An append-only log of a stream's usable review calls, laid out so a batch can skip most unaffected calls.

A verdict always closes its slot, so calls up to it cannot affect later ones. Each call is therefore logged with
`until`, the highest incoming `seq` that it is relevant to: the `seq` of the slot's next verdict for a Start, and
its own for a verdict. A batch uses Parquet statistics to skip rows whose `until` precedes its own calls, so it
reads back only as far as its late calls require, regardless of the log's size.

A Start with no verdict by the end of its batch can stay relevant indefinitely. It is *carried*: stored in a separate
table that is filtered by bucket only. Large batches leave few such calls, and small batches touch few buckets. Logged
rows are immutable, so a verdict inherits the `until` of the logged Starts that it follows, and is carried if they
are. This guarantees that no batch reads a Start without the verdict that closed it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from peerloom.functions.columns import union_all
from peerloom.functions.ordered import latest, look_back
from peerloom.functions.scratch import materialize, shared
from peerloom.functions.skew import join_spread
from peerloom.operators.calls import SLOT_KEY
from peerloom.sources.dataset import Change, Dataset, append_change
from peerloom.streaming.narrowing import BucketLowerBounds, add_bucket_column

SETTLED_CALLS = "settled_calls"
CARRIED_CALLS = "carried_calls"
CALL_COLUMNS = ["seq", *SLOT_KEY, "state", "date", "time_us"]
_MAX_SEQ = 2**63 - 1


def with_affected_calls(dataset: Dataset, batch: DataFrame) -> DataFrame:
    """Return the deduplicated union of `batch` and the logged calls that it can affect.

    In each slot, those are the calls after the last verdict that precedes the slot's earliest call in `batch`.
    `until` is null for a call that is not logged yet, and `next_verdict` is the `seq` of the slot's next verdict.
    """
    calls = batch.select(CALL_COLUMNS).withColumn("until", lit(None).cast("long"))
    if dataset.has(SETTLED_CALLS):
        calls = calls.unionByName(
            _filter_after_last_verdict(read_relevant_calls(dataset, batch), batch)
        )
    calls = (
        calls.groupBy(*CALL_COLUMNS)
        .agg(expr("max(until) AS until"))
        .withColumn("backwards", expr("~seq"))
    )
    verdict_seq = latest("IF(state = 'Start', NULL, seq)")
    return materialize(
        look_back(
            shared(calls), SLOT_KEY, ["backwards"], next_verdict=verdict_seq
        ).drop("backwards")
    )


def read_relevant_calls(dataset: Dataset, batch: DataFrame) -> DataFrame:
    """Read a superset of the logged calls relevant to `batch`, including each Start's next verdict."""
    bounds = BucketLowerBounds(batch, SLOT_KEY, "seq")
    settled = dataset.read(SETTLED_CALLS).where(bounds.since("until"))
    carried = (
        dataset.read(CARRIED_CALLS)
        .where(bounds.buckets())
        .withColumn("until", lit(_MAX_SEQ))
    )
    return union_all([settled, carried]).select(*CALL_COLUMNS, "until")


def build_log_changes(calls: DataFrame) -> list[Change]:
    """Build the changes that append the new calls from `with_affected_calls` to the log."""
    logged_starts = calls.where("state = 'Start' AND until IS NOT NULL")
    inherited_until = logged_starts.groupBy(expr("next_verdict AS seq")).agg(
        expr("max(until) AS taken_over")
    )
    until_expr = f"IF(state = 'Start', coalesce(next_verdict, {_MAX_SEQ}), greatest(seq, taken_over)) AS until"
    new_calls = (
        calls.where("until IS NULL")
        .join(inherited_until, "seq", "left")
        .selectExpr(*CALL_COLUMNS, until_expr)
    )
    is_carried = col("until") == _MAX_SEQ
    return [
        append_change(
            SETTLED_CALLS, add_bucket_column(new_calls.where(~is_carried), SLOT_KEY)
        ),
        append_change(
            CARRIED_CALLS,
            add_bucket_column(new_calls.where(is_carried).drop("until"), SLOT_KEY),
        ),
    ]


def _filter_after_last_verdict(log: DataFrame, batch: DataFrame) -> DataFrame:
    min_seqs = batch.groupBy(*SLOT_KEY).agg(expr("min(seq) AS earliest"))
    matched = shared(join_spread(log, min_seqs, SLOT_KEY))
    cutoffs = (
        matched.where("state <> 'Start' AND seq < earliest")
        .groupBy(*SLOT_KEY)
        .agg(expr("max(seq) AS closed"))
    )
    return (
        join_spread(matched, cutoffs, SLOT_KEY, "left")
        .where("closed IS NULL OR seq > closed")
        .select(log.columns)
    )
