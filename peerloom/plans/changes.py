"""Jobs that apply the call log, `check_calls`, to the stored tables.

Updated tables are published to `target` atomically with the calls that changed them. Reruns skip
those calls and an interrupted run publishes nothing, so each call is applied exactly once.
Pass the source as the target to update a dataset in place. `call_log` is a Parquet file or
directory that overrides the source's call log. With `strict`, any rejected call raises an error
and nothing is published.

A call may arrive late, after calls with a higher `seq` were applied. Calls for the same peer and task
are then reprocessed with it, and their rows are corrected. Retained rows keep their ids.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from peerloom.functions.columns import union_all
from peerloom.functions.ordered import number_rows
from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.operators import calls as rules
from peerloom.operators import late_calls, ledger
from peerloom.schema import CHECK_STATES, FEED_TABLES, STORED_TABLES
from peerloom.sources.dataset import (
    Change,
    Dataset,
    append_change,
    open_tables,
    replace_change,
    upsert_change,
)
from peerloom.sources.tables import Tables

ACCEPTED_CALLS = "accepted_calls"
REJECTED_CALLS = "rejected_calls"
PAID_CALLS = "paid_calls"
_LEDGER = "transferred_points"
_DISTURBED = "disturbed_attempts"
JOURNALS_WITH_NAMES = (ACCEPTED_CALLS, REJECTED_CALLS, _DISTURBED)


class RejectedCallsError(ValueError):
    """Raised when a batch applied with `strict` contains a rejected call."""


def _read_journals(dataset: Dataset, *names: str) -> list[DataFrame]:
    return [dataset.read(name) for name in names if dataset.has(name)]


def _filter_new_calls(calls: DataFrame, journals: list[DataFrame]) -> DataFrame:
    return calls.join(union_all(journals), "seq", "left_anti") if journals else calls


def _get_max_ids(dataset: Dataset, table_names: Collection[str]) -> dict[str, int]:
    """Return the maximum id in use for each table. New ids must be greater."""
    ids = [dataset.read(name).selectExpr(f"id AS {name}") for name in table_names]
    if "checks" in table_names:
        # Include foreign keys so that a new check never reuses an id referenced by orphaned rows.
        ids += [
            log.selectExpr("check_id AS checks")
            for log in _read_journals(dataset, *rules.CALL_KINDS)
        ]
    return (
        union_all(ids)
        .selectExpr(*[f"coalesce(max({name}), 0) AS {name}" for name in table_names])
        .first()
        .asDict()
    )


def _new_id(max_id: int) -> Column:
    """Generate an unused id by adding the call's `step`, its row number in the batch, to `max_id`."""
    return col("step") + max_id


def _reopen_affected_calls(
    dataset: Dataset, new_calls: DataFrame, kind_filter: Column
) -> tuple[DataFrame | None, list[Change]]:
    """Return any processed calls that late `new_calls` may affect, and the change logging the affected attempts."""
    if not dataset.has(ACCEPTED_CALLS):
        return None, []
    tables = dataset.tables()
    journal = union_all(_read_journals(dataset, ACCEPTED_CALLS, REJECTED_CALLS))
    previous_attempts = dataset.read(_DISTURBED) if dataset.has(_DISTURBED) else None
    attempts = materialize(
        late_calls.disturbed_attempts(
            tables, new_calls, journal, kind_filter, previous_attempts
        )
    )
    if attempts.isEmpty():
        return None, []
    return materialize(late_calls.calls_to_reopen(tables, journal, attempts)), [
        append_change(_DISTURBED, attempts)
    ]


def _decide_calls(
    tables: Tables,
    batch: DataFrame,
    max_ids: Mapping[str, int],
    generated_ids: DataFrame | None,
    coded: bool,
) -> DataFrame:
    """Accept or reject calls for each kind in `max_ids`, in order. Each kind sees the results of earlier kinds.

    During validation, the check of a reopened Start gets a temporary new id so that all checks sort by
    `seq`. Its original id is restored afterwards.
    """
    decided = id_mapping = None
    if "earlier_check" in batch.columns:
        id_mapping = batch.select("earlier_check", _new_id(max_ids["checks"])).dropna()

    def union_with_decided(df: DataFrame) -> DataFrame:
        return (
            materialize(df)
            if decided is None
            else union_all([decided, materialize(df)])
        )

    if "p2p" in max_ids:
        calls = batch.where("kind = 'p2p'").withColumn(
            "new_check_id", _new_id(max_ids["checks"])
        )
        decided = union_with_decided(rules.decide_review_calls(tables, calls, coded))
    if "verter" in max_ids:
        decided = union_with_decided(
            rules.decide_test_calls(
                tables, batch.where("kind = 'verter'"), decided, coded
            )
        )
    if "xp" in max_ids:
        calls = batch.where("kind = 'xp'").withColumn("named_check", col("check_id"))
        if "p2p" in max_ids:
            calls = _resolve_award_check_ids(
                calls, max_ids["checks"], generated_ids, id_mapping
            )
        awards = rules.decide_award_calls(tables, calls, decided, coded)
        decided = union_with_decided(awards.withColumn("check_id", col("named_check")))
    if id_mapping is not None:
        restored = join_spread(
            decided, id_mapping.toDF("kept_id", "attached_to"), ["attached_to"], "left"
        )
        decided = materialize(
            restored.withColumn("attached_to", coalesce("kept_id", "attached_to"))
        )
    invalid_calls = batch.where(f"kind NOT IN {rules.CALL_KINDS}").withColumn(
        "status", lit("invalid")
    )
    return union_all([decided, invalid_calls])


def _resolve_award_check_ids(
    awards: DataFrame,
    max_id: int,
    generated_ids: DataFrame | None,
    id_mapping: DataFrame | None,
) -> DataFrame:
    """Set each award's `check_id` to the join key used to look up its check.

    A log's producer cannot know the ids of the checks created from that log: those above `max_id`,
    and the `generated_ids` from a previous run over the same log. An award that accidentally references
    one is assigned its own new id instead, which matches no check.
    """
    is_collision = col("check_id") > max_id
    check_id = col("check_id")
    if generated_ids is not None:
        awards = join_spread(
            awards,
            generated_ids.withColumn("unknowable", lit(True)),
            ["check_id"],
            "left",
        )
        is_collision |= col("unknowable") & col("arrived")
    if id_mapping is not None:
        awards = join_spread(
            awards, id_mapping.toDF("check_id", "for_now"), ["check_id"], "left"
        )
        check_id = coalesce("for_now", "check_id")
    return awards.withColumn(
        "check_id", when(is_collision, _new_id(max_id)).otherwise(check_id)
    )


def _plan_ledger_update(
    dataset: Dataset,
    events: DataFrame,
    max_id: int,
    coded: bool,
    rejected: DataFrame | None = None,
) -> tuple[DataFrame, list[Change]]:
    """Return the ledger with unpaid review events applied, and the changes that persist it.

    A payment for a Start that is now `rejected` is credited to the Start that superseded it.
    """
    unpaid_events = events = _filter_new_calls(
        events, _read_journals(dataset, PAID_CALLS)
    )
    retracted_keys = None
    if rejected is not None:
        superseded = rejected.where("earlier_check IS NOT NULL").withColumn(
            "state", lit(ledger.WITHDRAWN)
        )
        events = unpaid_events.unionByName(superseded)
        retracted_keys = superseded.select("seq")
    merged = ledger.apply_point_transfers(
        dataset.read(_LEDGER), events.withColumn("new_id", _new_id(max_id)), coded
    )
    changed = merged.where("action <> 'unchanged'").select(
        STORED_TABLES[_LEDGER].columns
    )
    return merged, [
        upsert_change(_LEDGER, changed, ["id"]),
        append_change(PAID_CALLS, unpaid_events.select("seq"), retracted_keys),
    ]


def _exclude_ids(tables: Tables, ids: Mapping[str, DataFrame]) -> Tables:
    def filter_table(name: str) -> DataFrame:
        return (
            tables[name].join(ids[name], "id", "left_anti")
            if name in ids
            else tables[name]
        )

    return Tables(open_table=filter_table)


def apply_calls(
    dataset: Dataset,
    calls: DataFrame,
    kind: str | None = None,
    coded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Apply unprocessed calls, optionally filtered by `kind`, and publish the dataset.

    Returns the dataset's calls of that kind, from this run and earlier ones, with their `status`
    and `attached_to`. With `strict`, any rejected new call raises an error and nothing is published.
    """
    kinds = {kind} if kind else set(rules.CALL_KINDS)
    kind_filter = col("kind") == kind if kind else lit(True)
    deduplicated = (
        calls.where(kind_filter)
        .dropDuplicates(["seq"])
        .withColumn("arrived", lit(True))
    )
    batch = materialize(
        _filter_new_calls(
            deduplicated, _read_journals(dataset, ACCEPTED_CALLS, REJECTED_CALLS)
        )
    )

    # Test and award calls are independent of others of their kind, so alone they need no late-arrival handling.
    reopened, changes = (
        _reopen_affected_calls(dataset, batch, kind_filter)
        if "p2p" in kinds
        else (None, [])
    )
    retracted_ids, generated_ids = {}, None
    if reopened is not None:
        kinds |= {row.kind for row in reopened.select("kind").distinct().collect()}
        batch = union_all([batch, reopened])
        retracted_ids = late_calls.get_retracted_ids(reopened)
    if kind is None and dataset.has(ACCEPTED_CALLS):
        applied_starts = (
            dataset.read(ACCEPTED_CALLS)
            .where(rules.IS_REVIEW_START)
            .join(deduplicated, "seq", "left_semi")
        )
        generated_ids = applied_starts.selectExpr("attached_to AS check_id")

    max_ids = _get_max_ids(
        dataset, kinds | ({"checks", _LEDGER} if "p2p" in kinds else set())
    )
    batch = number_rows(batch, ["seq"], "step")
    decided = _decide_calls(
        _exclude_ids(dataset.tables(), retracted_ids),
        batch,
        max_ids,
        generated_ids,
        coded,
    )
    if strict and (
        first_rejected := decided.where("arrived AND status <> 'accepted'")
        .orderBy("seq")
        .first()
    ):
        raise RejectedCallsError(
            f"Call {first_rejected.seq} was rejected as {first_rejected.status}"
        )
    dataset.publish(
        *_build_changes(dataset, decided, max_ids, reopened, coded), *changes
    )
    return union_all(_read_journals(dataset, ACCEPTED_CALLS, REJECTED_CALLS)).where(
        kind_filter
    )


def _build_changes(
    dataset: Dataset,
    decided: DataFrame,
    max_ids: Mapping[str, int],
    reopened: DataFrame | None,
    coded: bool,
) -> list[Change]:
    """Build the table, ledger and journal changes for the `decided` calls, replacing rows from `reopened` calls."""
    kinds = [kind for kind in rules.CALL_KINDS if kind in max_ids]
    row_id = coalesce(
        *[when(col("kind") == kind, _new_id(max_ids[kind])) for kind in kinds]
    )
    retracted_keys = {}
    if reopened is not None:
        row_id = coalesce("earlier_row", row_id)
        journal_keys = dict.fromkeys(
            [ACCEPTED_CALLS, REJECTED_CALLS], reopened.select("seq")
        )
        retracted_keys = late_calls.get_retracted_ids(reopened) | journal_keys
    decided = decided.withColumn("row_id", when(col("status") == "accepted", row_id))
    accepted = decided.where("status = 'accepted'")
    rejected = decided.where("status <> 'accepted'")

    journal_columns = [
        *FEED_TABLES["check_calls"].columns,
        "status",
        "attached_to",
        "row_id",
    ]
    event_rows = accepted.withColumns(
        {"id": col("row_id"), "check_id": col("attached_to")}
    )
    inserts = {
        kind: event_rows.where(col("kind") == kind).select(STORED_TABLES[kind].columns)
        for kind in kinds
    }
    inserts |= {
        ACCEPTED_CALLS: accepted.select(journal_columns),
        REJECTED_CALLS: rejected.select(journal_columns),
    }
    ledger_changes = []
    if "p2p" in kinds:
        starts = accepted.where(rules.IS_REVIEW_START).withColumn(
            "id", col("attached_to")
        )
        inserts["checks"] = starts.select(STORED_TABLES["checks"].columns)
        retraction_candidates = None if reopened is None else rejected
        _, ledger_changes = _plan_ledger_update(
            dataset,
            accepted.where("kind = 'p2p'"),
            max_ids[_LEDGER],
            coded,
            retraction_candidates,
        )
    return [
        *ledger_changes,
        *(
            append_change(table, rows, retracted_keys.get(table))
            for table, rows in inserts.items()
        ),
    ]


def read_call_log(call_log: str | None, spark: SparkSession, source: str) -> DataFrame:
    """Read the calls at `call_log`, defaulting to the `check_calls` table in `source`."""
    if call_log is None:
        return open_tables(spark, source).check_calls
    return spark.read.schema(FEED_TABLES["check_calls"].schema).parquet(call_log)


def _apply_call_log(
    spark: SparkSession,
    source: str,
    target: str | None,
    call_log: str | None,
    **options,
) -> DataFrame:
    return apply_calls(
        Dataset.branch(spark, source, target),
        read_call_log(call_log, spark, source),
        **options,
    )


def replay_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    call_log: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply review, test and award calls in order, and return each call's status and check."""
    decided = _apply_call_log(spark, source, target, call_log, strict=strict)
    return rules.with_check_references(decided).select(
        "seq", "kind", "status", "stored_check_id", "start_seq"
    )


def add_p2p_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    call_log: str | None = None,
    coded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Record review starts and verdicts: create checks, add review rows and transfer points to reviewers."""
    decided = _apply_call_log(
        spark, source, target, call_log, kind="p2p", coded=coded, strict=strict
    )
    return rules.with_check_references(decided).select(
        "seq", "status", "stored_check_id", "start_seq"
    )


def add_verter_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    call_log: str | None = None,
    coded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Record automated test events, linking each to the check with the latest passed review."""
    decided = _apply_call_log(
        spark, source, target, call_log, kind="verter", coded=coded, strict=strict
    )
    return decided.selectExpr("seq", "status", "attached_to AS check_id")


def add_xp_awards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    call_log: str | None = None,
    coded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Store XP awards that are within their task's maximum and reference a successful check."""
    decided = _apply_call_log(
        spark, source, target, call_log, kind="xp", coded=coded, strict=strict
    )
    return decided.select("seq", "check_id", "xp_amount", "status")


def apply_point_transfers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    call_log: str | None = None,
    coded: bool = False,
) -> DataFrame:
    """Transfer one point per review start between known peers, and return the merged ledger."""
    dataset = Dataset.branch(spark, source, target)
    tables = dataset.tables()
    state_filter = f"state IN {CHECK_STATES}" if coded else "state = 'Start'"
    calls = (
        read_call_log(call_log, spark, source)
        .where(f"kind = 'p2p' AND {state_filter}")
        .select("seq", "checking_peer", "peer", "state")
        .dropDuplicates(["seq"])
    )
    events = rules.with_known_peers(tables, number_rows(calls, ["seq"], "step")).where(
        "peers_known"
    )
    merged, changes = _plan_ledger_update(
        dataset, events, _get_max_ids(dataset, [_LEDGER])[_LEDGER], coded
    )
    dataset.publish(*changes)
    return merged.select(*ledger.PAIR_KEY, "stored_id", "points_amount", "action")


def rebuild_ledger(
    spark: SparkSession, source: str, target: str | None = None, coded: bool = False
) -> DataFrame:
    """Recompute the ledger from the review log and overwrite it."""
    dataset = Dataset.branch(spark, source, target)
    rebuilt = materialize(ledger.rebuild_ledger(dataset.tables(), coded))
    dataset.publish(
        replace_change(_LEDGER, rebuilt.select(STORED_TABLES[_LEDGER].columns))
    )
    return rebuilt.drop("id")


def add_p2p_events_coded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record review events, linking each verdict to the peer's latest check for the task."""
    return add_p2p_events(spark, source, target, coded=True)


def add_verter_events_coded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record automated test events, linking each to the highest check id with a passed review."""
    return add_verter_events(spark, source, target, coded=True)


def add_xp_awards_coded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store XP awards that are within their task's maximum and reference a check that has not failed."""
    return add_xp_awards(spark, source, target, coded=True)


def apply_point_transfers_coded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Transfer points for review starts; a verdict also inserts a missing peer pair with one point."""
    return apply_point_transfers(spark, source, target, coded=True)


def rebuild_ledger_coded(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ledger with one point per verdict row."""
    return rebuild_ledger(spark, source, target, coded=True)
