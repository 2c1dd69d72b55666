"""The streaming monitor, which turns the raw feed into dead letters, card alerts and merchant statistics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from cardvigil.functions.columns import union_all
from cardvigil.jobs.compaction import compact
from cardvigil.jobs.outputs import ALERT_COUNTS, count_written_alerts, namespace_folder
from cardvigil.operators.alerts import get_flagged_payments
from cardvigil.operators.amounts import big_ticket_alerts
from cardvigil.operators.cards import CARD_RULE_FIELDS
from cardvigil.operators.directory import decode_merchants
from cardvigil.operators.merchants import merchant_health
from cardvigil.operators.messages import (
    AMOUNT_ALERTS,
    DEAD_LETTERS,
    MERCHANT_STATISTICS,
    OUTPUT_DAY,
    OUTPUTS,
    TRAVEL_ALERTS,
    VELOCITY_ALERTS,
    Output,
)
from cardvigil.operators.travel import impossible_travel_alerts
from cardvigil.operators.validation import dead_letters, validate_transactions
from cardvigil.operators.velocity import velocity_alerts
from cardvigil.primitives.execution import run_concurrently, materialize
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ORIGIN_COLUMNS, TRANSACTION_KEY
from cardvigil.sources.landing import announced_offsets
from cardvigil.sources.store import Store, Transaction
from cardvigil.sources.tables import read_messages
from cardvigil.streaming.directory import DIRECTORY, apply_directory_changes
from cardvigil.streaming.feed import FeedBatch
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.rules import (
    card_history,
    card_totals,
    closed_bursts,
    closed_merchant_windows,
)
from cardvigil.streaming.steps import Step

MAX_UNCOMPACTED_FOLDERS = 200


@dataclass(frozen=True)
class _Branch:
    """A pipeline branch that reads `fields` from the validated feed and produces one DataFrame per output."""

    fields: Sequence[str]
    outputs: Sequence[Output]
    results: Callable[[FeedBatch], Sequence[DataFrame]]


def monitor_job(
    feed: DataFrame,
    changelog: DataFrame | None = None,
    outputs: Sequence[Output] = OUTPUTS,
    rules: Rules = DEFAULT_RULES,
    announced: Callable[[], Mapping[int, int]] = dict,
    partitions: int = 0,
) -> StreamJob:
    """Build a job that appends `outputs` as keyed JSON messages and updates the alert counts.

    Args:
        feed: Stream of raw transaction messages.
        changelog: Stream of merchant messages. Each micro-batch applies them before processing
            the feed, so the merchant directory is loaded first and then kept up to date.
        outputs: The outputs to write. Rules that contribute to none of them are skipped.
        rules: The rule thresholds.
        announced: Called before each commit to get offsets that exist but may not have been delivered.
        partitions: Number of log partitions that must each have a valid message before any window closes.

    No window closes ahead of a partition that is known to have unread messages, either in a later step
    of the same micro-batch or at an announced offset.
    """
    branches = [
        branch
        for branch in _BRANCHES
        if any(output in outputs for output in branch.outputs)
    ]
    fields = dict.fromkeys(field for branch in branches for field in branch.fields)
    stream_df = validate_transactions(feed).select(*ORIGIN_COLUMNS, "reason", *fields)
    if changelog is not None:
        stream_df = union_all(
            [
                stream_df,
                decode_merchants(changelog).select(struct("*").alias("merchant")),
            ]
        )

    def write_branch(branch: _Branch, batch: FeedBatch) -> None:
        for output, df in zip(branch.outputs, branch.results(batch)):
            if output in outputs:
                batch.changes.append(output.name, output.encode(df), by=col(OUTPUT_DAY))

    def process_step(step: Step, txn: Transaction) -> None:
        df = step.rows
        if changelog is not None:
            merchants_df = df.select("merchant.*").filter(isnotnull("state"))
            if merchants_df.count():
                apply_directory_changes(merchants_df, txn)
        feed_step = replace(step, rows=df.filter(isnotnull("log_offset")))
        batch = FeedBatch(feed_step, txn, rules, announced(), partitions)
        run_concurrently(
            df.sparkSession,
            (partial(write_branch, branch, batch) for branch in branches),
        )
        txn.replace(
            ALERT_COUNTS, count_written_alerts(txn, outputs, txn.read(ALERT_COUNTS))
        )

    if TRAVEL_ALERTS in outputs or AMOUNT_ALERTS in outputs:
        return StreamJob.with_totals(stream_df, process_step, card_totals(feed))
    return StreamJob(stream_df, process_step, reread=True)


def start_monitor(
    spark: SparkSession,
    source: str,
    merchants: str,
    target: str,
    namespace: str,
    progress: str,
    *,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
    step_rows: int | None = None,
    partitions: int = 0,
    after_commit: Callable[[Store], None] | None = None,
) -> StreamingQuery:
    """Start or resume the full monitor on the stored logs or landing folders `source` and `merchants`.

    Partitions and their end offsets are discovered from the pending data and announced offsets in `source`.
    See `monitor_job` and `StreamJob.start` for the other arguments.
    """

    def on_commit(store: Store) -> None:
        if after_commit is not None:
            after_commit(store)
        compact_if_needed(store)

    feed, changelog = (
        read_messages(spark, path, streaming=True) for path in (source, merchants)
    )
    job = monitor_job(
        feed,
        changelog,
        OUTPUTS,
        rules,
        partial(announced_offsets, spark, source),
        partitions,
    )
    return job.start(
        namespace_folder(target, namespace), progress, interval, on_commit, step_rows
    )


def compact_if_needed(store: Store) -> None:
    """Compact the outputs once any has at least `MAX_UNCOMPACTED_FOLDERS` more folders than daily partitions."""
    by_output = (store.folders_by_part(output.name).values() for output in OUTPUTS)
    if any(
        sum(len(folders) - 1 for folders in partitions) >= MAX_UNCOMPACTED_FOLDERS
        for partitions in by_output
    ):
        compact(store)


def _build_velocity_outputs(batch: FeedBatch) -> list[DataFrame]:
    return [velocity_alerts(closed_bursts(batch), batch.rules)]


def _build_card_outputs(batch: FeedBatch) -> list[DataFrame]:
    flagged_df = materialize(get_flagged_payments(card_history(batch), batch.rules))
    return [
        rule(flagged_df, batch.rules, time="timestamp")
        for rule in (impossible_travel_alerts, big_ticket_alerts)
    ]


def _build_merchant_outputs(batch: FeedBatch) -> list[DataFrame]:
    return [
        merchant_health(
            closed_merchant_windows(batch), batch.changes.read(DIRECTORY), batch.rules
        )
    ]


def _build_dead_letter_outputs(batch: FeedBatch) -> list[DataFrame]:
    return [dead_letters(batch.checked)]


_BRANCHES = (
    _Branch(TRANSACTION_KEY, [VELOCITY_ALERTS], _build_velocity_outputs),
    _Branch(CARD_RULE_FIELDS, [TRAVEL_ALERTS, AMOUNT_ALERTS], _build_card_outputs),
    _Branch(
        ["merchant_id", "amount", "status"],
        [MERCHANT_STATISTICS],
        _build_merchant_outputs,
    ),
    _Branch(["msg_key", "raw"], [DEAD_LETTERS], _build_dead_letter_outputs),
)
