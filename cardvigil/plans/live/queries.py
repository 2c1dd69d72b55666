"""Queries that replay the stored tables through a streaming job and return its committed output.

Results are independent of micro-batch boundaries, so most queries stream the tables in place as a
single micro-batch. Queries that track changes over time split the input into several batches.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardvigil.functions.columns import create_literal_df, union_all
from cardvigil.jobs.compaction import compact, compact_outputs, get_output_file_stats
from cardvigil.jobs.snapshots import snapshot_cards
from cardvigil.operators.messages import (
    AMOUNT_ALERTS,
    DEAD_LETTERS,
    MERCHANT_STATISTICS,
    RULE_OUTPUTS,
    TRAVEL_ALERTS,
    VELOCITY_ALERTS,
    Output,
)
from cardvigil.plans.live.runs import (
    deliver_and_restart,
    run_in_deliveries,
    run_to_completion,
)
from cardvigil.plans.targets import NAMESPACE, create_scratch_target
from cardvigil.sources.landing import (
    LandingFolder,
    split_log,
    end_offsets,
    compute_split_offsets,
)
from cardvigil.sources.store import Store
from cardvigil.sources.tables import (
    FEED,
    MERCHANT_LOG,
    read_feed,
    read_fraud_reports,
    read_merchant_log,
    read_payments,
)
from cardvigil.streaming import aggregates, ingest, reports, sessions, warm_start
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.monitor import monitor_job, start_monitor

DELIVERY_COUNT = 3
CATCH_UP_STEPS = 5

# Maps each catch-up report column to the output it counts.
_PROGRESS_COLUMNS = {
    "dead_letters": DEAD_LETTERS,
    "travel_alerts": TRAVEL_ALERTS,
    "big_tickets": AMOUNT_ALERTS,
    "velocity_alerts": VELOCITY_ALERTS,
    "merchant_windows": MERCHANT_STATISTICS,
}


def fraud_monitor_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored feed in five micro-batches and report the committed row counts after each."""
    progress_rows = []

    def record_progress(store: Store) -> None:
        if store.notes["messages"]:
            outputs = (
                store.read(output.name).select(lit(name))
                for name, output in _PROGRESS_COLUMNS.items()
            )
            counts = dict(
                union_all(df.toDF("column") for df in outputs)
                .groupBy("column")
                .count()
                .collect()
            )
            totals = (counts.get(name, 0) for name in _PROGRESS_COLUMNS)
            progress_rows.append(
                (len(progress_rows) + 1, store.notes["messages"], *totals)
            )

    _run_monitor(spark, data_dir, CATCH_UP_STEPS, record_progress)
    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in ("messages", *_PROGRESS_COLUMNS)
    )
    return create_literal_df(spark, progress_rows, f"step int, {count_columns_ddl}")


def compact_monitor_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the monitor's outputs during and after its run, then count messages and files per output and day."""

    def compact_midway(store: Store) -> None:
        if store.version == CATCH_UP_STEPS // 2:
            compact(store)
            store.remove_replaced()

    target = _run_monitor(spark, data_dir, CATCH_UP_STEPS, compact_midway)
    return get_output_file_stats(
        compact_outputs(spark, target, NAMESPACE, remove_replaced=True)
    )


def ingest_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the streaming feed into transactions and dead letters, and return the dead letters."""
    return (
        _run_on_feed(spark, data_dir, ingest.ingest_job)
        .read(ingest.DEAD_LETTERS_TABLE)
        .drop("record_ts")
    )


def deduplicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streaming feed by dropping IDs already seen in the last ten minutes."""
    return _run_on_feed(spark, data_dir, ingest.deduplicate_job).read(
        ingest.UNIQUE_TRANSACTIONS
    )


def warm_start_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's travel and amount alerts, with card state initialized from the payment history."""
    target = create_scratch_target(spark)
    warm_start.load_card_snapshot(
        snapshot_cards(read_payments(spark, data_dir), create_scratch_target(spark)),
        target,
    )
    job = warm_start.card_alerts_job(read_feed(spark, data_dir, streaming=True))
    return run_to_completion(job, target).read(warm_start.CARD_ALERTS)


def reject_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate per 15-minute sliding window and flag unusually high rates."""
    return _run_on_feed(spark, data_dir, aggregates.reject_rate_job).read(
        aggregates.REJECT_RATES
    )


def merchant_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per merchant and currency, counting each transaction once regardless of lateness."""
    feed_batches = _split_into_deliveries(read_feed(spark, data_dir))
    return run_in_deliveries(aggregates.daily_totals_job, feed_batches).read(
        aggregates.DAILY_TOTALS
    )


def heavy_hitters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and merchants that account for more than 0.5% of the streaming feed."""
    return _run_on_feed(spark, data_dir, aggregates.heavy_hitters_job).read(
        aggregates.HEAVY_HITTERS
    )


def card_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card sessions with five or more transactions, using a two-minute session gap."""
    return sessions.sustained_sessions(
        _run_on_feed(spark, data_dir, sessions.card_sessions_job)
    )


def report_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fraud report and payment streams, and return each match with its reporting delay."""
    streams = (
        read(spark, data_dir, streaming=True)
        for read in (read_payments, read_fraud_reports)
    )
    return run_to_completion(reports.report_matching_job(*streams)).read(
        reports.MATCHES
    )


def _split_into_deliveries(log_df: DataFrame) -> list[DataFrame]:
    return split_log(log_df, compute_split_offsets(log_df, DELIVERY_COUNT))


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    batch_count: int = 1,
    after_commit: Callable[[Store], None] | None = None,
) -> str:
    """Run the full monitor over the stored logs in `batch_count` micro-batches and return its target path."""
    rows_per_batch = (
        None
        if batch_count == 1
        else max(1, math.ceil(read_feed(spark, data_dir).count() / batch_count))
    )
    target = create_scratch_target(spark)
    monitor_args = (
        f"{data_dir}/{FEED}",
        f"{data_dir}/{MERCHANT_LOG}",
        target,
        NAMESPACE,
        create_scratch_target(spark),
    )
    start_monitor(
        spark, *monitor_args, step_rows=rows_per_batch, after_commit=after_commit
    ).awaitTermination()
    return target


def _run_on_feed(
    spark: SparkSession, data_dir: str, job_factory: Callable[[DataFrame], StreamJob]
) -> Store:
    return run_to_completion(job_factory(read_feed(spark, data_dir, streaming=True)))
