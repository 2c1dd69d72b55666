"""Streaming aggregations that never drop late data. Their state is kept in Spark's state store."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    when,
    window,
)

from cardvigil.functions.columns import is_approved, is_declined
from cardvigil.functions.instants import to_interval_string, utc_date
from cardvigil.operators.deduplication import first_deliveries
from cardvigil.operators.validation import (
    UNREADABLE,
    is_rejected,
    valid_transactions,
    validate_transactions,
)
from cardvigil.primitives.execution import materialize
from cardvigil.sources.store import Transaction
from cardvigil.streaming.feed import PartitionMarks, by_partition
from cardvigil.streaming.job import StateSize, StreamJob
from cardvigil.streaming.steps import Step

REJECT_RATES = "reject_rates"
DAILY_TOTALS = "daily_totals"
HEAVY_HITTERS = "heavy_hitters"

# A frequent-items sketch with N counters overestimates a count by at most 3.5 / N of the total.
_SKETCH_COUNTERS = 10_000
_SKETCH_ERROR = 3.5 / _SKETCH_COUNTERS


def reject_rate_job(
    feed: DataFrame,
    length: timedelta = timedelta(minutes=15),
    step: timedelta = timedelta(minutes=5),
    alarm_rate: float = 0.15,
    min_messages: int = 20,
) -> StreamJob:
    """Build a job that maintains the message reject rate per sliding window, with an `alarm` flag."""
    reject_rate = col("rejected") / col("messages")
    rates_df = (
        validate_transactions(feed)
        .groupBy(
            window("record_ts", to_interval_string(length), to_interval_string(step))
        )
        .agg(
            count("*").alias("messages"),
            count_if(is_rejected()).alias("rejected"),
            count_if(col("reason") == UNREADABLE).alias("unreadable"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "messages",
            "rejected",
            "unreadable",
            reject_rate.alias("reject_rate"),
            ((col("messages") >= min_messages) & (reject_rate > alarm_rate)).alias(
                "alarm"
            ),
        )
    )

    def upsert_rates(batch: Step, txn: Transaction) -> None:
        txn.upsert(REJECT_RATES, batch.rows, ["window_start"])

    return StreamJob(rates_df, upsert_rates, "update", StateSize.SMALL)


def daily_totals_job(feed: DataFrame) -> StreamJob:
    """Build a job that maintains totals per merchant, UTC payment date and currency.

    Only a transaction's first delivery counts, no matter how late a duplicate arrives. Deduplication
    needs an aggregation because `dropDuplicates` keeps an arbitrary duplicate within a micro-batch.
    """
    group_keys = ["merchant_id", "event_day", "currency"]
    valid_df = valid_transactions(validate_transactions(feed)).withColumn(
        "event_day", utc_date("event_ts")
    )
    metrics = {
        "approved": is_approved().cast("bigint"),
        "declined": is_declined().cast("bigint"),
        "approved_amount": when(is_approved(), col("amount")).otherwise(0.0),
    }

    def upsert_totals(batch: Step, txn: Transaction) -> None:
        # A duplicate makes Spark re-emit the first delivery, so skip offsets that were already counted.
        counted_offsets = PartitionMarks(txn, "counted_offsets")
        is_new = coalesce(
            col("log_offset") > by_partition(counted_offsets.before), lit(True)
        )
        new_df = materialize(batch.rows.filter(is_new))
        counted_offsets.advance_to_max(new_df, col("log_offset"))

        increments_df = new_df.select(
            *group_keys, *(value.alias(name) for name, value in metrics.items())
        )
        days = [
            row[0]
            for row in new_df.select(col("event_day").cast("string"))
            .distinct()
            .collect()
        ]
        existing_df = txn.read(DAILY_TOTALS, days, matching=new_df.select(group_keys))
        grouped = (
            increments_df
            if existing_df is None
            else increments_df.unionByName(existing_df)
        ).groupBy(group_keys)
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in metrics))
        txn.upsert(DAILY_TOTALS, totals_df, group_keys, by=col("event_day"))

    return StreamJob(
        first_deliveries(valid_df, *group_keys, "status", "amount"),
        upsert_totals,
        "update",
        StateSize.LARGE,
    )


def heavy_hitters_job(feed: DataFrame, share: float = 0.005) -> StreamJob:
    """Build a job that tracks the cards and merchants accounting for more than `share` of valid messages.

    The only state is one frequent-items sketch per kind, whose size does not grow with the feed.
    Counts are approximate, so cards and merchants just below the threshold may also be included.
    """
    if share <= 2 * _SKETCH_ERROR:
        raise ValueError(f"share must be above {2 * _SKETCH_ERROR}")
    subjects = stack(
        lit(2), lit("card"), "card_id", lit("merchant"), "merchant_id"
    ).alias("kind", "subject_id")
    max_items = math.ceil(1 / (share - _SKETCH_ERROR))
    top_k = call_function(
        "approx_top_k", "subject_id", lit(max_items), lit(_SKETCH_COUNTERS)
    )
    heavy_hitters_df = (
        valid_transactions(validate_transactions(feed))
        .select(subjects)
        .groupBy("kind")
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select("kind", inline("top").alias("subject_id", "approx_count"), "total")
        .filter(col("approx_count") > share * col("total"))
    )

    def overwrite_heavy_hitters(batch: Step, txn: Transaction) -> None:
        txn.replace(HEAVY_HITTERS, batch.rows)

    return StreamJob(
        heavy_hitters_df, overwrite_heavy_hitters, "complete", StateSize.SMALL
    )
