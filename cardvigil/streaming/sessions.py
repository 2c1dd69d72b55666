"""Streaming sessionization by card. Late rows can extend or merge sessions at any time.

Spark's `session_window` can neither count distinct values on a stream nor retract a session once a
late row has merged it with another. Instead, each batch merges its rows with the stored sessions of the same
cards. The state store tracks when each card first and last used an id, which nearly always determines whether
the id is new to its session. Only ambiguous sessions are recounted, from the hourly partitions they span.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    stack,
    when,
)

from cardvigil.functions.columns import union_all
from cardvigil.functions.instants import DAY, HOUR, add_interval, window_index
from cardvigil.operators.validation import valid_transactions, validate_transactions
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Max, Min
from cardvigil.primitives.sessions import bucket_spans, with_session_start
from cardvigil.primitives.skew import salted_join
from cardvigil.sources.store import Store, Transaction
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.steps import Step
from cardvigil.streaming.totals import RunningTotalsSpec

SESSIONS = "sessions"
SEEN_IDS = "state.sightings"

_SESSION_KEY = ["card_id", "session_start", "session_end"]
_SEEN_ID_KEY = ["card_id", "counter", "id"]
# Maps each session counter to the column whose distinct values it counts.
_COUNTERS = {"transactions": "tx_id", "merchants": "merchant_id"}


def card_sessions_job(
    feed: DataFrame, gap: timedelta = timedelta(minutes=2)
) -> StreamJob:
    """Build a job that upserts per-card sessions of payments at most `gap` apart, partitioned by end day."""
    stack_args = (
        field
        for counter, column in _COUNTERS.items()
        for field in (lit(counter), column)
    )
    unpivoted_ids = stack(lit(len(_COUNTERS)), *stack_args).alias("counter", "id")
    bucket = window_index("record_ts", gap).alias("bucket")
    seen_ids = valid_transactions(validate_transactions(feed)).select(
        "card_id", "record_ts", bucket, unpivoted_ids
    )

    def process_step(step: Step, txn: Transaction) -> None:
        txn.append(SEEN_IDS, step.rows, by=window_index("record_ts", HOUR))
        spans = _get_affected_spans(step.rows, txn, gap)
        incremented = materialize(
            _increment_session_counts(step, spans.filter("is_new"))
        )
        recounted = _recount_sessions(
            incremented.filter("in_doubt").select(_SESSION_KEY), txn, gap
        )

        bounds_changed = (col("span_start") != col("session_start")) | (
            col("span_end") != col("session_end")
        )
        tombstones = (
            spans.filter(~col("is_new") & bounds_changed)
            .select("card_id", "span_start", "span_end")
            .toDF(*_SESSION_KEY)
        )
        updates = union_all(
            [incremented.filter("NOT in_doubt").drop("in_doubt"), recounted, tombstones]
        )
        txn.upsert(
            SESSIONS,
            updates,
            _SESSION_KEY,
            isnull("transactions"),
            by=window_index("session_end", DAY),
        )

    measures = {"first_seen": Min(col("record_ts")), "last_seen": Max(col("record_ts"))}
    return StreamJob.with_totals(
        seen_ids,
        process_step,
        RunningTotalsSpec(seen_ids.select(_SEEN_ID_KEY), measures),
    )


def sustained_sessions(store: Store, min_transactions: int = 5) -> DataFrame:
    """Return sessions with at least `min_transactions` distinct transactions. Smaller ones stay stored, as they may grow."""
    return store.read(SESSIONS).filter(col("transactions") >= min_transactions)


def _get_affected_spans(df: DataFrame, txn: Transaction, gap: timedelta) -> DataFrame:
    """Return the spans of new buckets and affected stored sessions, with merged session bounds and prior counts."""
    spans = bucket_spans(df, ["card_id"], "record_ts", gap)
    spans = spans.withColumns({"is_new": lit(True), **dict.fromkeys(_COUNTERS, lit(0))})
    if stored_days := txn.parts(SESSIONS):
        first_day = df.agg(
            window_index(add_interval(F.min("record_ts"), -gap), DAY)
        ).first()[0]
        stored_df = txn.read(
            SESSIONS,
            [day for day in stored_days if int(day) >= first_day],
            df.select("card_id"),
        )
        stored_df = stored_df.withColumnsRenamed(
            {"session_start": "span_start", "session_end": "span_end"}
        )
        spans = union_all([spans, stored_df.withColumn("is_new", lit(False))])

    is_stored = ~col("is_new")
    session_aggs = {
        "session_end": F.max("span_end"),
        "touched": F.max("is_new"),
        "old_sessions": count_if(is_stored),
        "old_start": F.min(when(is_stored, col("span_start"))),
        "old_end": F.max(when(is_stored, col("span_end"))),
        **{name: F.sum(name) for name in _COUNTERS},
    }
    window_spec = Window.partitionBy("card_id", "session_start")
    session_columns = {
        name: agg.over(window_spec) for name, agg in session_aggs.items()
    }
    return materialize(
        with_session_start(spans, ["card_id"], gap)
        .withColumns(session_columns)
        .filter("touched")
    )


def _increment_session_counts(step: Step, new_spans: DataFrame) -> DataFrame:
    """Add new ids to each affected session's counters, setting `in_doubt` if the session needs a recount."""
    sessionized_df = salted_join(step.rows, new_spans, ["card_id", "bucket"])
    ids = sessionized_df.select(
        *_SESSION_KEY,
        "counter",
        "id",
        "old_sessions",
        "old_start",
        "old_end",
        *_COUNTERS,
    ).distinct()
    already_counted = straddles_session = lit(False)
    if step.earlier is not None:
        ids = ids.join(step.earlier, _SEEN_ID_KEY, "left")
        first_seen, last_seen, start, end = map(
            col, ("first_seen", "last_seen", "old_start", "old_end")
        )
        already_counted = coalesce(
            first_seen.between(start, end) | last_seen.between(start, end),
            already_counted,
        )
        straddles_session = coalesce(
            (first_seen < start) & (last_seen > end), straddles_session
        )
    counters = (
        (F.max(name) + count_if((col("counter") == name) & ~already_counted)).alias(
            name
        )
        for name in _COUNTERS
    )
    return ids.groupBy(_SESSION_KEY).agg(
        *counters,
        bool_or(straddles_session | (col("old_sessions") > 1)).alias("in_doubt"),
    )


def _recount_sessions(
    sessions: DataFrame, txn: Transaction, gap: timedelta
) -> DataFrame | None:
    """Recompute each session's distinct counts from the stored ids. Return None if there are no sessions."""

    def explode_window_indices(duration: timedelta) -> Column:
        return explode(
            sequence(
                window_index("session_start", duration),
                window_index("session_end", duration),
            )
        )

    hours = {
        str(hour)
        for (hour,) in sessions.select(explode_window_indices(HOUR))
        .distinct()
        .collect()
    }
    if not hours:
        return None
    buckets = sessions.withColumn("bucket", explode_window_indices(gap))
    sessionized_df = salted_join(
        txn.read(SEEN_IDS, hours), buckets, ["card_id", "bucket"]
    )
    counters = (count_if(col("counter") == name).alias(name) for name in _COUNTERS)
    return (
        sessionized_df.select(*_SESSION_KEY, "counter", "id")
        .distinct()
        .groupBy(_SESSION_KEY)
        .agg(*counters)
    )
