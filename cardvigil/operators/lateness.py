"""Stream time tracking and detection of late-arriving rows.

A partition's stream time is the maximum `record_ts` seen in it so far. A tumbling window closes
when stream time reaches its end plus a grace period. Unlike a watermark, stream time is defined
per row, so batch and streaming runs drop exactly the same rows regardless of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from cardvigil.functions.instants import (
    MINUTE,
    to_micros,
    micros_between,
    add_interval,
    window_start,
)
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Max, OrderedGroups
from cardvigil.primitives.skew import salted_join
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import LOG_POSITION_COLUMNS

# Broadcast close offsets for up to this many windows (40 bytes each); above that, use a salted join.
MAX_BROADCAST_WINDOWS = 1_000_000


class TimeBasis(Enum):
    """The timestamp used to assign rows to windows: the message's record time or the payload's event time."""

    RECORD = "record"
    EVENT = "event"

    @property
    def time(self) -> str:
        """The name of the timestamp column."""
        return f"{self.value}_ts"

    @property
    def progress(self) -> Column:
        """The timestamp that advances stream time, capped so a fast terminal clock cannot close windows early."""
        return (
            col("record_ts")
            if self is TimeBasis.RECORD
            else least("event_ts", "record_ts")
        )

    def newest_closed(self, window_size: timedelta, grace: timedelta) -> Column:
        """Return the start of the latest window that a row closes."""
        return window_start(
            add_interval(self.progress, -(window_size + grace)), window_size
        )


def with_stream_time(
    df: DataFrame,
    initial_stream_time: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add `prior_time`, the partition's stream time just before each row.

    `initial_stream_time` is the stream time that a row's partition had reached before `df`.
    """
    partition_groups = OrderedGroups.of(
        df, ["log_partition"], ["log_offset"], row_count
    )
    with_prior_time = partition_groups.accumulate(
        df, {"prior_time": Max(col("record_ts"))}
    )
    return (
        with_prior_time
        if initial_stream_time is None
        else with_prior_time.withColumn(
            "prior_time", greatest("prior_time", initial_stream_time)
        )
    )


def is_closed(window_size: timedelta, grace: timedelta, stream_time: Column) -> Column:
    """Return whether the window beginning at `window_start` is closed; false if there is no stream time yet."""
    return coalesce(
        add_interval("window_start", window_size + grace) <= stream_time, lit(False)
    )


@dataclass(frozen=True)
class WindowCloseOffsets:
    """The offset at which each window closed in each log partition. A row with a higher offset is late.

    The offsets come from an aggregate, so the rows themselves are neither sorted nor shuffled.
    """

    size: timedelta
    grace: timedelta
    clock: TimeBasis
    offsets: DataFrame
    few: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        window_size: timedelta,
        grace: timedelta,
        max_windows: int | None = None,
        time_basis: TimeBasis = TimeBasis.RECORD,
    ) -> WindowCloseOffsets:
        """Compute the close offsets. `max_windows`, if known, bounds the number of (partition, window) pairs."""
        row_window = window_start(time_basis.time, window_size).alias("window_start")
        latest_closed_window = time_basis.newest_closed(window_size, grace).alias(
            "closes"
        )
        min_offsets = df.groupBy("log_partition", row_window, latest_closed_window).agg(
            F.min("log_offset").alias("offset")
        )
        # Also include windows that contain rows, so they can inherit the close offset of a later window.
        window_offset_pairs = stack(
            lit(2), "closes", "offset", "window_start", lit(None)
        ).alias("window_start", "offset")
        current_and_later = Window.partitionBy("log_partition").orderBy(
            desc("window_start")
        )
        offsets = (
            min_offsets.select("log_partition", window_offset_pairs)
            .select(
                "log_partition",
                "window_start",
                F.min("offset").over(current_and_later).alias("closed_at"),
            )
            .distinct()
        )
        if max_windows is None:
            max_windows = estimate_window_count(df, window_size, time_basis)
        return cls(
            window_size,
            grace,
            time_basis,
            offsets,
            max_windows <= MAX_BROADCAST_WINDOWS,
        )

    def with_lateness(
        self, df: DataFrame, initial_stream_time: Column | None = None
    ) -> DataFrame:
        """Add `window_start` and `late` to rows of the same log. See `with_stream_time` for `initial_stream_time`."""
        is_late = coalesce(col("log_offset") > col("closed_at"), lit(False))
        if initial_stream_time is not None:
            is_late |= is_closed(self.size, self.grace, initial_stream_time)
        windowed = df.withColumn(
            "window_start", window_start(self.clock.time, self.size)
        )
        join_keys = ["log_partition", "window_start"]
        if self.few:
            joined = windowed.join(broadcast(self.offsets), join_keys, "left")
        else:
            joined = salted_join(windowed, self.offsets, join_keys, "left")
        return joined.withColumn("late", is_late).drop("closed_at")

    def on_time(
        self, df: DataFrame, initial_stream_time: Column | None = None
    ) -> DataFrame:
        """Drop late rows and add `window_start` to the rest."""
        return (
            self.with_lateness(df, initial_stream_time)
            .filter(~col("late"))
            .drop("late")
        )


@dataclass(frozen=True)
class LogSummary:
    """A single-scan summary of a log that yields the same `WindowCloseOffsets` as the full log.

    Attributes:
        rows: One summary row for all rows of a partition that fall in the same windows and close the same windows.
        size: The number of summary rows, an upper bound on the number of (partition, window) pairs.
        log_rows: The number of rows in the log.
    """

    rows: DataFrame
    size: int
    log_rows: int

    @classmethod
    def of(cls, log: DataFrame, rules: Rules, time_basis: TimeBasis) -> LogSummary:
        """Summarise a log for the window sizes in `rules`."""
        row_windows = (
            window_start(time_basis.time, window_size)
            for window_size in rules.window_sizes
        )
        closed_windows = (
            time_basis.newest_closed(window_size, rules.grace)
            for window_size in rules.window_sizes
        )
        min_aggs = {
            name: F.min(name).alias(name)
            for name in ("log_offset", "record_ts", time_basis.time)
        }
        summary = log.groupBy("log_partition", *row_windows, *closed_windows).agg(
            *min_aggs.values(), count("*").alias("rows")
        )
        observation = Observation()
        observed = summary.observe(
            observation,
            count("*").alias("size"),
            zeroifnull(F.sum("rows")).alias("log_rows"),
        )
        return cls(
            materialize(observed.select("log_partition", *min_aggs)), **observation.get
        )


def drop_late(df: DataFrame, window_size: timedelta, grace: timedelta) -> DataFrame:
    """Return the log rows that arrived before their window closed, with `window_start` added."""
    return WindowCloseOffsets.of(df, window_size, grace).on_time(df)


def filter_final_windows(
    windows: DataFrame, log: DataFrame, window_size: timedelta, grace: timedelta
) -> DataFrame:
    """Return the `windows` that are closed in every partition of `log` and so can no longer change."""
    stream_times = log.groupBy("log_partition").agg(
        F.max("record_ts").alias("stream_time")
    )
    return windows.filter(
        is_closed(
            window_size, grace, stream_times.select(F.min("stream_time")).scalar()
        )
    )


def approx_window_count(
    window_size: timedelta, time_basis: TimeBasis = TimeBasis.RECORD
) -> Column:
    """Return an aggregate expression that estimates the number of non-empty (partition, window) pairs."""
    pair_hash = xxhash64(
        "log_partition",
        window_start(time_basis.time, window_size),
        window_start(time_basis.progress, window_size),
    )
    return hll_sketch_estimate(hll_sketch_agg(pair_hash, 8))


def estimate_window_count(
    df: DataFrame, window_size: timedelta, time_basis: TimeBasis = TimeBasis.RECORD
) -> int:
    """Evaluate `approx_window_count` over a whole log."""
    return df.agg(approx_window_count(window_size, time_basis)).first()[0]


def late_payments(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per payment and window size for which the payment arrived late."""
    late_rows = window_overruns(payments, rules.window_sizes).filter(
        col("overrun") >= to_micros(rules.grace)
    )
    return late_rows.select(
        *LOG_POSITION_COLUMNS,
        "window_minutes",
        "card_id",
        "merchant_id",
        "record_ts",
        "window_end",
        "stream_time",
    )


def window_overruns(
    payments: DataFrame, window_sizes: Sequence[timedelta]
) -> DataFrame:
    """Compute how far stream time had passed the window end, in microseconds, per payment and window size."""
    windows = (
        struct(
            lit(window_size // MINUTE).alias("window_minutes"),
            add_interval(window_start("record_ts", window_size), window_size).alias(
                "window_end"
            ),
        )
        for window_size in window_sizes
    )
    return (
        with_stream_time(payments)
        .withColumnRenamed("prior_time", "stream_time")
        .filter(col("stream_time") > col("record_ts"))
        .select("*", inline(array(*windows)))
        .withColumn("overrun", micros_between("window_end", "stream_time"))
        .filter(col("overrun") >= 0)
    )
