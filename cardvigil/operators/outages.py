"""Merchant outage episodes, their customer impact, and backtesting of the outage rule."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    median,
    try_divide,
    when,
)

from cardvigil.functions.columns import (
    is_approved,
    is_declined,
    create_literal_df,
    union_all,
)
from cardvigil.functions.instants import minutes_between, add_interval, window_start
from cardvigil.operators.merchants import (
    MERCHANT_WINDOW,
    declined_share,
    enrich_merchants,
    is_suspect,
)
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Max, Min, OrderedGroups
from cardvigil.primitives.sessions import with_session_start
from cardvigil.primitives.skew import salted_join
from cardvigil.primitives.trailing import with_trailing_sums
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ORIGIN_COLUMNS

EPISODE = ("merchant_id", "episode_start")

# The `symptom` value of help-desk tickets about a terminal declining payments.
DECLINES_SYMPTOM = "declines"


def assign_outage_episodes(
    windows: DataFrame, rules: Rules = DEFAULT_RULES, min_volume: int = 10
) -> DataFrame:
    """Sessionize consecutive suspect `merchant_windows` that reach `min_volume`, adding `episode_start` to each."""
    suspect_windows = windows.filter(
        is_suspect(rules) & (col("volume") >= min_volume)
    ).withColumns(
        {
            "span_start": col("window_start"),
            "span_end": add_interval("window_start", rules.merchant_window),
        }
    )
    sessions = with_session_start(suspect_windows, ["merchant_id"], gap=timedelta(0))
    return sessions.drop("span_start").withColumnsRenamed(
        {"session_start": "episode_start", "span_end": "window_end"}
    )


def outage_episodes(windows: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate the output of `assign_outage_episodes` to one row per episode, with totals and the merchant name."""
    episodes = windows.groupBy(*EPISODE).agg(
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("windows"),
        F.sum("volume").alias("volume"),
        F.sum("declined").alias("declined"),
    )
    return enrich_merchants(episodes, directory).select(
        *EPISODE,
        "episode_end",
        "name",
        "windows",
        "volume",
        "declined",
        declined_share().alias("declined_rate"),
    )


def outage_impact(
    windows: DataFrame,
    payments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    retry_window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count declined cards by outcome for each episode from `assign_outage_episodes`.

    Within `retry_window` of its first decline, a card paid at the same merchant, paid only elsewhere, or did not pay.
    """
    declines = payments.filter(is_declined()).select(
        "merchant_id",
        window_start("record_ts", rules.merchant_window).alias("window_start"),
        "card_id",
        *ORIGIN_COLUMNS,
    )
    affected_cards = materialize(
        salted_join(
            declines, windows.select(*MERCHANT_WINDOW, "episode_start"), MERCHANT_WINDOW
        )
        .groupBy(*EPISODE, "card_id")
        .agg(add_interval(F.min("record_ts"), retry_window).alias("deadline"))
    )
    approvals = payments.filter(is_approved()).select(
        "card_id", "merchant_id", *ORIGIN_COLUMNS
    )
    approvals = materialize(
        salted_join(
            approvals, affected_cards.select("card_id").distinct(), ["card_id"], "semi"
        )
    )

    # Count each card's approvals in two scopes: at the same merchant, and across all merchants (the empty scope).
    scopes = explode(array(concat(lit("at "), "merchant_id"), lit(""))).alias("scope")
    approval_counts = with_trailing_sums(
        affected_cards.select("*", scopes),
        approvals.select("*", scopes),
        ["card_id", "scope"],
        retry_window,
        {"approvals": lit(1)},
        end="deadline",
    )
    is_global_scope = col("scope") == ""
    has_paid = col("approvals") > 0
    return approval_counts.groupBy(*EPISODE).agg(
        count_if(is_global_scope).alias("affected_cards"),
        count_if(~is_global_scope & has_paid).alias("paid_here"),
        (
            count_if(is_global_scope & has_paid) - count_if(~is_global_scope & has_paid)
        ).alias("paid_elsewhere"),
        count_if(is_global_scope & ~has_paid).alias("gave_up"),
    )


def outage_backtest(
    windows: DataFrame,
    tickets: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_volumes: Sequence[int] = (1, 10),
    default_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Backtest suspect `merchant_windows` against merchant-reported faults for each minimum volume.

    An alert is `confirmed`, and a ticket `caught`, if their intervals overlap. A fault without a valid
    end time lasts `default_duration`. Detection delay runs from the fault's start until its first alert is published.

    To avoid a range join, alerts and faults are unioned into one timeline per merchant. Each fault is
    compared with the next alert to end, and each alert with the latest end of the preceding faults.
    """
    start = col("fault_from")
    end = col("fault_to")
    faults = (
        tickets.filter(col("symptom") == DECLINES_SYMPTOM)
        .dropDuplicates(["ticket_id"])
        .withColumn(
            "fault_to",
            when(end >= start, end).otherwise(add_interval(start, default_duration)),
        )
        .select("merchant_id", start.alias("time"), "ticket_id", "fault_to")
    )
    window_end = add_interval("window_start", rules.merchant_window).alias("time")
    alerts = windows.filter(is_suspect(rules)).select(
        "merchant_id", window_end, "window_start", "volume"
    )
    timeline = materialize(
        union_all([faults, alerts])
        .withColumn("min_volume", explode(lit(list(min_volumes))))
        .filter(isnull("volume") | (col("volume") >= col("min_volume")))
    )
    groups = OrderedGroups.of(
        timeline, ["min_volume", "merchant_id"], ["time", "ticket_id"]
    )
    annotated = groups.accumulate(
        timeline, {"faulty_until": Max(end)}, {"next_window": Min(col("window_start"))}
    )

    is_detected = col("next_window") <= end
    delay = minutes_between(
        "time", add_interval("next_window", rules.merchant_window + rules.grace)
    )
    counts = {
        "alerts": F.count("window_start"),
        "confirmed": count_if(col("faulty_until") >= col("window_start")),
        "tickets": F.count("ticket_id"),
        "caught": count_if(is_detected),
    }
    param_grid = create_literal_df(
        tickets.sparkSession, [(volume,) for volume in min_volumes], "min_volume int"
    )
    return (
        union_all([param_grid, annotated])
        .groupBy("min_volume")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            try_divide(counts["confirmed"], counts["alerts"]).alias("alert_precision"),
            try_divide(counts["caught"], counts["tickets"]).alias("ticket_recall"),
            median(when(is_detected, delay)).alias("median_delay_minutes"),
        )
    )
