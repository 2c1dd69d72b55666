"""The velocity rule: too many distinct transactions on one card in a short time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    stack,
    when,
)

from cardvigil.functions.instants import add_interval, window_start
from cardvigil.operators.deduplication import first_deliveries
from cardvigil.operators.lateness import drop_late
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import HotKeys
from cardvigil.primitives.trailing import with_trailing_sums
from cardvigil.rules import DEFAULT_RULES, VELOCITY_ATTACK, Rules
from cardvigil.schemas import TRANSACTION_KEY

CARD_WINDOW = ("card_id", "window_start")


def velocity_counts(transactions: DataFrame) -> DataFrame:
    """Count rows per card and window. Duplicates and late arrivals must already be removed."""
    return transactions.groupBy(*CARD_WINDOW).count()


def velocity_alerts(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one alert per card and window whose count reaches the threshold."""
    return counts.filter(col("count") >= rules.velocity_count).select(
        lit(VELOCITY_ATTACK).alias("type"),
        "card_id",
        "count",
        "window_start",
        add_interval("window_start", rules.velocity_window).alias("window_end"),
    )


def sliding_velocity_alerts(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions that reach the velocity threshold in a sliding window ending at their `record_ts`.

    Tumbling windows split bursts that cross a window boundary. `missed` flags rows with no
    tumbling window alert in either their own window or the previous one.
    """
    window_size = rules.velocity_window
    deduplicated = materialize(
        first_deliveries(payments, "record_ts").drop("deliveries")
    )
    probes = deduplicated.select(*TRANSACTION_KEY, "record_ts")
    sliding_counts = with_trailing_sums(
        probes, deduplicated, ["card_id"], window_size, {"count": lit(1)}
    )
    bursts = sliding_counts.filter(col("count") >= rules.velocity_count)

    tumbling_alerts = velocity_alerts(
        velocity_counts(drop_late(deduplicated, window_size, rules.grace)), rules
    )
    current_and_next_window = explode(array("window_start", "window_end")).alias(
        "window_start"
    )
    covered_windows = tumbling_alerts.select(
        "card_id", current_and_next_window, "type"
    ).distinct()
    window_columns = {"window_start": window_start("record_ts", window_size)}
    return (
        HotKeys.of(deduplicated.withColumns(window_columns), CARD_WINDOW)
        .join(bursts.withColumns(window_columns), covered_windows, "left")
        .select(*TRANSACTION_KEY, "record_ts", "count", isnull("type").alias("missed"))
    )


def compare_velocity_clocks(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the card windows that trigger an alert by record time, by event time, or by both."""
    record_window, event_window = (
        window_start(ts_col, rules.velocity_window)
        for ts_col in ("record_ts", "event_ts")
    )
    windows = stack(lit(2), record_window, lit(True), event_window, lit(False)).alias(
        "window_start", "by_record"
    )
    record_alert, event_alert = (
        col(name) >= rules.velocity_count for name in ("record_count", "event_count")
    )
    verdict = (
        when(~event_alert, "record_only")
        .when(~record_alert, "event_only")
        .otherwise("both")
    )
    return (
        first_deliveries(payments, "record_ts", "event_ts")
        .select("card_id", windows)
        .groupBy(*CARD_WINDOW)
        .agg(
            count_if("by_record").alias("record_count"),
            count_if(~col("by_record")).alias("event_count"),
        )
        .filter(record_alert | event_alert)
        .withColumn("verdict", verdict)
    )
