"""Alert triage for analysts: cases, risk ranking, evidence, audit sampling and card testing detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    row_number,
    sha2,
    stack,
    struct,
    when,
)

from cardvigil.functions.columns import is_approved, is_declined
from cardvigil.functions.instants import HOUR, add_interval, utc_date
from cardvigil.operators.deduplication import first_deliveries
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Max, OrderedGroups
from cardvigil.primitives.sessions import bucket_spans, with_session_start
from cardvigil.primitives.skew import salted_join
from cardvigil.primitives.trailing import with_trailing_sums
from cardvigil.rules import BIG_TICKET, IMPOSSIBLE_TRAVEL, VELOCITY_ATTACK
from cardvigil.schemas import ARRIVAL_ORDER, ORIGIN_COLUMNS, TRANSACTION_KEY

_CASE_COUNTS = {
    "velocity_count": VELOCITY_ATTACK,
    "travel_count": IMPOSSIBLE_TRAVEL,
    "big_ticket_count": BIG_TICKET,
}


def group_alerts_into_cases(
    card_alerts: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each card's alerts into cases; inactivity longer than `gap` starts a new case."""
    type_counts = (
        count_if(col("type") == alert_type).alias(name)
        for name, alert_type in _CASE_COUNTS.items()
    )
    spans = bucket_spans(
        card_alerts.withColumnRenamed("subject_id", "card_id"),
        ["card_id"],
        "alert_ts",
        gap,
        *type_counts
    )
    return (
        with_session_start(spans, ["card_id"], gap)
        .groupBy("card_id", col("session_start").alias("case_start"))
        .agg(
            F.max("span_end").alias("case_end"),
            *(F.sum(name).alias(name) for name in _CASE_COUNTS)
        )
    )


def top_risk_cards(
    card_alerts: DataFrame, payments: DataFrame, per_day: int = 50
) -> DataFrame:
    """Return each UTC day's top cards by distinct rules triggered, with their approved amount for that day."""
    rank_window = Window.partitionBy("alert_day").orderBy(
        desc("rules"), desc("alerts"), "card_id"
    )
    top_cards = materialize(
        card_alerts.groupBy(
            utc_date("alert_ts").alias("alert_day"), col("subject_id").alias("card_id")
        )
        .agg(
            count_distinct("type").cast("int").alias("rules"),
            count("*").alias("alerts"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_day)
    )
    approved_totals = (
        _get_card_transactions(top_cards, payments)
        .filter(is_approved())
        .groupBy(utc_date("record_ts").alias("alert_day"), "card_id")
        .agg(F.sum("amount").alias("approved_amount"))
    )
    return (
        top_cards.join(approved_totals, ["alert_day", "card_id"], "left")
        .fillna({"approved_amount": 0.0})
        .select("alert_day", "place", "card_id", "rules", "alerts", "approved_amount")
    )


def alert_evidence(
    card_alerts: DataFrame, payments: DataFrame, window_size: timedelta = HOUR
) -> DataFrame:
    """Summarise the card's transactions in the `window_size` up to each alert and its approvals in the one after."""
    alerts = materialize(
        card_alerts.select("alert_id", col("subject_id").alias("card_id"), "alert_ts")
    )
    transactions = materialize(
        _get_card_transactions(alerts, payments).drop("tx_id", "deliveries")
    )
    window_ends = stack(
        lit(2), lit(False), "alert_ts", lit(True), add_interval("alert_ts", window_size)
    ).alias("after", "end")
    metrics = {
        "approved": is_approved().cast("int"),
        "declined": is_declined().cast("int"),
        "approved_amount": when(is_approved(), col("amount")),
    }
    window_totals = with_trailing_sums(
        alerts.select("alert_id", "card_id", window_ends),
        transactions,
        ["card_id"],
        window_size,
        metrics,
        end="end",
    )

    def sum_for_window(after_alert: bool, value: Column) -> Column:
        return F.sum(when(col("after") == after_alert, value))

    return window_totals.groupBy("alert_id", "card_id").agg(
        sum_for_window(False, col("approved") + col("declined")).alias("before_count"),
        sum_for_window(False, col("declined")).alias("before_declined"),
        sum_for_window(True, col("approved")).alias("after_approved"),
        sum_for_window(True, col("approved_amount")).alias("after_amount"),
    )


def sample_alerts_for_audit(alerts: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample up to `per_stratum` alerts per type and UTC day, with weights that sum to the number of alerts.

    Selecting the alerts whose IDs have the smallest SHA-256 digests makes the sample reproducible.
    """
    stratum_columns = ["type", "alert_day"]
    alert_day = utc_date("alert_ts").alias("alert_day")
    id_hash = sha2("alert_id", 256).alias("ticket")
    hashed_alerts = materialize(alerts.select("alert_id", "type", alert_day, id_hash))
    rank = row_number().over(Window.partitionBy(stratum_columns).orderBy("ticket"))
    sampled = hashed_alerts.withColumn("place", rank).filter(
        col("place") <= per_stratum
    )
    weight = col("count") / least("count", lit(per_stratum))
    return sampled.join(
        hashed_alerts.groupBy(stratum_columns).count(), stratum_columns
    ).select(*hashed_alerts.columns, weight.alias("weight"))


def detect_card_testing_runs(
    payments: DataFrame, gap: timedelta = timedelta(minutes=5), min_declines: int = 3
) -> DataFrame:
    """Find runs of consecutive declines at most `gap` apart, plus the approval that follows within `gap`, if any.

    This pattern is typical of testing a stolen card number. Transactions are ordered by event time.
    """
    order_columns = ["event_ts", *ARRIVAL_ORDER]
    card_groups = OrderedGroups.of(payments, ["card_id"], order_columns)
    deduplicated = first_deliveries(
        payments, "event_ts", "status", "merchant_id", "amount"
    )
    follows_decline = col("previous.declined") & (
        col("event_ts") <= add_interval("previous.event_ts", gap)
    )
    run_transactions = materialize(
        card_groups.accumulate(
            deduplicated,
            {"previous": Max(struct(*order_columns, is_declined().alias("declined")))},
        )
        .withColumn("continues", coalesce(follows_decline, lit(False)))
        .filter(is_declined() | col("continues"))
        .drop("previous", "deliveries")
    )
    run_start_marker = when(~col("continues"), struct(*order_columns, "tx_id"))
    return (
        card_groups.accumulate(run_transactions, {"opening": Max(run_start_marker)})
        .groupBy(
            "card_id",
            coalesce(run_start_marker, "opening")["tx_id"].alias("first_tx_id"),
        )
        .agg(
            F.min("event_ts").alias("run_start"),
            F.max(when(is_declined(), col("event_ts"))).alias("run_end"),
            count_if(is_declined()).alias("declines"),
            count_distinct(when(is_declined(), col("merchant_id"))).alias("merchants"),
            F.max(when(is_approved(), col("tx_id"))).alias("approved_tx_id"),
            F.max(when(is_approved(), col("amount"))).alias("approved_amount"),
        )
        .filter(col("declines") >= min_declines)
    )


def _get_card_transactions(cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the amount, status and origin of the deduplicated transactions for the cards in `cards`."""
    projected = payments.select(*TRANSACTION_KEY, "amount", "status", *ORIGIN_COLUMNS)
    return first_deliveries(
        salted_join(projected, cards.select("card_id").distinct(), ["card_id"], "semi")
    )
