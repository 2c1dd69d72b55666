"""Batch queries for each rule and its intermediate steps over the stored payments."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.jobs.corrections import correct_statistics, publish_statistics
from cardvigil.jobs.snapshots import snapshot_cards
from cardvigil.operators import (
    amounts,
    deduplication,
    feed_quality,
    lateness,
    merchants,
    signals,
    travel,
    velocity,
)
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.cards import with_card_history
from cardvigil.plans.directory.queries import latest_merchants
from cardvigil.plans.targets import create_scratch_target
from cardvigil.rules import DEFAULT_RULES
from cardvigil.sources.tables import read_payments


def deduplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each transaction with its delivery count."""
    columns = ("merchant_id", "amount", "currency", "status", "event_ts", "record_ts")
    return deduplication.first_deliveries(read_payments(spark, data_dir), *columns)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs whose duplicates have conflicting values that deduplication would hide."""
    return deduplication.find_conflicting_duplicates(read_payments(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across log partitions and whether each card maps to a single partition."""
    return feed_quality.partition_balance(read_payments(spark, data_dir))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that arrived after their one-minute or five-minute window had closed."""
    return lateness.late_payments(read_payments(spark, data_dir))


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions per card and minute, excluding late arrivals."""
    return RuleEvaluator(read_payments(spark, data_dir)).velocity_counts


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each card and minute with five or more distinct transactions."""
    return velocity.velocity_alerts(velocity_counts(spark, data_dir))


def travel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the distance and elapsed time from its card's last accepted location."""
    return travel.travel_legs(_read_card_history(spark, data_dir))


def impossible_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each card movement of more than 500 km in under ten minutes."""
    return travel.impossible_travel_alerts(_read_card_history(spark, data_dir)).drop(
        "record_ts"
    )


def travel_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card locations whose timestamp caused the travel rule to ignore subsequent payments."""
    return travel.travel_blind_spots(read_payments(spark, data_dir))


def amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the count, sum and mean of its card's prior payment amounts."""
    return amounts.compute_amount_baselines(_read_card_history(spark, data_dir))


def big_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each payment above ten times its card's prior mean amount."""
    return amounts.big_ticket_alerts(_read_card_history(spark, data_dir)).drop(
        "record_ts"
    )


def card_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of each card's last location and running totals."""
    return snapshot_cards(read_payments(spark, data_dir), create_scratch_target(spark))


def merchant_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount and declines per merchant and five-minute window, without rounding."""
    return RuleEvaluator(read_payments(spark, data_dir)).merchant_windows


def final_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized merchant windows, which are safe to publish because later payments cannot change them."""
    windows = merchant_window_stats(spark, data_dir)
    payments = read_payments(spark, data_dir)
    return lateness.filter_final_windows(
        windows, payments, DEFAULT_RULES.merchant_window, DEFAULT_RULES.grace
    )


def merchant_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the five-minute merchant statistics from the directory and flag outages."""
    return merchants.merchant_health(
        merchant_window_stats(spark, data_dir), latest_merchants(spark, data_dir)
    )


def merchant_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant windows with a decline rate above 40%."""
    return merchants.merchant_outages(merchant_health(spark, data_dir))


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merchant statistics, correct them for late payments, and return the changes."""
    payments = read_payments(spark, data_dir)
    return correct_statistics(
        payments, publish_statistics(payments, create_scratch_target(spark))
    )


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the alerts from all four rules."""
    return RuleEvaluator(read_payments(spark, data_dir)).alerts()


def payment_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the risk signals for all four rules as of its arrival."""
    return signals.payment_risk_signals(read_payments(spark, data_dir))


def _read_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_card_history(read_payments(spark, data_dir))
