"""Queries that measure gaps in rule coverage and evaluate alternative windows, baselines and thresholds."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardvigil.functions.columns import union_all
from cardvigil.operators import (
    amounts,
    clean_baseline,
    locations,
    outages,
    tuning,
    velocity,
)
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.lateness import TimeBasis
from cardvigil.sources.tables import (
    read_fraud_reports,
    read_payments,
    read_terminal_tickets,
)

DEFAULT_AS_OF = datetime(2025, 3, 30, 6, tzinfo=timezone.utc)


def sliding_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five transactions in any 60-second window, including those that span tumbling windows."""
    return velocity.sliding_velocity_alerts(read_payments(spark, data_dir))


def velocity_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare velocity alerts based on record time with those based on the payload's event time."""
    return velocity.compare_velocity_clocks(read_payments(spark, data_dir))


def window_alerts_by_clock(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return alerts from both window rules by record time and by event time, flagging those that are final."""
    payments = read_payments(spark, data_dir)
    return union_all(
        RuleEvaluator(payments, clock=basis)
        .window_alerts(as_of)
        .select(lit(basis.value).alias("clock"), "*")
        for basis in TimeBasis
    )


def usual_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's usual payment location and how concentrated its payments are around it."""
    return locations.usual_locations(read_payments(spark, data_dir))


def unusual_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel alerts whose destination is far from the card's usual location."""
    return locations.unusual_travel_alerts(read_payments(spark, data_dir))


def clean_baseline_big_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect big-ticket payments against a baseline mean that excludes previously flagged payments."""
    return clean_baseline.detect_clean_baseline_big_tickets(
        read_payments(spark, data_dir)
    )


def moving_average_big_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect big-ticket payments against the card's 24-hour moving average."""
    return amounts.moving_average_big_tickets(read_payments(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule would raise at five different thresholds."""
    return tuning.threshold_sweep(RuleEvaluator(read_payments(spark, data_dir)))


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that windows would drop as late under different grace periods."""
    return tuning.grace_period_sweep(read_payments(spark, data_dir))


def id_memory_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that would be missed under different transaction ID retention periods."""
    return tuning.id_memory_sweep(read_payments(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against cardholder fraud reports."""
    return tuning.rule_backtest(
        RuleEvaluator(read_payments(spark, data_dir)),
        read_fraud_reports(spark, data_dir),
    )


def outage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the outage rule's detections, detection delay and false positives against reported terminal failures."""
    windows = RuleEvaluator(read_payments(spark, data_dir)).merchant_windows
    return outages.outage_backtest(windows, read_terminal_tickets(spark, data_dir))
