"""Cases, rankings, evidence and reports derived from alerts."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.operators import investigation, locations, merchants, outages
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.cards import with_card_history
from cardvigil.plans.directory.queries import latest_merchants
from cardvigil.plans.history.queries import all_alerts, merchant_window_stats
from cardvigil.sources.tables import read_payments


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's alerts into a case when they occur within 30 minutes of each other."""
    return investigation.group_alerts_into_cases(_card_alerts(spark, data_dir))


def top_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cards per day by number of distinct rules triggered."""
    return investigation.top_risk_cards(
        _card_alerts(spark, data_dir), read_payments(spark, data_dir)
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card alert with the card's activity in the hour before and the hour after."""
    return investigation.alert_evidence(
        _card_alerts(spark, data_dir), read_payments(spark, data_dir)
    )


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 alerts per type and day for manual review."""
    return investigation.sample_alerts_for_audit(all_alerts(spark, data_dir))


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of rapid declines on a card, along with the subsequent approval."""
    return investigation.detect_card_testing_runs(read_payments(spark, data_dir))


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city pairs in travel alerts with the typical travel time between them."""
    return locations.travel_corridors(with_card_history(read_payments(spark, data_dir)))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant outages with significant volume, merging consecutive windows into episodes."""
    windows = outages.assign_outage_episodes(merchant_window_stats(spark, data_dir))
    return outages.outage_episodes(windows, latest_merchants(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize declined cards per outage by outcome: paid at the same merchant, paid elsewhere or abandoned."""
    windows = outages.assign_outage_episodes(merchant_window_stats(spark, data_dir))
    return outages.outage_impact(windows, read_payments(spark, data_dir))


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, declines and outages by day, category and city, with subtotals."""
    return merchants.risk_rollup(
        merchant_window_stats(spark, data_dir), latest_merchants(spark, data_dir)
    )


def _card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleEvaluator(read_payments(spark, data_dir)).card_alerts()
