"""Validation queries, data quality reports and batch jobs for the stored feed."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.jobs import ledger, repair
from cardvigil.jobs.monitor import run_monitor
from cardvigil.operators import feed_quality, validation
from cardvigil.plans.targets import NAMESPACE, create_scratch_target
from cardvigil.schemas import LOG_POSITION_COLUMNS
from cardvigil.sources.tables import read_feed, read_merchant_log, read_payments


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message with its first failed validation check, or null if it is valid."""
    return _read_validated_feed(spark, data_dir).select(
        *LOG_POSITION_COLUMNS, "msg_key", "reason"
    )


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid messages as a typed table."""
    return validation.valid_transactions(_read_validated_feed(spark, data_dir))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages with their original key, raw payload and rejection reason."""
    return validation.dead_letters(_read_validated_feed(spark, data_dir)).drop(
        "record_ts"
    )


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejection reasons by hour, with each reason's share of the feed."""
    return feed_quality.dead_letter_reasons(_read_validated_feed(spark, data_dir))


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters, store the replayable ones, and return the outcome for each message."""
    dead_letters_df = validation.dead_letters(_read_validated_feed(spark, data_dir))
    return repair.run_repair(dead_letters_df, create_scratch_target(spark)).read(
        repair.OUTCOMES
    )


def faulty_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's reject rate and flag rates far above that of the other merchants."""
    return feed_quality.detect_faulty_terminals(read_feed(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts per partition to verify that no messages are lost."""
    return feed_quality.reconcile_feed(_read_validated_feed(spark, data_dir))


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a ledger from the payment history, upsert the feed, and return the updated ledger."""
    store = ledger.initialize_ledger(
        read_payments(spark, data_dir), create_scratch_target(spark)
    )
    ledger.upsert_feed(read_feed(spark, data_dir), store)
    return store.read(ledger.LEDGER)


def _read_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_transactions(read_feed(spark, data_dir))
