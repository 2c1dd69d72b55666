"""Queries for the merchant directory, its version history, and its reconciliation against payments."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.jobs.snapshots import snapshot_merchant_versions, snapshot_merchants
from cardvigil.operators import directory, merchants
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.plans.targets import create_scratch_target
from cardvigil.schemas import MERCHANT_FIELDS, LOG_POSITION_COLUMNS
from cardvigil.sources.tables import read_merchant_log, read_payments


def decode_merchant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every merchant message into typed columns, distinguishing tombstones from malformed values."""
    return _read_decoded_merchants(spark, data_dir).select(
        *LOG_POSITION_COLUMNS, "msg_key", "state", *MERCHANT_FIELDS
    )


def latest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current merchant directory."""
    return directory.latest_merchants(_read_decoded_merchants(spark, data_dir))


def publish_merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current directory as keyed JSON messages, and read them back."""
    return snapshot_merchants(
        read_merchant_log(spark, data_dir), create_scratch_target(spark)
    )


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the directory's effective-dated versions, and read them back."""
    return snapshot_merchant_versions(
        read_merchant_log(spark, data_dir), create_scratch_target(spark)
    )


def merchant_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical merchant windows with the directory entry valid as of each window's close."""
    windows = RuleEvaluator(read_payments(spark, data_dir)).merchant_windows
    return merchants.enrich_as_of(
        windows, directory.merchant_versions(_read_decoded_merchants(spark, data_dir))
    )


def merchant_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that are unknown, deleted or inactive, or whose terminal data differs from the directory."""
    return merchants.audit_directory(
        read_payments(spark, data_dir),
        directory.get_latest_changes(_read_decoded_merchants(spark, data_dir)),
    )


def _read_decoded_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.decode_merchants(read_merchant_log(spark, data_dir))
