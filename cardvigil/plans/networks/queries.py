"""Queries that detect compromised terminals, fraud rings, collusion and hotspots."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.operators import networks
from cardvigil.sources.tables import read_fraud_reports, read_payments


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose customers have an unusually high rate of subsequent reported fraud."""
    return networks.common_purchase_points(*_read_payments_and_reports(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards that were used in succession at the same merchants."""
    return networks.fraud_rings(*_read_payments_and_reports(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every card and merchant by propagating risk from cards with reported fraud."""
    return networks.propagate_risk(*_read_payments_and_reports(spark, data_dir))


def collusion_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and merchants connected to each other by multiple reported-fraud links."""
    return networks.collusion_core(*_read_payments_and_reports(spark, data_dir))


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geographic clusters of reported fraud."""
    return networks.fraud_hotspots(*_read_payments_and_reports(spark, data_dir))


def _read_payments_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_payments(spark, data_dir), read_fraud_reports(spark, data_dir)
