"""Batch and streaming readers for the input tables, stored as Parquet files or folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardvigil import schemas
from cardvigil.sources.folders import Location

# Names of the tables inside a data folder.
FEED = "tx_messages.parquet"
MERCHANT_LOG = "merchant_messages.parquet"
PAYMENTS = "payments.parquet"
FRAUD_REPORTS = "fraud_reports.parquet"
TERMINAL_TICKETS = "terminal_tickets.parquet"
ARCHIVE_LINES = "archive_lines.parquet"


def read_table(
    spark: SparkSession, path: str, schema: str | StructType, streaming: bool = False
) -> DataFrame:
    """Read a Parquet file, or a folder recursively. A streaming read also picks up files added later."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(Location(spark.sparkContext, path).pattern)
    )


def read_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a log of keyed messages."""
    return read_table(spark, path, schemas.MESSAGE_SCHEMA, streaming)


def read_feed(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read the raw transaction messages, keyed by card."""
    return read_messages(spark, f"{data_dir}/{FEED}", streaming)


def read_merchant_log(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the merchant directory changelog, keyed by merchant."""
    return read_messages(spark, f"{data_dir}/{MERCHANT_LOG}", streaming)


def read_payments(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the history of valid transactions, including duplicates and late arrivals."""
    return read_table(
        spark, f"{data_dir}/{PAYMENTS}", schemas.PAYMENT_SCHEMA, streaming
    )


def read_fraud_reports(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the disputes that cardholders filed about past payments."""
    return read_table(
        spark, f"{data_dir}/{FRAUD_REPORTS}", schemas.FRAUD_REPORT_SCHEMA, streaming
    )


def read_terminal_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the help-desk tickets that merchants filed about their terminals."""
    return read_table(
        spark, f"{data_dir}/{TERMINAL_TICKETS}", schemas.TERMINAL_TICKET_SCHEMA
    )


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived log dumps, stored as a single table with one row per line."""
    return read_table(spark, f"{data_dir}/{ARCHIVE_LINES}", schemas.ARCHIVE_LINE_SCHEMA)
