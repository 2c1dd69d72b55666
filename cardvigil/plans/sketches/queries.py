"""Approximate distinct card counts, amount quantiles and membership tests with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.jobs import summaries
from cardvigil.operators import sketches
from cardvigil.plans.feed.queries import valid_transactions
from cardvigil.plans.targets import create_scratch_target
from cardvigil.schemas import LOG_POSITION_COLUMNS, TRANSACTION_KEY
from cardvigil.sources.tables import read_payments


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per merchant and use them to estimate its daily and overall distinct card counts."""
    card_sketches = summaries.write_card_sketches(
        read_payments(spark, data_dir), create_scratch_target(spark)
    )
    return sketches.estimate_distinct_cards(card_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and three upper quantiles of payment amounts per category and currency."""
    return sketches.amount_quantiles(read_payments(spark, data_dir))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a membership filter of the payment history and use it to flag possible duplicates in the feed."""
    store = summaries.write_transaction_filter(
        read_payments(spark, data_dir), create_scratch_target(spark)
    )
    return summaries.flag_possible_duplicates(
        valid_transactions(spark, data_dir).select(
            *LOG_POSITION_COLUMNS, *TRANSACTION_KEY
        ),
        store,
    )
