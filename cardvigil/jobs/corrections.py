"""Publish merchant statistics at window close, then correct them for late-arriving payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardvigil.functions.instants import window_start
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.merchants import (
    MERCHANT_WINDOW,
    merchant_health,
    merchant_windows,
)
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import MERCHANT_DETAILS
from cardvigil.sources.store import Store

STATISTICS = "merchant_statistics"
CORRECTIONS = "corrections"

_CORRECTED_COLUMNS = ("volume", "total_amount", "declined_rate", "suspect")


def publish_statistics(
    payments_df: DataFrame, target: str, rules: Rules = DEFAULT_RULES
) -> Store:
    """Upsert merchant statistics as of window close, excluding late-arriving payments."""
    store = Store(payments_df.sparkSession, target)
    with store.transaction() as txn:
        txn.upsert(
            STATISTICS,
            _compute_statistics(
                RuleEvaluator(payments_df, rules).merchant_windows, rules
            ),
            MERCHANT_WINDOW,
        )
    return store


def correct_statistics(
    payments_df: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert windows that have more payments than were published, and return their old and new metrics.

    The corrections are also appended to a separate table. This operation is idempotent.
    """
    windowed_df = payments_df.withColumn(
        "window_start", window_start("record_ts", rules.merchant_window)
    )
    recomputed_df = _compute_statistics(merchant_windows(windowed_df), rules)
    published_df = store.read(STATISTICS).select(
        *MERCHANT_WINDOW,
        col("volume").alias("old_volume"),
        col("suspect").alias("old_suspect"),
    )
    joined_df = recomputed_df.join(published_df, list(MERCHANT_WINDOW), "left").fillna(
        {"old_volume": 0}
    )
    with store.transaction() as txn:
        txn.append(CORRECTIONS, joined_df.filter(col("volume") > col("old_volume")))
        txn.upsert(
            STATISTICS,
            txn.written(CORRECTIONS).select(recomputed_df.columns),
            MERCHANT_WINDOW,
        )
    return store.last_written(CORRECTIONS).select(
        *MERCHANT_WINDOW,
        "old_volume",
        "old_suspect",
        *(col(name).alias(f"new_{name}") for name in _CORRECTED_COLUMNS),
    )


def _compute_statistics(windows_df: DataFrame, rules: Rules) -> DataFrame:
    return merchant_health(windows_df, None, rules).drop(*MERCHANT_DETAILS)
