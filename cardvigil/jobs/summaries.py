"""Persist sketches of the payment history so that later queries can avoid rescanning it."""

from pyspark.sql import DataFrame

from cardvigil.operators.sketches import (
    daily_card_sketches,
    required_filter_blocks,
    build_bloom_filter,
    with_maybe_seen,
)
from cardvigil.primitives.execution import materialize
from cardvigil.sources.store import Store, publish

CARD_SKETCHES = "card_sketches"
TRANSACTION_FILTER = "transaction_filter"


def write_card_sketches(payments_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the stored `daily_card_sketches`, and read them back."""
    return publish(target, {CARD_SKETCHES: daily_card_sketches(payments_df)}).read(
        CARD_SKETCHES
    )


def write_transaction_filter(payments_df: DataFrame, target: str) -> Store:
    """Overwrite the stored Bloom filter of the payment history, sized for its row count."""
    num_blocks = required_filter_blocks(payments_df.count())
    return publish(
        target,
        {TRANSACTION_FILTER: build_bloom_filter(payments_df, num_blocks)},
        filter_blocks=num_blocks,
    )


def flag_possible_duplicates(transactions_df: DataFrame, store: Store) -> DataFrame:
    """Add a `maybe_seen` column using only the stored Bloom filter."""
    return with_maybe_seen(
        materialize(transactions_df),
        store.read(TRANSACTION_FILTER),
        store.notes["filter_blocks"],
    )
