"""Upsert raw feeds into a ledger with one row per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardvigil.functions.columns import sorted_aggregate
from cardvigil.operators.validation import (
    dead_letters,
    is_rejected,
    validate_transactions,
)
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import lookup_join
from cardvigil.schemas import ARRIVAL_ORDER, ORIGIN_COLUMNS, TRANSACTION_KEY
from cardvigil.sources.store import Store

LEDGER = "ledger"
DEAD_LETTERS = "dead_letters"
MERGED_RANGES = "merged_ranges"

# Taken from a transaction's first delivery and never overwritten.
_FIRST_DELIVERY_COLUMNS = ("merchant_id", "amount", "currency", "status", "event_ts")


def initialize_ledger(payments_df: DataFrame, target: str) -> Store:
    """Initialize the ledger from the payment history, unless `target` already has a ledger."""
    store = Store(payments_df.sparkSession, target)
    if LEDGER not in store:
        with store.transaction() as txn:
            txn.upsert(
                LEDGER, _build_ledger_entries(payments_df, "history"), TRANSACTION_KEY
            )
    return store


def upsert_feed(feed_df: DataFrame, store: Store) -> None:
    """Upsert the feed's valid transactions into the ledger and append rejected ones to the dead-letter table.

    `feed_df` must cover a contiguous offset range per partition. Merged ranges are committed with
    the ledger and skipped on later runs, so repeated or overlapping feeds are counted only once.
    """
    with store.transaction() as txn:
        merged_ranges_df = txn.read(MERGED_RANGES)
        if merged_ranges_df is not None:
            ranges_df = merged_ranges_df.groupBy("log_partition").agg(
                collect_list(struct("start", "end")).alias("merged")
            )
            is_merged = exists(
                "merged",
                lambda bounds: col("log_offset").between(
                    bounds["start"], bounds["end"]
                ),
            )
            feed_df = lookup_join(feed_df, ranges_df, ["log_partition"], "left").filter(
                isnull("merged") | ~is_merged
            )
        required_columns = (
            *ORIGIN_COLUMNS,
            "msg_key",
            "reason",
            "raw",
            *TRANSACTION_KEY,
            *_FIRST_DELIVERY_COLUMNS,
        )
        validated_df = materialize(
            validate_transactions(feed_df).select(*required_columns)
        )
        valid_df = validated_df.filter(~is_rejected())
        existing_df = txn.read(LEDGER, matching=valid_df.select(*TRANSACTION_KEY))
        txn.upsert(
            LEDGER,
            _merge_ledger_entries(_build_ledger_entries(valid_df, "feed"), existing_df),
            TRANSACTION_KEY,
        )
        txn.append(DEAD_LETTERS, dead_letters(validated_df))
        offset_bounds = F.min("log_offset").alias("start"), F.max("log_offset").alias(
            "end"
        )
        txn.append(
            MERGED_RANGES, validated_df.groupBy("log_partition").agg(*offset_bounds)
        )


def _build_ledger_entries(payments_df: DataFrame, origin: str) -> DataFrame:
    entries_df = sorted_aggregate(
        payments_df,
        TRANSACTION_KEY,
        F.min(struct(*ARRIVAL_ORDER, *_FIRST_DELIVERY_COLUMNS)).alias("first"),
        F.max(struct(*ARRIVAL_ORDER, "status"))["status"].alias("last_status"),
        count("*").alias("deliveries"),
    )
    first_delivery = (f"first.{name}" for name in _FIRST_DELIVERY_COLUMNS)
    return entries_df.select(
        *TRANSACTION_KEY,
        *first_delivery,
        "last_status",
        "deliveries",
        lit(origin).alias("origin"),
    )


def _merge_ledger_entries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    def old_col(name: str) -> Column:
        return col(f"old.{name}")

    def new_col(name: str) -> Column:
        return col(f"new.{name}")

    return (
        incoming_df.alias("new")
        .join(ledger_df.alias("old"), list(TRANSACTION_KEY), "left")
        .select(
            *TRANSACTION_KEY,
            *(
                coalesce(old_col(name), new_col(name)).alias(name)
                for name in _FIRST_DELIVERY_COLUMNS
            ),
            new_col("last_status"),
            (zeroifnull(old_col("deliveries")) + new_col("deliveries")).alias(
                "deliveries"
            ),
            when(old_col("origin") != new_col("origin"), "both")
            .otherwise(new_col("origin"))
            .alias("origin"),
        )
    )
