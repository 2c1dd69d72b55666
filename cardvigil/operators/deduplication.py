"""Transaction deduplication and detection of conflicting duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, struct, when

from cardvigil.functions.columns import sorted_aggregate
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import salted_join
from cardvigil.schemas import (
    ARRIVAL_ORDER,
    ORIGIN_COLUMNS,
    LOG_POSITION_COLUMNS,
    TRANSACTION_KEY,
)

# Columns that must match for two deliveries to be the same version of a transaction.
VERSION_COLUMNS = ("card_id", "merchant_id", "amount", "currency", "status", "event_ts")


def first_deliveries(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by card and transaction ID, keeping the first arrival, with no time limit on duplicates.

    The result contains the key, the log position, the requested `columns` (by default all others)
    and a `deliveries` count. Request only the columns you need to reduce the shuffle size.
    """
    value_columns = columns or [
        name
        for name in payments.columns
        if name not in (*TRANSACTION_KEY, *LOG_POSITION_COLUMNS)
    ]
    first_record = F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first")
    delivery_count = count("*").alias("deliveries")
    deduplicated = sorted_aggregate(
        payments, TRANSACTION_KEY, first_record, delivery_count
    )
    return deduplicated.select(
        *TRANSACTION_KEY,
        *(f"first.{name}" for name in (*value_columns, *LOG_POSITION_COLUMNS)),
        "deliveries",
    )


def find_conflicting_duplicates(payments: DataFrame) -> DataFrame:
    """Return transaction IDs whose duplicates have conflicting values, along with the columns that differ."""
    duplicate_ids = materialize(
        payments.groupBy("tx_id").count().filter(col("count") > 1).select("tx_id")
    )
    conflicting_columns = (
        when(F.min(name) != F.max(name), name) for name in VERSION_COLUMNS
    )
    return (
        salted_join(
            payments.select("tx_id", *VERSION_COLUMNS, *ORIGIN_COLUMNS),
            duplicate_ids,
            ["tx_id"],
            "semi",
        )
        .groupBy("tx_id", *VERSION_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("record_ts").alias("first"),
            F.max("record_ts").alias("last"),
        )
        .groupBy("tx_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("versions"),
            count_distinct("card_id").alias("cards"),
            concat_ws(",", *conflicting_columns).alias("differing"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter(col("versions") > 1)
    )
