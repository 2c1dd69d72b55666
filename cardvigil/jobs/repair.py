"""Recover dead letters that were rejected only for formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardvigil.operators.feed_quality import repair_dead_letters
from cardvigil.operators.messages import encode_records
from cardvigil.operators.validation import dead_letters, is_rejected, valid_transactions
from cardvigil.primitives.execution import materialize
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS, TRANSACTION_FIELDS
from cardvigil.sources.store import Store, publish

RECOVERED = "recovered"
DEAD_LETTERS = "dead_letters"
OUTCOMES = "outcomes"


def run_repair(dead_letters_df: DataFrame, target: str) -> Store:
    """Write recovered messages as a keyed feed for replay, the rest unchanged, and each repair outcome."""
    retried_df = materialize(repair_dead_letters(dead_letters_df))
    repaired_columns = (
        when(~is_rejected(), col(name)).alias(name)
        for name in ("card_id", "amount", "currency", "status")
    )
    tables = {
        RECOVERED: encode_records(
            valid_transactions(retried_df),
            "card_id",
            TRANSACTION_FIELDS,
            ORIGIN_COLUMNS,
        ),
        DEAD_LETTERS: dead_letters(retried_df.withColumn("msg_key", col("old_key"))),
        OUTCOMES: retried_df.select(
            *LOG_POSITION_COLUMNS,
            "old_reason",
            col("reason").alias("new_reason"),
            *repaired_columns
        ),
    }
    return publish(target, tables)
