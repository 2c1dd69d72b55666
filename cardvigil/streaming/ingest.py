"""Streaming jobs that validate and deduplicate the raw feed."""

from pyspark.sql import DataFrame

from cardvigil.operators.validation import (
    dead_letters,
    valid_transactions,
    validate_transactions,
)
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS, TRANSACTION_KEY
from cardvigil.sources.store import Transaction
from cardvigil.streaming.feed import FeedBatch
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.rules import drop_repeats
from cardvigil.streaming.steps import Step

TRANSACTIONS = "transactions"
DEAD_LETTERS_TABLE = "dead_letters"
UNIQUE_TRANSACTIONS = "unique_transactions"


def ingest_job(feed: DataFrame) -> StreamJob:
    """Build a job that routes each message to exactly one of two tables: transactions or dead letters."""

    def route_messages(step: Step, txn: Transaction) -> None:
        txn.append(TRANSACTIONS, valid_transactions(step.rows))
        txn.append(DEAD_LETTERS_TABLE, dead_letters(step.rows))

    return StreamJob(validate_transactions(feed), route_messages, reread=True)


def deduplicate_job(
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fields: tuple[str, ...] = ("amount", "status"),
) -> StreamJob:
    """Build a job that deduplicates valid transactions, dropping ids seen in the last few minutes.

    The output contains `fields` in addition to the transaction key and origin columns.
    """

    def append_deduplicated(step: Step, txn: Transaction) -> None:
        unique_df = drop_repeats(FeedBatch(step, txn, rules), *fields)
        txn.append(
            UNIQUE_TRANSACTIONS,
            unique_df.select(
                *LOG_POSITION_COLUMNS, *TRANSACTION_KEY, *fields, "record_ts"
            ),
        )

    validated_df = validate_transactions(feed).select(
        *ORIGIN_COLUMNS, "reason", *TRANSACTION_KEY, *fields
    )
    return StreamJob(validated_df, append_deduplicated, reread=True)
