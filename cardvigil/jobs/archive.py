"""Replay and backfill jobs that read a folder of archived topic dumps."""

from datetime import timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardvigil.functions.columns import union_all
from cardvigil.jobs.monitor import write_outputs
from cardvigil.jobs.outputs import open_namespace
from cardvigil.operators.replay import (
    archive_to_messages,
    has_valid_timestamp,
    malformed_lines,
    merge_topics,
    topic_message_counts,
    get_invalid_timestamp_lines,
)
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import MESSAGE_COLUMNS
from cardvigil.sources.archive import list_archived_topics, read_topic_archive
from cardvigil.sources.store import Store, Transaction

MALFORMED_LINES = "lines.quarantine"
UNDATABLE_LINES = "lines.undatable"
TOPIC_COUNTS = "topic_counts"
TRANSACTION_TOPIC = "pay.transactions"
MERCHANT_TOPIC = "pay.merchants"


def log_table_name(topic: str) -> str:
    """Return the table name for a replayed topic."""
    return f"log.{quote(topic, safe='')}"


def replay_archive(spark: SparkSession, archive_dir: str, target: str) -> Store:
    """Write the dumps as one keyed message log per topic, along with topic counts and malformed lines.

    Messages keep their original timestamps, and `replay_no` gives their order across all topics.
    Messages with out-of-range timestamps are also quarantined, and counted as `undatable`.
    """
    store = Store(spark, target)
    topics = list_archived_topics(spark, archive_dir)
    archive_df = read_topic_archive(spark, archive_dir)
    with store.transaction() as txn:
        _write_archive_report(archive_df, topics, txn)
        merged_df = merge_topics(archive_df)
        for topic in topics:
            txn.replace(log_table_name(topic), merged_df.filter(col("topic") == topic))
    return store


def read_replayed_messages(store: Store) -> DataFrame:
    """Read and union all topic logs written by `replay_archive`."""
    return union_all(
        store.read(log_table_name(topic)) for topic in store.notes["topics"]
    )


def backfill_archive(
    spark: SparkSession,
    archive_dir: str,
    target: str,
    namespace: str,
    rules: Rules = DEFAULT_RULES,
    transaction_topic: str = TRANSACTION_TOPIC,
    merchant_topic: str = MERCHANT_TOPIC,
) -> Store:
    """Run the batch monitor on archived transaction and merchant topics, overwriting the namespace's outputs."""
    store = open_namespace(spark, target, namespace)
    topics = list_archived_topics(spark, archive_dir)
    archive_df = read_topic_archive(spark, archive_dir)
    # Leave a margin so timestamps do not overflow when the rules add window sizes and grace periods.
    margin = 2 * max(rules.window_sizes) + rules.grace

    def read_topic(topic: str) -> DataFrame:
        return archive_to_messages(
            archive_df.filter(has_valid_timestamp(margin) & (col("topic") == topic))
        ).select(*MESSAGE_COLUMNS)

    with store.transaction() as txn:
        _write_archive_report(archive_df, topics, txn, margin)
        write_outputs(
            read_topic(transaction_topic), read_topic(merchant_topic), txn, rules
        )
    return store


def _write_archive_report(
    archive_df: DataFrame,
    topics: list[str],
    txn: Transaction,
    margin: timedelta = timedelta(0),
) -> None:
    txn.notes["topics"] = topics
    txn.replace(MALFORMED_LINES, malformed_lines(archive_df))
    txn.replace(UNDATABLE_LINES, get_invalid_timestamp_lines(archive_df, margin))
    txn.replace(
        TOPIC_COUNTS,
        topic_message_counts(
            archive_df, undatable=~col("malformed") & ~has_valid_timestamp(margin)
        ),
    )
