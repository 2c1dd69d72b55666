"""Archive queries. Each writes a folder of dumps as text files and runs one job on it."""

from pyspark.sql import DataFrame, SparkSession

from cardvigil.jobs.archive import (
    MERCHANT_TOPIC,
    TRANSACTION_TOPIC,
    backfill_archive,
    read_replayed_messages,
    replay_archive,
)
from cardvigil.operators import replay
from cardvigil.plans.targets import NAMESPACE, create_scratch_target
from cardvigil.sources import archive
from cardvigil.sources.tables import read_archive_lines, read_feed, read_merchant_log


def read_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every non-blank line of the dumps, with its topic and line number."""
    return archive.read_topic_archive(
        spark, _prepare_dump_folder(spark, data_dir)
    ).drop("raw", "latest_ts_ms")


def write_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction feed and the merchant log as dumps, and read them back."""
    logs = {
        TRANSACTION_TOPIC: read_feed(spark, data_dir),
        MERCHANT_TOPIC: read_merchant_log(spark, data_dir),
    }
    archive_dir = create_scratch_target(spark)
    archive.write_topic_archive(logs, archive_dir)
    return archive.read_topic_archive(spark, archive_dir).drop("raw", "latest_ts_ms")


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and malformed lines in the archive, per topic and in total."""
    return replay.topic_message_counts(
        archive.read_unnumbered_archive(spark, _prepare_dump_folder(spark, data_dir))
    )


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dumps into one keyed log per topic, and return the messages with their replay sequence numbers."""
    messages = read_replayed_messages(
        replay_archive(
            spark, _prepare_dump_folder(spark, data_dir), create_scratch_target(spark)
        )
    )
    return messages.selectExpr(
        "replay_no",
        "topic",
        "log_offset AS line_no",
        "msg_key",
        "msg_value",
        "record_ts",
    )


def _prepare_dump_folder(spark: SparkSession, data_dir: str) -> str:
    archive_dir = create_scratch_target(spark)
    archive.restore_dumps(read_archive_lines(spark, data_dir), archive_dir)
    return archive_dir
