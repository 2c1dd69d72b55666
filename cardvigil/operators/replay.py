"""Turns the lines of an archive back into keyed messages, in the order in which they were sent."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, timestamp_millis

from cardvigil.functions.columns import union_all
from cardvigil.functions.instants import to_micros
from cardvigil.primitives.ordered import with_row_numbers
from cardvigil.sources.archive import DUMP_SUFFIX


def has_valid_timestamp(margin: timedelta = timedelta(0)) -> Column:
    """Whether a line is readable and a timestamp can hold its time, with `margin` to spare on either side."""
    limit = (2**63 - 1 - to_micros(margin)) // 1000
    return ~col("malformed") & col("ts_ms").between(-limit, limit)


def archive_to_messages(lines: DataFrame, *extra: str) -> DataFrame:
    """Datable lines as messages of a one-partition log per topic, with their own time. A null key becomes empty."""
    return lines.select(
        *extra,
        "topic",
        coalesce("msg_key", lit("")).alias("msg_key"),
        "msg_value",
        timestamp_millis("ts_ms").alias("record_ts"),
        lit(0).alias("log_partition"),
        col("line_no").alias("log_offset"),
    )


def merge_topics(archive: DataFrame) -> DataFrame:
    """The `archived_messages`, merged by time into one sequence `replay_no` without reordering any dump.

    A message cannot leave before the ones ahead of it in its dump, so it is due at the largest time
    up to its line. Sorting by that time is the same as always taking the earliest head of a dump.
    """
    messages = archive_to_messages(
        archive.filter(has_valid_timestamp()), "latest_ts_ms"
    )
    order = "latest_ts_ms", concat("topic", lit(DUMP_SUFFIX)), "log_offset"
    return with_row_numbers(messages, order, "replay_no").drop("latest_ts_ms")


def get_invalid_timestamp_lines(
    archive: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """The readable lines that are not `is_datable`, such as those stamped in nanoseconds."""
    lines = archive.filter(~col("malformed") & ~has_valid_timestamp(margin))
    return lines.select("topic", "line_no", "msg_key", "msg_value", "ts_ms")


def malformed_lines(archive: DataFrame) -> DataFrame:
    """The lines that could not be read, untouched."""
    return archive.filter("malformed").select("topic", "line_no", "raw")


def topic_message_counts(archive: DataFrame, **conditions: Column) -> DataFrame:
    """Messages, malformed lines and the lines that meet each condition, per topic and in a total row without one."""
    conditions = {
        "messages": ~col("malformed"),
        "malformed_lines": col("malformed"),
        **conditions,
    }
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    topics = archive.groupBy("topic").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return union_all(
        [
            topics,
            topics.agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in counts)),
        ]
    )
