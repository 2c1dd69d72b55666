"""Kafka source and sink. Requires Spark's `spark-sql-kafka` connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, sha2, struct, to_json

MESSAGE_ID_HEADER = "message-id"


def stream_topic(
    spark: SparkSession, servers: str, topic: str, max_batch_rows: int | None = None
) -> DataFrame:
    """Stream a topic's committed records from the earliest offset, in the Kafka source schema."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_batch_rows is not None:
        options["maxOffsetsPerTrigger"] = str(max_batch_rows)
    return spark.readStream.format("kafka").options(**options).load()


def send_records(records: DataFrame, servers: str) -> None:
    """Write the output of `to_records` to Kafka."""
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("record_ts"),
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
    )


def to_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert keyed messages to the Kafka sink schema.

    A header carries a digest of the entire stored row, so consumers can deduplicate redelivered
    records without dropping distinct messages that have the same key and value.
    """
    digest = sha2(to_json(struct(*messages.columns), {"timeZone": "UTC"}), 256)
    header = struct(
        lit(MESSAGE_ID_HEADER).alias("key"), digest.cast("binary").alias("value")
    )
    return messages.select(
        lit(topic).alias("topic"),
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(header).alias("headers"),
    )
