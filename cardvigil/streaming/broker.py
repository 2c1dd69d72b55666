"""Run the streaming monitor with message broker topics as its sources and sinks.

Spark has no transactional Kafka producer, so the store serves as an outbox. Read offsets, state
and all five outputs are committed there atomically, and each commit is then published to the topics
`<namespace>.<output>`. After a crash in between, that commit is republished with the same message ids.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardvigil.functions.columns import union_all
from cardvigil.jobs.outputs import namespace_folder
from cardvigil.operators.messages import OUTPUTS
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.sources import kafka
from cardvigil.sources.store import Store
from cardvigil.streaming.monitor import compact_if_needed, monitor_job


def start_monitor_on_records(
    transactions: DataFrame,
    merchants: DataFrame,
    send: Callable[[DataFrame], None],
    target: str,
    namespace: str,
    progress: str,
    *,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
    partitions: int = 0,
) -> StreamingQuery:
    """Start or resume the monitor on two streams of broker records, passing each commit's records to `send`."""

    def publish_commit(store: Store) -> None:
        names = (output.name for output in OUTPUTS)
        send(
            union_all(
                kafka.to_records(store.last_written(name), f"{namespace}.{name}")
                for name in names
            )
        )
        compact_if_needed(store)

    job = monitor_job(
        *map(kafka.from_records, (transactions, merchants)),
        rules=rules,
        partitions=partitions,
    )
    return job.start(
        namespace_folder(target, namespace), progress, interval, publish_commit
    )


def start_monitor_on_kafka(
    spark: SparkSession,
    servers: str,
    source: str,
    merchants: str,
    target: str,
    namespace: str,
    progress: str,
    *,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
    partitions: int = 0,
    max_batch_rows: int | None = None,
) -> StreamingQuery:
    """Start or resume the full monitor on the Kafka topics `source` and `merchants`.

    `max_batch_rows` limits only the transaction feed, so the merchant directory is still fully loaded first.
    """
    streams = kafka.stream_topic(
        spark, servers, source, max_batch_rows
    ), kafka.stream_topic(spark, servers, merchants)
    send = partial(kafka.send_records, servers=servers)
    return start_monitor_on_records(
        *streams,
        send,
        target,
        namespace,
        progress,
        rules=rules,
        interval=interval,
        partitions=partitions,
    )
