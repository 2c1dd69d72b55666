"""Compact the streaming monitor's small files into a few files per output and day partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cardvigil.functions.columns import union_all
from cardvigil.jobs.outputs import open_namespace
from cardvigil.operators.messages import OUTPUT_DAY, OUTPUTS
from cardvigil.sources.store import Store

FILE_BYTES = 128 * 2**20

# A day partition is compacted only if its file count exceeds 1 + total bytes // _SMALL_FILE_BYTES.
_SMALL_FILE_BYTES = 32 * 2**20


def compact_outputs(
    spark: SparkSession, target: str, namespace: str, remove_replaced: bool = False
) -> Store:
    """Run `compact` on a namespace between two commits of its monitor.

    Replaced files are retained for in-flight queries and listed as superseded.
    With `remove_replaced`, those written by this process are deleted immediately.
    """
    store = open_namespace(spark, target, namespace)
    compact(store)
    if remove_replaced:
        store.remove_replaced()
    return store


def compact(store: Store) -> None:
    """Rewrite the five outputs' day partitions that have too many files, in one commit with no data changes."""
    plans = {
        output.name: _get_target_file_counts(store, output.name)
        for output in OUTPUTS
        if output.name in store
    }
    if not any(plans.values()):
        return
    with store.transaction() as txn:
        for table, file_counts in plans.items():
            if file_counts:
                txn.regroup(table, file_counts)


def get_output_file_stats(store: Store) -> DataFrame:
    """Count `messages`, non-null `distinct_keys` and `files` per output and day."""
    messages_df = union_all(
        store.read(output.name).select(
            lit(output.name).alias("output"),
            OUTPUT_DAY,
            "msg_key",
            col("_metadata.file_path").alias("file"),
        )
        for output in OUTPUTS
    )
    return messages_df.groupBy("output", OUTPUT_DAY).agg(
        count("*").alias("messages"),
        count_distinct("msg_key").alias("distinct_keys"),
        count_distinct("file").alias("files"),
    )


def _get_target_file_counts(store: Store, table: str) -> dict[str, int]:
    """Return the target file count for each day partition that needs compaction."""
    target_counts = {}
    for day, folders in store.folders_by_part(table).items():
        sizes = [size for folder in folders for size in folder.file_sizes()]
        if len(sizes) > 1 + sum(sizes) // _SMALL_FILE_BYTES:
            target_counts[day] = 1 + sum(sizes) // FILE_BYTES
    return target_counts
