"""Tests that compacting a daily partition limits each task's work to writing one file of the target size."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_add, lit, md5, nullif

from cardvigil.jobs import compaction
from cardvigil.operators.messages import DEAD_LETTERS, OUTPUT_DAY
from cardvigil.sources.store import Store
from tests.support.results import assert_same_rows, collect_rows

TABLE = DEAD_LETTERS.name


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with two days of synthetic messages. Each is written twice, and some have a null key."""
    row_id = col("id").cast("int")
    messages = spark.range(2000, numPartitions=12).select(
        nullif(row_id % 7, lit(0)).cast("string").alias("msg_key"),
        md5(row_id.cast("string")).alias("msg_value"),
        date_add(lit(date(2025, 3, 29)), row_id % 2).alias(OUTPUT_DAY),
    )
    store = Store(spark, tmp_path)
    for _ in range(2):
        with store.transaction() as txn:
            txn.append(TABLE, messages, by=col(OUTPUT_DAY))
    return store


def test_partitions_are_rewritten_without_sorting(store, monkeypatch, capsys):
    partition_by_args = []

    def spy_parquet(writer, path, original_parquet=DataFrameWriter.parquet, **options):
        writer._df.explain()
        partition_by_args.append(options.get("partitionBy"))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    compaction.compact(store)

    # Spark also sorts each task's rows for a partitionBy write or a round-robin repartition.
    assert partition_by_args and not any(partition_by_args)
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Sort" not in plans and "RoundRobin" not in plans


def test_large_partition_is_split_evenly_into_target_size_files(store, monkeypatch):
    messages = collect_rows(store.read(TABLE))
    partition_bytes = (
        sum(size for folder in store.folders(TABLE) for size in folder.file_sizes()) / 2
    )
    monkeypatch.setattr(compaction, "FILE_BYTES", int(partition_bytes / 4.5))
    monkeypatch.setattr(compaction, "_SMALL_FILE_BYTES", compaction.FILE_BYTES // 4)

    compaction.compact(store)

    assert_same_rows(collect_rows(store.read(TABLE)), messages)
    for day in (date(2025, 3, 29), date(2025, 3, 30)):
        files = [
            pq.read_table(path, partitioning=None)
            for path in store.read(TABLE, [str(day)]).inputFiles()
        ]
        assert [set(file[OUTPUT_DAY].to_pylist()) for file in files] == [{day}] * 5
        assert all(300 < file.num_rows < 500 for file in files)
    compaction.compact(store)
    assert store.version == 3


def test_regroup_rejects_upserted_table(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.upsert("totals", spark.range(2), ["id"], by=col("id"))
    with pytest.raises(ValueError, match="upserted"), store.transaction() as txn:
        txn.regroup("totals", {"0": 1})
