"""Test store commits and the lifecycle of scratch tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error

from cardvigil.primitives.execution import (
    run_concurrently,
    materialize,
    materialize_result,
)
from cardvigil.sources import store as store_module
from cardvigil.sources.folders import scratch_folder, scratch_scope
from cardvigil.sources.store import Store, publish
from tests.support.results import collect_sorted_values


def make_ids_df(spark, *values):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias("id")
    )


def test_failed_write_rolls_back_transaction(spark, tmp_path):
    store = publish(tmp_path, {"a": make_ids_df(spark, 1)}, note="first")
    with pytest.raises(PySparkException, match="broken"), store.transaction() as txn:
        txn.notes["note"] = "second"
        txn.append("a", make_ids_df(spark, 2))
        txn.replace(
            "b",
            make_ids_df(spark, 3).select(raise_error("broken").cast("int").alias("id")),
        )

    reopened = Store(spark, tmp_path)
    assert (
        collect_sorted_values(reopened.read("a"), "id"),
        "b" in reopened,
        reopened.notes,
    ) == ([1], False, {"note": "first"})
    assert [path.name for path in tmp_path.iterdir()] == ["commit-0000000001"]


def test_reader_keeps_its_snapshot_until_refresh(spark, tmp_path):
    target = tmp_path / "odd [name] {x}"
    reader = Store(spark, publish(target, {"a": make_ids_df(spark, 1)}).root.path)
    publish(target, {"a": make_ids_df(spark, 2)})
    assert collect_sorted_values(reader.read("a"), "id") == [1]
    assert collect_sorted_values(reader.refresh().read("a"), "id") == [2]
    assert reader.superseded() == [f"{target}/commit-0000000001/a"]


def test_staging_dirs_are_superseded_only_once_their_version_is_committed(
    spark, tmp_path
):
    for staging_dir in ("_staging-1-killed", "_staging-2-running"):
        (tmp_path / staging_dir).mkdir()
    assert publish(tmp_path, {"a": make_ids_df(spark, 1)}).superseded() == [
        f"{tmp_path}/_staging-1-killed"
    ]


def test_appends_accumulate_across_non_consecutive_commits(spark, tmp_path):
    store = Store(spark, tmp_path)
    for row_id, table in enumerate("aaba"):
        with store.transaction() as txn:
            txn.append(table, make_ids_df(spark, row_id))
    assert collect_sorted_values(Store(spark, tmp_path).read("a"), "id") == [0, 1, 3]
    assert collect_sorted_values(store.last_written("b"), "id") == [2]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    stale_writer = Store(spark, tmp_path)
    publish(tmp_path, {"a": make_ids_df(spark, 1)})
    with pytest.raises(FileExistsError), stale_writer.transaction() as txn:
        txn.replace("a", make_ids_df(spark, 2))
    assert collect_sorted_values(stale_writer.refresh().read("a"), "id") == [1]


def test_upserts_survive_compaction_and_cleanup_deletes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "UPSERTS_BETWEEN_REWRITES", 2)
    monkeypatch.setattr(store_module, "COMMITS_KEPT_FOR_READERS", 1)
    with Store(spark, tmp_path).transaction() as txn:
        txn.upsert("t", make_ids_df(spark, 0, 99).withColumn("step", lit(0)), ["id"])

    store_module._owned_folders.remove(f"{tmp_path}/commit-0000000001/t")
    store = Store(spark, tmp_path)
    expected = {0: 0, 99: 0}
    for step in range(1, 7):
        upserted_id, deleted_id = step % 3, (step + 1) % 3
        with store.transaction() as txn:
            updates_df = make_ids_df(spark, upserted_id, deleted_id).withColumn(
                "step", lit(step)
            )
            txn.upsert("t", updates_df, ["id"], deleted=col("id") == deleted_id)
        expected[upserted_id] = step
        expected.pop(deleted_id, None)
        assert collect_sorted_values(store.read("t"), "id", "step") == sorted(
            expected.items()
        )

    assert sorted(
        int(path.parent.name[-1]) for path in tmp_path.glob("commit-*/t")
    ) == [1, 4, 5, 6, 7]


def test_partitions_are_read_and_compacted_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_BETWEEN_REWRITES", 1)
    store = Store(spark, tmp_path)
    for signed_ids in ([1, 2, 3, 4], [-1], [5, -2]):
        with store.transaction() as txn:
            updates_df = make_ids_df(spark, *signed_ids).selectExpr(
                "abs(id) AS id", "id < 0 AS gone"
            )
            txn.upsert("t", updates_df, ["id"], deleted=col("gone"), by=col("id") % 2)
    assert (
        collect_sorted_values(store.read("t"), "id"),
        collect_sorted_values(store.read("t", ["1"]), "id"),
    ) == ([3, 4, 5], [3, 5])
    assert {
        partition: len(folders)
        for partition, folders in store.folders_by_part("t").items()
    } == {"0": 2, "1": 1}
    assert store.superseded() == [
        f"{tmp_path}/commit-000000000{version}/t/part=1" for version in (1, 2)
    ]


def test_merge_on_read_sorts_only_delta_rows(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    store = Store(session, tmp_path)
    for _ in range(2):
        with store.transaction() as txn:
            txn.upsert("t", make_ids_df(session, 1), ["id"])
    store.read("t").explain()
    delta_plan, base_plan = capsys.readouterr().out.split("LeftAnti")
    assert "Window" in delta_plan and "commit-0000000001" not in delta_plan
    assert "Window" not in base_plan and "commit-0000000001" in base_plan


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="no table 'a'"):
        Store(spark, tmp_path).read("a")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    session = spark.newSession()
    unscoped_df = materialize(make_ids_df(session, 1))
    with scratch_scope(session):
        (scoped_file,) = materialize(make_ids_df(session, 2)).inputFiles()

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(session, "any").path.startswith(checkpoint_dir)
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert collect_sorted_values(unscoped_df, "id") == [1]


def test_materialize_result_deletes_only_scratch_tables_from_its_own_threads(spark):
    tables = {}

    def compute():
        (tables["helper"],) = run_concurrently(
            spark, [lambda: materialize(make_ids_df(spark, 1))]
        )
        with ThreadPoolExecutor() as unrelated_pool:
            tables["unrelated"] = unrelated_pool.submit(
                materialize, make_ids_df(spark, 2)
            ).result()
        return tables["helper"]

    assert collect_sorted_values(materialize_result(spark, compute), "id") == [1]
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in tables.values()
    ] == [False, True]
