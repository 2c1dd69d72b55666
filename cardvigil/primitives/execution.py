"""Helpers for truncating lineage, bounding task size, and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from cardvigil.sources.folders import (
    read_parquet,
    scratch_folder,
    scratch_scope,
    write_parquet,
)

SLICE_ROWS_SETTING = "spark.cardvigil.sliceRows"
SKEW_THRESHOLD_SETTING = "spark.cardvigil.hotShare"

_DEFAULT_SLICE_ROWS = 100
_MAX_DEFAULT_SKEW_THRESHOLD = 0.05

Result = TypeVar("Result")


def get_slice_rows(spark: SparkSession) -> int:
    """Return the size, in rows, of the smallest slices a group is split into."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_skew_threshold(spark: SparkSession) -> float:
    """Return the input fraction above which a group is split (default: 1 / shuffle task count, capped at 5%)."""
    return float(
        spark.conf.get(
            SKEW_THRESHOLD_SETTING,
            str(min(1 / get_shuffle_task_count(spark), _MAX_DEFAULT_SKEW_THRESHOLD)),
        )
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a Parquet table in shared scratch storage and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning in later scans, and
    gives the planner accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    table_dir = scratch_folder(rows.sparkSession, "table")
    write_parquet(rows, table_dir, *partition_by)
    return read_parquet(rows.sparkSession, rows.schema, table_dir)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them during the write, counting only those matching `condition` if given."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate scratch tables."""
    table_dir = scratch_folder(spark, "table")
    with scratch_scope(spark):
        result_df = compute()
        write_parquet(result_df, table_dir)
    return read_parquet(spark, result_df.schema, table_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Submit a Spark action in the caller's job group, so that cancelling the caller cancels it too."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that their stages share cluster resources."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
