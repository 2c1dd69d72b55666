"""Write a stream to a store with exactly-once semantics for each micro-batch."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from cardvigil.primitives.execution import run_concurrently, materialize
from cardvigil.session import is_local_mode
from cardvigil.sources.folders import Location, scratch_scope
from cardvigil.sources.store import Store, Transaction
from cardvigil.streaming.steps import Step, split_into_steps
from cardvigil.streaming.totals import TOTALS, RunningTotalsSpec, TotalsStagingDir

STATE_PARTITIONS_SETTING = "spark.cardvigil.statePartitions"

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


class StateSize(Enum):
    """How much state a stream's aggregations and joins keep in Spark's state store."""

    NONE = auto()
    SMALL = auto()
    LARGE = auto()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each of its micro-batches to a store.

    Outputs, cross-batch state and the batch id are committed atomically. If the job fails before
    that commit, nothing is visible and Spark replays the batch. If it fails between the commit and
    Spark's own checkpoint, the replayed batch is detected by its id and skipped.

    Attributes:
        stream: The streaming DataFrame.
        apply: Writes the results of one micro-batch, or of one step of it.
        output_mode: Spark's output mode for the stream.
        state: The size of the stream's own state. Large state is kept in RocksDB instead of on
            the heap, unless the session already configures a state store provider.
        totals: Running totals passed to each step as `earlier`. They use large state and update mode.
        reread: Whether `apply` reads its input more than once, in which case it is materialized.
    """

    stream: DataFrame
    apply: Callable[[Step, Transaction], None]
    output_mode: str = "append"
    state: StateSize = StateSize.NONE
    totals: RunningTotalsSpec | None = None
    reread: bool = False

    @classmethod
    def with_totals(
        cls,
        stream: DataFrame,
        apply: Callable[[Step, Transaction], None],
        totals: RunningTotalsSpec,
    ) -> "StreamJob":
        """Build a job in which each step starts from the running `totals` of all preceding input."""
        return cls(stream, apply, "update", StateSize.LARGE, totals, reread=True)

    def start(
        self,
        target: str,
        progress: str,
        interval: str | None = None,
        after_commit: Callable[[Store], None] | None = None,
        step_rows: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            target: Root folder of the store.
            progress: Spark's checkpoint location. It is permanently tied to `target`.
            interval: Trigger interval, such as "10 seconds". If omitted, the job stops
                once it has processed all available input.
            after_commit: Called after each commit and before Spark checkpoints it, so at least once.
            step_rows: For a stream of log messages, the maximum number per commit. After a restart,
                an unfinished micro-batch is read again, but committed steps are skipped.

        `STATE_PARTITIONS_SETTING` sets the number of partitions for the stream's own state, which is
        fixed on the first start. It defaults to the session's shuffle partitions, capped at one per
        core in local mode.
        """
        if step_rows is not None and step_rows < 1:
            raise ValueError("step_rows must be positive")
        spark = self.stream.sparkSession
        staging = self.totals and TotalsStagingDir(
            self.totals, self.stream, Location(spark.sparkContext, progress) / "totals"
        )
        run = _JobRun(
            self,
            Store(spark, target),
            staging,
            after_commit or (lambda store: None),
            step_rows,
        )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            (staging.stream() if staging else self.stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(progress))
            .trigger(**trigger)
            .foreachBatch(run.take)
        )
        settings = {}
        if (
            self.state is StateSize.LARGE
            and spark.conf.get(_PROVIDER_SETTING, None) is None
        ):
            settings |= _ROCKSDB_SETTINGS
        if self.state is not StateSize.NONE:
            settings[_SHUFFLE_SETTING] = _state_partitions(spark)
        with _temporary_settings(spark, settings):
            return writer.start()


@dataclass(frozen=True)
class _JobRun:
    """A single run of a streaming job."""

    job: StreamJob
    store: Store
    inbox: TotalsStagingDir | None
    after_commit: Callable[[Store], None]
    step_rows: int | None

    def take(self, df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, skipping anything an earlier attempt already committed."""
        notes = self.store.refresh().notes
        target = self.store.root.path
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if notes.get("query_id", query_id) != query_id:
            raise ValueError(f"{target} was written with another progress folder")
        expected_id = notes.get("batch", -1) + 1
        if batch_id > expected_id:
            raise ValueError(
                f"the progress folder is ahead of {target}; some input would be skipped"
            )

        if batch_id < expected_id or notes.get("taken"):
            self.after_commit(self.store)
        if batch_id == expected_id:
            with scratch_scope(df.sparkSession):
                self._commit(
                    materialize(df) if self.job.reread or self.step_rows else df,
                    batch_id,
                    query_id,
                )
        elif self.job.state is not StateSize.NONE:
            # The batch is already committed, but Spark's state store only advances if it is evaluated.
            df.write.format("noop").mode("append").save()

    def _commit(self, df: DataFrame, batch_id: int, query_id: str) -> None:
        """Commit the remaining steps. Only the final step records the batch id and stages the batch's totals."""
        spark = df.sparkSession
        store = self.store
        staging = self.inbox
        batch = Step(df)
        final_tasks = []
        final_notes = {"batch": batch_id}
        if staging is not None:
            input_df = df.filter(isnull(TOTALS)).drop(TOTALS)
            initial_df = None
            if batch_id == 0:
                initial_df, prior_df = self._initial_totals(input_df)
            else:
                prior_df, final_notes["absorbed"] = staging.earlier(
                    df, batch_id, store.notes.get("absorbed", -1)
                )
            if batch_id > 0 and input_df.isEmpty():
                # No new input: this batch contains only the totals staged by the previous one.
                with store.transaction(spark) as txn:
                    txn.notes.update(final_notes)
                return
            batch = Step(input_df, prior_df)
            final_tasks = [partial(staging.hand_in, input_df, batch_id, initial_df)]

        cursor = store.notes.get("taken", 0)
        steps = (
            split_into_steps(batch, self.step_rows, cursor, self.job.totals)
            if self.step_rows or cursor
            else [batch]
        )
        for step in steps:
            tasks, notes = ([], {}) if step.taken else (final_tasks, final_notes)
            with scratch_scope(spark), store.transaction(spark) as txn:
                run_concurrently(spark, [partial(self.job.apply, step, txn), *tasks])
                txn.notes.update(notes, query_id=query_id, taken=step.taken)
            self.after_commit(store)

    def _initial_totals(
        self, df: DataFrame
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the store's initial totals and the subset matching the keys in `df`, or (None, None) if absent."""
        spec = self.job.totals
        if spec.initial_table not in self.store:
            return None, None
        initial_df = Store(df.sparkSession, self.store.root.path).read(
            spec.initial_table
        )
        return initial_df, initial_df.join(
            df.select(spec.keys).distinct(), spec.keys, "semi"
        )


def _state_partitions(spark: SparkSession) -> str:
    num_partitions = int(spark.conf.get(_SHUFFLE_SETTING))
    if is_local_mode(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return spark.conf.get(STATE_PARTITIONS_SETTING, str(num_partitions))


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored afterwards."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
