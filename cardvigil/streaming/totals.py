"""Per-key running totals over a stream's full history, kept in Spark's state store.

Rules need a card's totals as of the start of a micro-batch, but a streaming aggregation emits them as
of the end. The aggregation is therefore fed one batch behind: the current batch's rows only look up
their keys. Their own totals, one row per key, are written to a staging directory that the aggregation
ingests with the next batch. Both inputs are partially aggregated before the shuffle, so hot keys do not
cause skew, and a batch accesses only its own keys regardless of state size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct

from cardvigil.functions.columns import union_all
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Measures, group_totals
from cardvigil.sources.folders import Location, read_parquet
from cardvigil.sources.landing import LandingFolder

TOTALS = "_totals"
_BATCH = "batch"


@dataclass(frozen=True)
class RunningTotalsSpec:
    """The keys and measures that define a job's running totals.

    Attributes:
        lookups: A stream of only the key columns, all nullable, covering at least the keys of the job's rows.
        measures: The aggregates to maintain for each key.
        counted: An optional filter selecting the rows that contribute to the totals.
        initial_table: An optional table in the job's store that holds the initial totals.
    """

    lookups: DataFrame
    measures: Measures
    counted: Column | None = None
    initial_table: str | None = None

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return self.lookups.columns

    @property
    def merging(self) -> Measures:
        """The measures used to merge partial totals."""
        return {
            name: type(measure)(col(name)) for name, measure in self.measures.items()
        }

    def of(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate the rows that pass the `counted` filter by the key columns and `extra_keys`."""
        filtered_df = df if self.counted is None else df.filter(self.counted)
        return group_totals(filtered_df, [*self.keys, *extra_keys], self.measures)


class TotalsStagingDir:
    """The directory that stages each micro-batch's totals for the state store. It is part of the checkpoint."""

    def __init__(self, spec: RunningTotalsSpec, stream: DataFrame, directory: Location):
        self._totals = spec
        self._stream = stream
        self._folder = directory
        self._schema = spec.of(stream).withColumn(_BATCH, lit(0).cast("bigint")).schema
        self._landing = LandingFolder(stream.sparkSession, directory.path, self._schema)
        self._own: list[int] = []

    def stream(self) -> DataFrame:
        """Union the job's stream with the stored totals for its keys, held in the `TOTALS` struct column."""
        aggregates = (
            measure.aggregate(name).alias(name)
            for name, measure in self._totals.measures.items()
        )
        by_key = union_all([self._totals.lookups, self._landing.stream()]).groupBy(
            self._totals.keys
        )
        stored_totals = by_key.agg(*aggregates, F.max(_BATCH).alias(_BATCH)).filter(
            isnotnull(_BATCH)
        )
        return union_all(
            [self._stream, stored_totals.select(struct("*").alias(TOTALS))]
        )

    def earlier(
        self, batch_df: DataFrame, batch_id: int, last_ingested_id: int
    ) -> tuple[DataFrame, int]:
        """Return the totals prior to a materialized batch and the id of the last batch ingested into state.

        `last_ingested_id` is that id as of the previous batch. An available-now run lists its input
        files only at startup, so totals staged during the run are read directly.
        """
        prior_totals = batch_df.filter(isnotnull(TOTALS)).select(f"{TOTALS}.*")
        while self._own and self._own[0] <= last_ingested_id:
            self._delivery(self._own.pop(0)).remove()
        last_ingested_id = prior_totals.agg(
            greatest(F.max(_BATCH), lit(last_ingested_id))
        ).first()[0]
        pending_dirs = [
            batch_dir
            for batch_dir in map(self._delivery, range(last_ingested_id + 1, batch_id))
            if batch_dir.exists()
        ]
        if pending_dirs:
            combined_df = prior_totals.unionByName(
                read_parquet(batch_df.sparkSession, self._schema, *pending_dirs)
            )
            prior_totals = materialize(
                group_totals(combined_df, self._totals.keys, self._totals.merging)
            )
        return prior_totals.drop(_BATCH), last_ingested_id

    def hand_in(
        self, batch_df: DataFrame, batch_id: int, initial_totals: DataFrame | None
    ) -> None:
        """Stage a batch's totals idempotently, skipping the write if an earlier attempt completed it before failing."""
        batch_dir = self._delivery(batch_id)
        if not batch_dir.exists():
            totals = union_all([self._totals.of(batch_df), initial_totals]).withColumn(
                _BATCH, lit(batch_id).cast("bigint")
            )
            self._landing.deliver(totals, batch_dir.name)
            self._own.append(batch_id)

    def _delivery(self, batch_id: int) -> Location:
        return self._folder / f"{_BATCH}-{batch_id:010d}"
