"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardvigil.primitives.execution import get_skew_threshold, get_slice_rows
from cardvigil.schemas import LOG_POSITION_COLUMNS

# Slice size scales with the input so that the total number of slices across hot groups stays within this limit.
MAX_SLICES = 100_000
MAX_BROADCAST_ROWS = 100_000
_SAMPLES_PER_SLICE = 20

GROUP, CUTS = "_group", "_cuts"
_SALTS, _SALT = "_salts", "_salt"


def compute_hot_group_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, row_count: int | None = None
) -> pa.Table | None:
    """Return each hot group's key hash (`GROUP`) and the sorted boundaries (`CUTS`) that split it into even slices.

    A group is hot if its fraction of the rows exceeds `get_skew_threshold`, and each slice targets
    half that threshold. Returns None if no group is hot. Boundaries come from one random sample of
    bounded size, which only affects how work is distributed, never query results.

    Pass `row_count`, exact or an upper bound, to avoid counting the rows.
    """
    skew_threshold = get_skew_threshold(df.sparkSession)
    if skew_threshold >= 1:
        return None
    total_rows = df.count() if row_count is None else row_count
    slice_rows = max(
        get_slice_rows(df.sparkSession),
        math.ceil(total_rows * max(skew_threshold / 2, 2 / MAX_SLICES)),
    )
    if slice_rows >= total_rows:
        return None
    slice_samples = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = (
        df.sample(slice_samples / slice_rows, seed=0)
        .select(xxhash64(*keys).alias(GROUP), sort_key.alias(CUTS))
        .toArrow()
    )

    flat_sample = sample.flatten()
    sort_order = [(name, "ascending") for name in flat_sample.column_names]
    sample = sample.take(
        pc.sort_indices(flat_sample, sort_order, null_placement="at_start")
    )
    groups, starts, counts = np.unique(
        sample[GROUP].to_numpy(), return_index=True, return_counts=True
    )
    is_hot = counts > slice_samples * max(1, skew_threshold * total_rows / slice_rows)
    if not is_hot.any():
        return None
    indices = [
        start + np.arange(slice_samples, count, slice_samples)
        for start, count in zip(starts[is_hot], counts[is_hot])
    ]
    boundaries = sample[CUTS].take(np.concatenate(indices)).combine_chunks()
    return pa.table(
        {
            GROUP: groups[is_hot],
            CUTS: pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, indices)]), boundaries
            ),
        }
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys` (at most `MAX_SLICES`) and the number of salt buckets for each."""

    keys: Sequence[str]
    salts: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect the hot keys in `df`. They can be reused for any DataFrame filtered or aggregated from it."""
        boundaries = compute_hot_group_boundaries(df, keys, lit(0), row_count)
        if boundaries is None:
            return cls(keys)
        salt_counts = pa.table(
            {
                GROUP: boundaries[GROUP],
                _SALTS: pc.add(pc.list_value_length(boundaries[CUTS]), 1),
            }
        )
        return cls(keys, df.sparkSession.createDataFrame(salt_counts))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a `lookup_df` with few rows per key. Supports inner, left, semi and anti joins.

        A hot key's rows are distributed across its salt buckets, and its lookup rows are replicated to each.
        """
        if self.salts is None:
            return df.join(lookup_df, list(self.keys), how)

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            return side_df.withColumn(GROUP, xxhash64(*self.keys)).join(
                broadcast(self.salts), GROUP, "left"
            )

        # Unlike a random salt, a hash is deterministic across task retries.
        hash_cols = (
            LOG_POSITION_COLUMNS
            if set(LOG_POSITION_COLUMNS) <= set(df.columns)
            else df.columns
        )
        num_salts = coalesce(_SALTS, lit(1))
        salted_df = with_salt_count(df).select(
            *df.columns, pmod(xxhash64(*hash_cols), num_salts).alias(_SALT)
        )
        replicated_df = with_salt_count(lookup_df).select(
            *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias(_SALT)
        )
        return salted_df.join(replicated_df, [*self.keys, _SALT], how).drop(_SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect hot keys and apply `HotKeys.join`. Use when `df` is cheap to scan twice."""
    return HotKeys.of(df, keys, row_count).join(df, lookup_df, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if its row count allows and a salted join otherwise.

    Pass `table_rows`, exact or an upper bound, to avoid counting `lookup_df`.
    """
    if (lookup_df.count() if table_rows is None else table_rows) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)
