"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by card or by log partition sends the whole group to one task. Here, hot
groups are detected by sampling and split into contiguous slices. The window runs within each
slice, and a small table of per-slice aggregates carries values across slice boundaries. Small
groups are not split, so the rows are still shuffled only once. Any choice of boundaries gives the
same result; the sample only affects load balancing. The two broadcast tables, the boundaries and
the carry-over aggregates, have one entry per slice of a hot group and so are bounded by `MAX_SLICES`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cardvigil.functions.columns import prepend_key_hash, sorted_aggregate, union_all
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import CUTS, GROUP, compute_hot_group_boundaries
from cardvigil.schemas import ARRIVAL_ORDER

SLICE = "_slice"
IS_CUT = "_is_cut"
CARRIED = "_carried"
_SEED = "_seed"
_ROW_ID = "_row_id"
_RANGE = "_range"
_EARLIER = "_earlier"

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Sum:
    """The sum of a value over other rows of the group; null if there are none."""

    value: Column
    aggregate = staticmethod(F.sum)

    @staticmethod
    def combine(left: Column, right: Column) -> Column:
        """Merge two partial sums, ignoring nulls."""
        return coalesce(left + right, left, right)


@dataclass(frozen=True)
class Max:
    """The maximum value over other rows of the group; null if there are none."""

    value: Column
    aggregate = staticmethod(F.max)
    combine = staticmethod(greatest)


@dataclass(frozen=True)
class Min:
    """The minimum value over other rows of the group; null if there are none."""

    value: Column
    aggregate = staticmethod(F.min)
    combine = staticmethod(least)


Measures = Mapping[str, Sum | Max | Min]


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the measures per group, including prior totals in `seed`. The result can seed a later batch."""
    values_df = df.select(
        *keys, *(measure.value.alias(name) for name, measure in measures.items())
    )
    agg_exprs = (
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    )
    return sorted_aggregate(union_all([values_df, seed]), keys, *agg_exprs)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers, using one range sort instead of a single-partition window.

    `order_by` must define a total order. The broadcast table has one row per sort partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(_ROW_ID, monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(_RANGE, shiftright(_ROW_ID, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy(_RANGE)) - col("count")
    offsets_df = (
        sorted_df.groupBy(_RANGE).count().select(_RANGE, offset.alias(_EARLIER))
    )
    row_num = col(_EARLIER) + col(_ROW_ID) % 2**_ROW_BITS + 1
    return (
        sorted_df.join(broadcast(offsets_df), _RANGE)
        .withColumn(output_col, row_num)
        .drop(_RANGE, _ROW_ID, _EARLIER)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted by `order`, with slice boundaries for hot groups.

    Attributes:
        cuts: The sorted slice boundaries of each hot group; None if no group is hot.
        most_cuts: The maximum number of boundaries in any group.
        within: Keys of a coarser grouping with no hot groups, whose shuffle is reused.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    within: Sequence[str] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = ARRIVAL_ORDER,
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Compute slice boundaries from a sample of `df`. They can be reused for any subset of `df`.

        Pass `row_count`, exact or an upper bound, to avoid counting the rows.
        """
        boundaries = compute_hot_group_boundaries(
            df, keys, _sort_key(order_by), row_count
        )
        if boundaries is None:
            return cls(keys, order_by)
        return cls(
            keys,
            order_by,
            df.sparkSession.createDataFrame(boundaries),
            max(map(len, boundaries[CUTS])),
        )

    def subgroups(
        self, df: DataFrame, key: str, row_count: int | None = None
    ) -> OrderedGroups:
        """Add a grouping key. If no current group is hot, this needs no sampling or extra shuffle."""
        if self.cuts is None:
            return OrderedGroups(
                [*self.keys, key], self.order, within=self.within or self.keys
            )
        return OrderedGroups.of(df, [*self.keys, key], self.order, row_count)

    def accumulate(
        self,
        df: DataFrame,
        before: Measures,
        after: Measures | None = None,
        seed: DataFrame | None = None,
    ) -> DataFrame:
        """Add one column per measure, aggregated over the group's rows strictly before or after each row.

        `seed` is the `group_totals` of the measures in `before` over all rows that precede `df`.
        """
        after = after or {}
        measures = {**before, **after}
        value_exprs = {name: measure.value for name, measure in measures.items()}
        if seed is not None:
            # A seed row has a null sort key and nulls sort first, so it starts its group's first slice.
            df = union_all([df, seed.withColumn(_SEED, lit(True))])
            value_exprs |= {
                name: when(col(_SEED), col(name)).otherwise(value_exprs[name])
                for name in before
            }

        # The values duplicate existing columns, so compute them after the shuffle to keep it small.
        if self.cuts is None:
            values_df = df.repartition(*(self.within or self.keys)).withColumns(
                value_exprs
            )
            totals_df = values_df.withColumns(
                _running_aggregates(before, after, self.keys, self.order)
            )
        else:
            sliced_df = self.with_slices(df)
            slice_keys = [*self.keys, SLICE]
            carry_over_df = self.carried(
                sliced_df.filter(col(IS_CUT)).withColumns(value_exprs), before, after
            )
            combined = {
                name: measure.combine(col(CARRIED)[name], col(name))
                for name, measure in measures.items()
            }
            totals_df = (
                sliced_df.repartition(*slice_keys)
                .withColumns(value_exprs)
                .withColumns(_running_aggregates(before, after, slice_keys, self.order))
                .join(broadcast(carry_over_df), slice_keys, "left")
                .select(
                    *df.drop(*measures).columns,
                    *(total.alias(name) for name, total in combined.items()),
                )
            )
        return (
            totals_df if seed is None else totals_df.filter(isnull(_SEED)).drop(_SEED)
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add each row's `SLICE` by binary search over its group's boundaries, and flag split groups with `IS_CUT`."""
        if self.cuts is None:
            return df.withColumns({SLICE: lit(0), IS_CUT: lit(False)})
        sliced_df = df.withColumns({SLICE: lit(0), GROUP: xxhash64(*self.keys)})
        sliced_df = sliced_df.join(broadcast(self.cuts), GROUP, "left")
        sort_key = _sort_key(self.order)
        slice_index = col(SLICE)
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = get(CUTS, slice_index + (2**bit - 1)) <= sort_key
            sliced_df = sliced_df.withColumn(
                SLICE, slice_index + when(reached_boundary, 2**bit).otherwise(0)
            )
        return sliced_df.withColumn(IS_CUT, isnotnull(CUTS)).drop(GROUP, CUTS)

    def carried(
        self, sliced_df: DataFrame, before: Measures, after: Measures
    ) -> DataFrame:
        """Return a `CARRIED` struct per slice with the aggregates of the preceding and following slices.

        `sliced_df` comes from `with_slices` and must have a column of input values named after each measure.
        """
        measures = {**before, **after}
        return (
            sliced_df.groupBy(*self.keys, SLICE)
            .agg(
                *(
                    measure.aggregate(name).alias(name)
                    for name, measure in measures.items()
                )
            )
            .withColumns(_running_aggregates(before, after, self.keys, [SLICE]))
            .select(*self.keys, SLICE, struct(*measures).alias(CARRIED))
        )


def _sort_key(order_by: Sequence[str]) -> Column:
    # Offsets are unique within a log partition, so they are granular enough for boundaries and cheaper to compare.
    return col("log_offset") if order_by[0] == "log_offset" else struct(*order_by)


def _running_aggregates(
    before: Measures, after: Measures, keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, Column]:
    # Spark recomputes an unbounded-following frame for every row, so `after` uses a descending sort instead.
    base_window = Window.partitionBy(prepend_key_hash(keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = {}
    for measures, direction in ((before, asc), (after, desc)):
        if measures:
            window = base_window.orderBy(*map(direction, order_by))
            agg_exprs |= {
                name: measure.aggregate(name).over(window)
                for name, measure in measures.items()
            }
    return agg_exprs
