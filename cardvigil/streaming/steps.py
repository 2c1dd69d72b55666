"""Splits a large micro-batch of log messages into steps of bounded size, each committed separately."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from cardvigil.functions.columns import union_all
from cardvigil.functions.numbers import floor_divide
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import OrderedGroups, with_row_numbers
from cardvigil.schemas import ARRIVAL_ORDER
from cardvigil.streaming.totals import RunningTotalsSpec

_NUMBER, _STEP = "_number", "step"


@dataclass(frozen=True)
class Step:
    """The input to one commit of a streaming job: all or part of a micro-batch.

    Attributes:
        rows: The input rows.
        earlier: The job's running totals before this step, if any, covering at least the keys in `rows`.
        backlog: The last offset of each partition in the whole micro-batch, if it was split.
        taken: The number of messages in the micro-batch processed after this step; 0 once it is complete.
    """

    rows: DataFrame
    earlier: DataFrame | None = None
    backlog: Mapping[int, int] = field(default_factory=dict)
    taken: int = 0


def split_into_steps(
    batch: Step,
    step_size: int | None,
    num_committed: int,
    spec: RunningTotalsSpec | None,
) -> Iterator[Step]:
    """Yield steps of up to `step_size` messages in arrival order, skipping the first `num_committed` messages.

    The batch should be materialized. It is sorted once, and each step reads only its own partition directory.
    Steps do not depend on the input file layout. Rows without a log offset go in the batch's very first step.
    """
    messages = batch.rows.filter(isnotnull("log_offset"))
    partition_stats = (
        messages.groupBy("log_partition")
        .agg(F.max("log_offset"), F.count("*"))
        .collect()
    )
    num_remaining = sum(count for _, _, count in partition_stats) - num_committed
    step_size = step_size or num_remaining
    if not num_committed and num_remaining <= step_size:
        yield batch
        return

    step_col = greatest(
        floor_divide(col(_NUMBER) - num_committed - 1, step_size), lit(-1)
    )
    numbered_df = (
        with_row_numbers(messages, ARRIVAL_ORDER, _NUMBER)
        .withColumn(_STEP, step_col)
        .drop(_NUMBER)
    )
    null_offset_df = (
        None
        if num_committed
        else batch.rows.filter(isnull("log_offset")).withColumn(_STEP, lit(0))
    )
    partitioned_df, prior_totals = (
        materialize(union_all([numbered_df, null_offset_df]), _STEP),
        None,
    )
    if spec is not None:
        by_step = OrderedGroups(spec.keys, [_STEP])
        prior_totals = materialize(
            by_step.accumulate(
                spec.of(partitioned_df, _STEP), spec.merging, seed=batch.earlier
            ),
            _STEP,
        )

    last_offsets = {partition: offset for partition, offset, _ in partition_stats}
    for step_index in range(math.ceil(num_remaining / step_size)):
        step_dfs = (
            df and df.filter(col(_STEP) == step_index).drop(_STEP)
            for df in (partitioned_df, prior_totals)
        )
        num_processed = (step_index + 1) * step_size
        yield Step(
            *step_dfs,
            last_offsets,
            num_committed + num_processed if num_processed < num_remaining else 0,
        )
