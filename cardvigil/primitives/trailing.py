"""Sums over a trailing time window, without a range join or sending all of a key's rows to one task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from cardvigil.functions.instants import to_micros, window_index
from cardvigil.primitives.ordered import OrderedGroups, Sum
from cardvigil.schemas import LOG_POSITION_COLUMNS

_BLOCK = "_block"
_PHASE = "_phase"
_RANK = "_rank"
_TIE = "_tie"
_BLOCKS_BACK = "_blocks_back"


def with_trailing_sums(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window_size: timedelta,
    value_exprs: Mapping[str, Column],
    end: str = "record_ts",
    include_end: bool = True,
) -> DataFrame:
    """For each probe row, sum `value_exprs` over its key's events in the trailing window ending at `end`.

    Events are log rows timestamped by `record_ts`. The window is (start, end], or [start, end) if
    `include_end` is false. An empty window sums to 0.

    Time is bucketed into blocks of `window_size`. A probe's window is a prefix of its own block plus
    a suffix of the previous one, so each event is replicated to two blocks and running sums suffice.
    Nothing is subtracted, which avoids precision loss after a very large amount leaves the window.
    """

    def build_position_cols(
        time_col: str, rank: int, hash_cols: Sequence[str]
    ) -> list[Column]:
        # The hash is only a tiebreaker that lets slice boundaries split rows with the same timestamp.
        return [
            window_index(time_col, window_size).alias(_BLOCK),
            pmod(unix_micros(time_col), lit(to_micros(window_size))).alias(_PHASE),
            lit(rank).alias(_RANK),
            F.hash(*hash_cols).alias(_TIE),
        ]

    value_cols = {name: f"_own_{name}" for name in value_exprs}
    block_events = events.select(
        *keys,
        *build_position_cols("record_ts", 0, LOG_POSITION_COLUMNS),
        *(expr.alias(value_cols[name]) for name, expr in value_exprs.items()),
        explode(array(lit(0), lit(1))).alias(_BLOCKS_BACK),
    ).withColumn(_BLOCK, col(_BLOCK) + col(_BLOCKS_BACK))
    block_probes = probes.select(
        "*", *build_position_cols(end, 1 if include_end else -1, probes.columns)
    )
    combined_df = block_probes.unionByName(block_events, allowMissingColumns=True)

    def build_sums(prefix: str, blocks_back: int) -> dict[str, Sum]:
        return {
            prefix
            + name: Sum(when(col(_BLOCKS_BACK) == blocks_back, col(value_cols[name])))
            for name in value_exprs
        }

    blocks = OrderedGroups.of(combined_df, [*keys, _BLOCK], [_PHASE, _RANK, _TIE])
    sums_df = blocks.accumulate(
        combined_df, before=build_sums("_head_", 0), after=build_sums("_tail_", 1)
    )
    totals = (
        (zeroifnull(f"_head_{name}") + zeroifnull(f"_tail_{name}")).alias(name)
        for name in value_exprs
    )
    return sums_df.filter(col(_RANK) != 0).select(*probes.columns, *totals)
