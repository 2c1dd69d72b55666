"""The amount rule with flagged payments excluded from the baseline, so one outlier cannot mask the next.

Each decision depends on earlier ones, which window functions cannot express, so amounts are scanned
sequentially in Python. The clean and lifetime baselines match until a card's first alert, so only cards
that violate the standard rule are scanned, and the scan returns only alerts and totals.

High-volume cards are split into slices that are scanned in parallel, using fixed-point iteration to find
their starting baselines. The first slice's baseline is the initial estimate for the rest. Each iteration
finalises at least one more slice, and usually nearly all of them, so the result is exact.
"""

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cardvigil.functions.columns import union_all
from cardvigil.operators.amounts import is_big_ticket
from cardvigil.operators.cards import history_measures
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import CARRIED, IS_CUT, SLICE, OrderedGroups, Sum
from cardvigil.primitives.skew import salted_join
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ARRIVAL_ORDER, LOG_POSITION_COLUMNS

_SLICE_KEYS = ["card_id", SLICE]
_BASELINE_COLUMN_TYPES = {"baseline_count": "bigint", "baseline_sum": "double"}
_ROWS_PER_BATCH = 10_000


def detect_clean_baseline_big_tickets(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per alert, with its baseline. `masked` flags alerts that the lifetime mean would miss."""
    amounts = payments.select(*LOG_POSITION_COLUMNS, "card_id", "amount")
    row_count = amounts.count()
    cards = OrderedGroups.of(amounts, ["card_id"], row_count=row_count)
    history = cards.accumulate(payments, history_measures())
    standard_alerts = materialize(
        history.where(is_big_ticket(rules)).select(*LOG_POSITION_COLUMNS, "card_id")
    )
    candidates = salted_join(
        amounts,
        standard_alerts.select("card_id").distinct(),
        ["card_id"],
        "semi",
        row_count,
    )
    sliced = materialize(cards.with_slices(candidates))

    starts = (
        None
        if cards.cuts is None
        else _compute_slice_start_baselines(cards, sliced.where(col(IS_CUT)), rules)
    )
    return (
        _walk(sliced, starts, rules)
        .where(isnotnull("amount"))
        .join(
            standard_alerts.select(*LOG_POSITION_COLUMNS, lit(False).alias("masked")),
            list(LOG_POSITION_COLUMNS),
            "left",
        )
        .select(
            *amounts.columns,
            "baseline_count",
            (col("baseline_sum") / col("baseline_count")).alias("baseline_mean"),
            coalesce("masked", lit(True)).alias("masked"),
        )
    )


def _compute_slice_start_baselines(
    cards: OrderedGroups, sliced: DataFrame, rules: Rules
) -> DataFrame | None:
    """Compute the starting baseline for each slice of the high-volume cards.

    There is only one row per slice, so the result is small enough to collect to the driver.
    """
    measures = {name: Sum(col(name)) for name in _BASELINE_COLUMN_TYPES}
    first_slice_deltas = _walk(sliced.where(col(SLICE) == 0), None, rules).where(
        isnull("amount")
    )
    deltas = union_all([first_slice_deltas, sliced.select(_SLICE_KEYS)])
    starts, previous_estimates = None, []
    while True:
        baselines = cards.carried(deltas, measures, {})
        estimates = baselines.toArrow().sort_by(
            [(name, "ascending") for name in _SLICE_KEYS]
        )
        if estimates.to_pylist() == previous_estimates:
            return starts
        starts = sliced.sparkSession.createDataFrame(estimates, baselines.schema)
        previous_estimates = estimates.to_pylist()
        deltas = _walk(sliced, starts, rules).where(isnull("amount"))


def _walk(sliced: DataFrame, starts: DataFrame | None, rules: Rules) -> DataFrame:
    """Scan each slice in arrival order and return its alerts, each with the preceding baseline.

    Each slice also emits a summary row with a null amount and the slice's baseline delta.
    A slice's baseline is initialised from its row in `starts`, or to zero if there is none.
    """
    df = sliced.repartition(*_SLICE_KEYS)
    if starts is not None:
        df = df.join(broadcast(starts), _SLICE_KEYS, "left")
    initial_baseline = (
        (lit(0) if starts is None else zeroifnull(f"{CARRIED}.{name}"))
        .cast(data_type)
        .alias(name)
        for name, data_type in _BASELINE_COLUMN_TYPES.items()
    )
    df = df.select(
        *_SLICE_KEYS, *initial_baseline, *LOG_POSITION_COLUMNS, "amount"
    ).sortWithinPartitions(*_SLICE_KEYS, *ARRIVAL_ORDER)
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    min_history = rules.amount_history
    factor = rules.amount_factor

    def scan_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        column_batches = (
            (column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
            for batch in batches
        )
        by_slice = groupby(
            chain.from_iterable(zip(*columns) for columns in column_batches),
            itemgetter(slice(4)),
        )
        for (card_id, slice_id, count, total), payments in by_slice:
            initial_count, sum_delta = count, 0.0
            for payment in payments:
                amount = payment[-1]
                if count >= min_history and amount > factor * (total / count):
                    yield card_id, slice_id, count, total, *payment[4:]
                else:
                    count = count + 1
                    total = total + amount
                    sum_delta = sum_delta + amount
            yield card_id, slice_id, count - initial_count, sum_delta, None, None, None

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = scan_slices(batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
