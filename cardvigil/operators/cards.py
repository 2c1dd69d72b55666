"""Per-card state as of each payment's arrival, used by the travel and amount rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from cardvigil.functions.columns import cached_expression
from cardvigil.primitives.ordered import Max, Measures, OrderedGroups, Sum, group_totals
from cardvigil.schemas import ARRIVAL_ORDER, TRANSACTION_KEY

# The fields of a validated message that the travel and amount rules read or report.
CARD_RULE_FIELDS = (
    *TRANSACTION_KEY,
    "amount",
    "city",
    "lat",
    "lon",
    "timestamp",
    "event_ts",
)

# Maps snapshot columns to the fields of the last known location struct.
_SNAPSHOT_LOCATION_COLUMNS = {
    "prev_lat": "lat",
    "prev_lon": "lon",
    "prev_city": "city",
    "prev_ts": "event_ts",
}


def with_card_history(
    payments: DataFrame,
    prior_totals: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add `prior_count`, `prior_sum` and the `previous` location, computed over the card's earlier arrivals.

    `prior_totals` holds the `history_measures` aggregates for payments that arrived before these.
    Both rules share one shuffle, and Catalyst prunes any columns the caller does not use.
    """
    card_groups = OrderedGroups.of(payments, ["card_id"], ARRIVAL_ORDER, row_count)
    history = card_groups.accumulate(payments, history_measures(), seed=prior_totals)
    return history.withColumns(
        {name: coalesce(name, lit(0)) for name in ("prior_count", "prior_sum")}
    )


@cached_expression
def history_measures() -> Measures:
    """Return the running aggregates for `with_card_history`, which hold all the card state the rules need."""
    return {
        "prior_count": Sum(lit(1).cast("bigint")),
        "prior_sum": Sum(col("amount")),
        "previous": Max(_location_struct()),
    }


def card_snapshot(payments: DataFrame) -> DataFrame:
    """Return each card's last known location and lifetime totals as flat columns."""
    return group_totals(payments, ["card_id"], history_measures()).select(
        "card_id",
        *(
            col(f"previous.{field}").alias(name)
            for name, field in _SNAPSHOT_LOCATION_COLUMNS.items()
        ),
        col("prior_sum").alias("amount_sum"),
        col("prior_count").alias("amount_count"),
    )


def snapshot_to_totals(snapshot: DataFrame) -> DataFrame:
    """Convert a `card_snapshot` to the `prior_totals` used to seed `with_card_history`."""
    # Null log positions sort first, so a new payment with the same timestamp replaces the stored location.
    null_log_position = {
        "log_offset": lit(None).cast("bigint"),
        "log_partition": lit(None).cast("int"),
    }
    return (
        snapshot.withColumnsRenamed(_SNAPSHOT_LOCATION_COLUMNS)
        .withColumns(null_log_position)
        .select(
            "card_id",
            col("amount_count").alias("prior_count"),
            col("amount_sum").alias("prior_sum"),
            _location_struct().alias("previous"),
        )
    )


def _location_struct() -> Column:
    # Ordered by event time, then arrival: an older payment never replaces the stored location, and ties
    # go to the later arrival. The last known location is therefore the maximum of these structs.
    return struct("event_ts", *ARRIVAL_ORDER, "lat", "lon", "city")
