"""The impossible travel rule: a card is used far from its previous location within a short time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cardvigil.functions.columns import cached_expression
from cardvigil.functions.geo import haversine_km
from cardvigil.functions.instants import to_micros, micros_between, minutes_between
from cardvigil.functions.numbers import round_half_up
from cardvigil.operators.cards import with_card_history
from cardvigil.rules import DEFAULT_RULES, IMPOSSIBLE_TRAVEL, Rules
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS


def has_leg() -> Column:
    """Return whether a row from `with_card_history` has a previous location at or before its own event time."""
    return col("event_ts") >= col("previous.event_ts")


@cached_expression
def leg_km() -> Column:
    """Return the unrounded distance in kilometres from the card's previous location."""
    return haversine_km("previous.lat", "previous.lon", "lat", "lon")


def leg_minutes() -> Column:
    """Return the unrounded minutes of event time since the card's previous location."""
    return minutes_between("previous.event_ts", "event_ts")


@cached_expression
def is_impossible_travel(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a row from `with_card_history` violates the rule. Uses time and distance thresholds, not speed."""
    within_time_limit = micros_between("previous.event_ts", "event_ts") < to_micros(
        rules.travel_time
    )
    return has_leg() & within_time_limit & (leg_km() > rules.travel_km)


def travel_legs(history: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pair each payment with its card's last accepted location and append `extra_columns`."""
    return history.filter(has_leg()).select(
        *LOG_POSITION_COLUMNS,
        "card_id",
        col("previous.city").alias("from_city"),
        col("city").alias("to_city"),
        col("previous.event_ts").alias("from_ts"),
        col("event_ts").alias("to_ts"),
        round_half_up(leg_km(), 1).alias("distance_km"),
        leg_minutes().alias("minutes"),
        *extra_columns,
    )


def impossible_travel_alerts(
    history: DataFrame, rules: Rules = DEFAULT_RULES, time: str = "event_ts"
) -> DataFrame:
    """Return one alert per `with_card_history` row that violates the rule. `time` names the column used as `to_ts`."""
    return history.filter(is_impossible_travel(rules)).select(
        lit(IMPOSSIBLE_TRAVEL).alias("type"),
        "card_id",
        col("previous.city").alias("from_city"),
        col("city").alias("to_city"),
        round_half_up(leg_km(), 1).alias("distance_km"),
        round_half_up(leg_minutes(), 1).alias("minutes"),
        col("previous.event_ts").alias("from_ts"),
        col(time).alias("to_ts"),
        *ORIGIN_COLUMNS,
    )


def travel_blind_spots(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize the out-of-order payments the rule skipped, grouped by the stored location that caused the skip.

    A terminal whose clock runs hours ahead suppresses the rule for that card until event time catches up.
    `minutes_ahead` is the stored location's `event_ts` minus its `record_ts`. If that clock skew is
    small, the skipped payments were stale instead, the oldest by `minutes_stale`. `far_away` counts
    the skipped payments beyond the rule's distance threshold.
    """
    blind_spots = (
        with_card_history(payments)
        .filter(~has_leg())
        .groupBy(
            "previous.log_partition",
            "previous.log_offset",
            "card_id",
            "previous.city",
            "previous.event_ts",
        )
        .agg(
            count("*").alias("ignored"),
            count_if(leg_km() > rules.travel_km).alias("far_away"),
            F.max(-leg_minutes()).alias("minutes_stale"),
        )
    )
    clock_skew = minutes_between("record_ts", "event_ts").alias("minutes_ahead")
    return blind_spots.join(
        payments.select(*LOG_POSITION_COLUMNS, clock_skew), list(LOG_POSITION_COLUMNS)
    )
