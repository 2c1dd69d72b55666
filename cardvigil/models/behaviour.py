"""Behavioural features that compare a payment with its card's history, using only earlier arrivals."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from cardvigil.functions.columns import cached_expression, is_declined
from cardvigil.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, haversine_km
from cardvigil.models.scorecard import Features, indicator, ramp
from cardvigil.primitives.ordered import Max, Measures, Min, OrderedGroups, Sum
from cardvigil.schemas import ARRIVAL_ORDER, ORIGIN_COLUMNS, TRANSACTION_KEY

BEHAVIOUR_FIELDS = (*ORIGIN_COLUMNS, *TRANSACTION_KEY, "amount", "lat", "lon", "status")

# Log amounts are summed in thousandths and coordinates in metres. Integer sums do not depend on
# the order of addition, which keeps the scores deterministic.
_LOG_SCALE_FACTOR = 1000
_MAX_LOG_VALUE = 710.0
_METRES_PER_KM = 1000

# Assumed gap before a card's first payment, which stabilises the mean gap for new cards.
_DEFAULT_GAP_SECONDS = 6 * 3600


@cached_expression
def habit_measures() -> Measures:
    """Return the running aggregates that summarise a card's payment behaviour."""
    coords = {
        axis: floor(km * _METRES_PER_KM)
        for axis, km in to_cartesian_km("lat", "lon").items()
    }
    epoch_seconds = unix_seconds("record_ts")
    return {
        "payments": Sum(lit(1).cast("bigint")),
        "log_amounts": Sum(
            floor(least(log("amount"), lit(_MAX_LOG_VALUE)) * _LOG_SCALE_FACTOR)
        ),
        **{f"sum_{axis}": Sum(metres) for axis, metres in coords.items()},
        "first_second": Min(epoch_seconds),
        "last_second": Max(epoch_seconds),
        "last_decline": Max(when(is_declined(), epoch_seconds)),
        "last_place": Max(struct(*ARRIVAL_ORDER, "lat", "lon")),
    }


def with_behaviour_metrics(
    payments: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Return each payment's origin, key and status, plus the metrics used by `behaviour_features`.

    `prior_totals` holds the `habit_measures` aggregates for payments that arrived before these.
    """
    history = OrderedGroups.of(payments, ["card_id"]).accumulate(
        payments, habit_measures(), seed=prior_totals
    )
    return history.select(
        *ORIGIN_COLUMNS, *TRANSACTION_KEY, "status", *_behaviour_metric_columns()
    )


@cached_expression
def behaviour_features() -> Features:
    """Return fraud features for `with_behaviour_metrics` rows, scaled from 0 (normal) to 1 (anomalous)."""
    log_amount, log_excess, log_gap, log_mean_gap = map(
        col, ("log_amount", "log_excess", "log_wait", "log_usual_wait")
    )

    def log_ramp(log_value: Column, start: float, end: float) -> Column:
        return ramp(log_value, math.log(start), math.log(end))

    # A short gap is not a fraud signal for a shared card that is normally used every few minutes.
    low_frequency = log_ramp(log_mean_gap, 400, 1800)
    far_from_last = ramp(col("moved_km"), 50, 400)
    far_from_usual = ramp(col("away_km"), 50, 400)
    return {
        "tiny_amount": log_ramp(log_amount, 3.3, 1),
        "large_amount": log_ramp(log_amount, 55, 650),
        "below_usual_amount": log_ramp(log_excess, 1 / 3, 1 / 12),
        "above_usual_amount": log_ramp(log_excess, 2.2, 20),
        "declined": indicator(is_declined()),
        "sooner_than_usual": log_ramp(log_mean_gap - log_gap, 12, 400),
        "soon_after_payment": least(log_ramp(log_gap, 1300, 400), low_frequency),
        "soon_after_decline": least(
            log_ramp(col("log_since_decline"), 400, 55), low_frequency
        ),
        "far_from_last_place": far_from_last,
        "far_from_usual_places": far_from_usual,
        "far_and_soon": least(far_from_last, log_ramp(log_gap, 5000, 600)),
        "far_and_dear": least(far_from_usual, log_ramp(log_excess, 1, 4.5)),
    }


@cached_expression
def _behaviour_metric_columns() -> tuple[Column, ...]:
    """Build the metric columns, with times in seconds. History-based metrics are null for a card's first payment."""
    prior_count = col("payments")
    epoch_seconds = unix_seconds("record_ts")
    coords = to_cartesian_km("lat", "lon")
    centroid = {
        axis: col(f"sum_{axis}") / prior_count / _METRES_PER_KM for axis in coords
    }
    # All locations lie on a sphere, so their spread follows from the centroid's depth below the surface.
    spread_km = sqrt(
        F.abs(EARTH_RADIUS_KM**2 - sum(F.pow(km, 2) for km in centroid.values()))
    )
    card_age = F.abs(epoch_seconds - col("first_second")) + _DEFAULT_GAP_SECONDS
    centroid_distance_km = sqrt(
        sum(F.pow(coords[axis] - centroid[axis], 2) for axis in coords)
    )
    return (
        log("amount").alias("log_amount"),
        (log("amount") - col("log_amounts") / prior_count / _LOG_SCALE_FACTOR).alias(
            "log_excess"
        ),
        log1p(F.abs(epoch_seconds - col("last_second"))).alias("log_wait"),
        log1p(card_age / (prior_count + 1)).alias("log_usual_wait"),
        log1p(F.abs(epoch_seconds - col("last_decline"))).alias("log_since_decline"),
        haversine_km("last_place.lat", "last_place.lon", "lat", "lon").alias(
            "moved_km"
        ),
        (centroid_distance_km - spread_km).alias("away_km"),
    )
