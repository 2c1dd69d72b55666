"""Hourly volume forecasts per merchant, used as the baseline for detecting volume drops and spikes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from cardvigil.functions.instants import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
)
from cardvigil.functions.numbers import floor_divide
from cardvigil.primitives.execution import materialize

_HOURS_PER_DAY = DAY // HOUR

# Payment count at which a merchant's own daily seasonality has the same weight as the global seasonality.
_SEASONALITY_PRIOR_WEIGHT = 2000

# Spikes are not expected to recur, so hourly counts are capped at this multiple of the same hour's
# minimum across days, plus an allowance for small counts.
_FLOOD_FACTOR, _FLOOD_ALLOWANCE = 3, 12


def forecast_volume(
    payments: DataFrame, start: datetime, lookback_days: int = 2
) -> DataFrame:
    """Compute the `forecast` per merchant and `hour_start` for the day beginning at `start`.

    The merchant's mean daily volume over `lookback_days`, with spikes capped, is distributed using a
    weighted average of its own and the global seasonality. Both are smoothed over adjacent hours.
    """
    profile = array(
        *(
            F.sum(when(col("hour") == hour, col("usual")).otherwise(0))
            for hour in range(_HOURS_PER_DAY)
        )
    )
    merchant_profiles = materialize(
        _compute_baseline_counts(payments, start, lookback_days)
        .groupBy("merchant_id")
        .agg(F.sum("usual").alias("volume"), profile.alias("profile"))
    )

    def volume_at_offset(offset: int) -> Column:
        return col("profile")[pmod(col("hour") + offset, lit(_HOURS_PER_DAY))]

    hourly = merchant_profiles.withColumn(
        "hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    )
    hourly = hourly.withColumn(
        "smoothed",
        (volume_at_offset(-1) + 2 * volume_at_offset(0) + volume_at_offset(1)) / 4,
    )
    totals = dict(hourly.groupBy("hour").sum("smoothed").collect())
    global_seasonality = lit(
        [
            totals.get(hour, 0.0) / max(sum(totals.values()), 1)
            for hour in range(_HOURS_PER_DAY)
        ]
    )
    hourly_share = (
        col("smoothed") + _SEASONALITY_PRIOR_WEIGHT * global_seasonality[col("hour")]
    ) / (col("volume") + _SEASONALITY_PRIOR_WEIGHT)
    forecast = hourly_share * col("volume") / lookback_days
    return hourly.select(
        "merchant_id", _hour_start(start, col("hour")), forecast.alias("forecast")
    )


def with_actual_volume(
    forecast: DataFrame, payments: DataFrame, start: datetime, newcomers: bool = False
) -> DataFrame:
    """Join the `actual` payment count (0 for empty hours) to the `forecast_volume` output for `start`.

    If `newcomers` is set, also include the active hours of merchants with no history, with a forecast of 0.
    """
    actual = (
        _filter_time_range(payments, start, start + DAY)
        .groupBy("merchant_id", _hour_start(start, _hours_since(start)))
        .agg(F.count("*").alias("actual"))
    )
    joined = forecast.join(
        actual, ["merchant_id", "hour_start"], "full" if newcomers else "left"
    )
    return joined.fillna(0, ["forecast", "actual"])


def _compute_baseline_counts(
    payments: DataFrame, start: datetime, lookback_days: int
) -> DataFrame:
    """Sum capped payment counts over `lookback_days` into `usual`, per merchant and `hour` of day."""
    hour_offset = _hours_since(start)
    daily_counts = [
        count_if(floor_divide(hour_offset, _HOURS_PER_DAY) == day)
        for day in range(-lookback_days, 0)
    ]
    cap = _FLOOD_FACTOR * array_min(array(*daily_counts)) + _FLOOD_ALLOWANCE
    return (
        _filter_time_range(payments, start - lookback_days * DAY, start)
        .groupBy("merchant_id", pmod(hour_offset, lit(_HOURS_PER_DAY)).alias("hour"))
        .agg(sum(least(count, cap) for count in daily_counts).alias("usual"))
    )


def _filter_time_range(
    payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return payments.filter(
        (col("record_ts") >= timestamp_literal(start))
        & (col("record_ts") < timestamp_literal(end))
    )


def _hours_since(start: datetime) -> Column:
    return floor_divide(
        micros_between(timestamp_literal(start), "record_ts"), to_micros(HOUR)
    )


def _hour_start(start: datetime, hour_offset: Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp_literal(start)) + hour_offset * to_micros(HOUR)
    ).alias("hour_start")
