"""Detection of merchants whose decline counts or volumes deviate significantly from model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, log, when

from cardvigil.functions.instants import HOUR, add_interval
from cardvigil.operators.lateness import WindowCloseOffsets
from cardvigil.operators.merchants import MERCHANT_WINDOW, is_suspect, merchant_windows
from cardvigil.rules import DEFAULT_RULES, Rules

# Corresponds to a Poisson tail probability below 0.001.
MIN_SURPRISAL = 7.0

# At very large counts even a small model error is statistically significant, so also require a minimum ratio.
MIN_RATIO = 2.0


def detect_excess_declines(
    predictions: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return merchant windows with significantly more declines than `DeclineModel.with_expected` predicts.

    Unlike the fixed-threshold rule, whose result is included as `suspect`, this ignores one decline
    in two payments but detects a high-volume merchant going from 5 to 30 percent. Like that rule,
    it excludes late records, with lateness determined from the full `payments` log.
    """
    windowed = WindowCloseOffsets.of(
        payments, rules.merchant_window, rules.grace
    ).on_time(predictions)
    declined = col("declined")
    expected = col("expected")
    return (
        merchant_windows(windowed, F.sum("expected").alias("expected"))
        .withColumn("surprise", _poisson_surprisal(declined, expected))
        .filter((declined >= MIN_RATIO * expected) & (col("surprise") >= MIN_SURPRISAL))
        .select(
            *MERCHANT_WINDOW,
            "volume",
            "declined",
            "expected",
            "surprise",
            is_suspect(rules).alias("suspect")
        )
    )


def detect_volume_anomalies(volumes: DataFrame, payments: DataFrame) -> DataFrame:
    """Return merchant hours from `with_actual_volume` with a volume drop (`silent`) or spike (`flooded`).

    An hour that is incomplete as of the latest record in `payments` can be `flooded` but not `silent`.
    """
    is_complete = (
        add_interval("hour_start", HOUR) <= payments.select(F.max("record_ts")).scalar()
    )
    actual = col("actual")
    forecast = col("forecast")
    is_low_volume = is_complete & (MIN_RATIO * actual <= forecast)
    anomaly_type = when(actual >= MIN_RATIO * forecast, "flooded").when(
        is_low_volume, "silent"
    )
    # Floor the forecast at 1: two days of history cannot establish a rate below one payment per hour.
    scored = volumes.withColumns(
        {
            "surprise": _poisson_surprisal(actual, greatest(forecast, lit(1.0))),
            "verdict": anomaly_type,
        }
    )
    return scored.filter(isnotnull("verdict") & (col("surprise") >= MIN_SURPRISAL))


def _poisson_surprisal(count: Column, expected: Column) -> Column:
    """Return the negative log of the Chernoff bound on the Poisson tail probability of `count`."""
    return when(count > 0, count * log(count / expected)).otherwise(0.0) - (
        count - expected
    )
