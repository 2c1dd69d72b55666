"""Card segmentation with k-means, so that thresholds can be set per segment."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from cardvigil.functions.columns import is_declined
from cardvigil.primitives.execution import run_concurrently, materialize

PROFILE_FEATURES = ("log_count", "mean_log_amount", "declined_share", "away_share")

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12

# K-means converges once every centroid moves by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def card_profiles(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Compute `PROFILE_FEATURES` for each card with at least `min_payments` payments.

    `away_share` is the fraction of payments made outside the card's most frequent city.
    """
    payment_count = F.sum("payments")
    return (
        payments.groupBy("card_id", "city")
        .agg(
            count("*").alias("payments"),
            F.sum(log("amount")).alias("log_amounts"),
            count_if(is_declined()).alias("declined"),
        )
        .groupBy("card_id")
        .agg(
            (payment_count >= min_payments).alias("established"),
            log(payment_count).alias("log_count"),
            (F.sum("log_amounts") / payment_count).alias("mean_log_amount"),
            (F.sum("declined") / payment_count).alias("declined_share"),
            ((payment_count - F.max("payments")) / payment_count).alias("away_share"),
        )
        .filter("established")
        .select("card_id", *PROFILE_FEATURES)
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each card's `segment` by running k-means on the standardised profiles.

    K-means can converge to a poor local optimum, so the lowest-cost model from `num_runs` runs is used.
    """
    profiles = materialize(profiles)
    moment_aggs = (array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    card_count, *moments = profiles.agg(count("*"), *moment_aggs).first()
    if not card_count:
        return profiles.withColumn("segment", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments)
    )
    points = profiles.withColumn("features", array_to_vector(array(*standardised)))
    # The block solver fails if there are fewer distinct profiles than segments.
    params = {
        "k": num_segments,
        "solver": "row",
        "tol": _CONVERGENCE_TOLERANCE,
        "predictionCol": "segment",
    }
    estimators = (KMeans(seed=seed, **params) for seed in range(num_runs))
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
