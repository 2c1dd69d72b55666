"""Unsupervised anomaly scoring for payments; no fraud labels are required."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardvigil.models.behaviour import behaviour_features, with_behaviour_metrics
from cardvigil.models.scorecard import NUM_STEPS
from cardvigil.primitives.execution import materialize
from cardvigil.schemas import LOG_POSITION_COLUMNS, TRANSACTION_KEY


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Compute each payment's `score` as the sum of its features' negative log tail probabilities, in nats.

    This is a one-sided histogram-based outlier score (Goldstein and Dengel, 2012). A payment whose
    features are all 0 scores 0.
    """
    features = behaviour_features()
    bin_columns = (
        (value * NUM_STEPS).cast("int").alias(name) for name, value in features.items()
    )
    binned = materialize(
        with_behaviour_metrics(payments).select(
            *LOG_POSITION_COLUMNS, *TRANSACTION_KEY, *bin_columns
        )
    )

    histograms = defaultdict(lambda: [0] * (NUM_STEPS + 1))
    bin_counts = (
        binned.unpivot([], list(features), "feature", "step")
        .groupBy("feature", "step")
        .count()
    )
    for feature, step, count in bin_counts.collect():
        histograms[feature][step] = count

    score = sum(
        lit(_neg_log_tail_probabilities(histograms[name]))[col(name)]
        for name in features
    )
    return binned.select(*LOG_POSITION_COLUMNS, *TRANSACTION_KEY, score.alias("score"))


def _neg_log_tail_probabilities(histogram: list[int]) -> list[float]:
    """Return the negative log of the fraction of rows at or above each bin, with add-one smoothing."""
    return [
        math.log((sum(histogram) + 1) / (sum(histogram[step:]) + 1))
        for step in range(len(histogram))
    ]
