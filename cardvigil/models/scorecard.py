"""Interpretable logistic regression scorecards with one weight per named feature."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, lit, when, width_bucket, zeroifnull

from cardvigil.functions.columns import create_literal_df, union_all
from cardvigil.sources.store import Store

# Features are discretised into this many steps between 0 and 1, so most rows share a feature vector with others.
NUM_STEPS = 8

_L2_PENALTY = 0.003
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-5

Features = Mapping[str, Column]


def ramp(value: Column, start: float, end: float) -> Column:
    """Bucket `value` from 0 (before `start`, or null) to 1 (at or past `end`). The range may be descending."""
    return zeroifnull(width_bucket(value, lit(start), lit(end), NUM_STEPS - 1)) * (
        1 / NUM_STEPS
    )


def indicator(condition: Column) -> Column:
    """Return a binary feature that is 1 where `condition` is true and 0 otherwise."""
    return when(condition, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class Scorecard:
    """Models the log odds of an outcome as an intercept plus a weighted sum of features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Features, label: Column) -> Scorecard:
        """Fit an L2-regularised logistic regression to all rows of `df`.

        Identical rows are aggregated first, so the solver iterates over distinct rows weighted by count.
        A pseudo-count of 0.5 per class keeps the result finite if either class is missing.
        """
        feature_columns = (value.alias(name) for name, value in features.items())
        observed = (
            df.select(indicator(label).alias("label"), *feature_columns)
            .groupBy("label", *features)
            .count()
        )
        prior = create_literal_df(
            df.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, count double"
        )
        samples = union_all([observed, prior.coalesce(1)]).fillna(0.0)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = estimator.fit(
            samples.select(
                "label", "count", array_to_vector(array(*features)).alias("features")
            )
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load the latest scorecard version from `path`."""
        metadata = Store(spark, path).notes
        if "scorecard" not in metadata:
            raise FileNotFoundError(f"no scorecard has been saved in {path}")
        return cls(**metadata["scorecard"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard as a new version at `path`."""
        with Store(spark, path).transaction() as transaction:
            transaction.notes["scorecard"] = asdict(self)

    def probability(self, features: Features) -> Column:
        """Return the predicted probability as a column expression for batch or streaming DataFrames."""
        if features.keys() != self.weights.keys():
            raise ValueError(
                f"the scorecard was fitted to other features: {', '.join(self.weights)}"
            )
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))
