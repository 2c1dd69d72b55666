"""Scoring, segmentation and forecasting queries. Those with a `cut` train only on data known before that cutoff."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cardvigil.functions.columns import is_declined
from cardvigil.functions.instants import timestamp_literal
from cardvigil.models import anomaly, deviations, forecast, fraud, segments
from cardvigil.models.declines import DeclineModel
from cardvigil.models.scorecard import Scorecard
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.reports import with_report_time
from cardvigil.plans.live.runs import run_to_completion
from cardvigil.plans.targets import create_scratch_target
from cardvigil.schemas import LOG_POSITION_COLUMNS
from cardvigil.sources.tables import read_fraud_reports, read_payments
from cardvigil.streaming import scoring

DEFAULT_TRAINING_CUTOFF = datetime(2025, 3, 30, 6, tzinfo=timezone.utc)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a fraud model, score post-cutoff payments, and flag those reported as fraud."""
    payments = read_payments(spark, data_dir)
    scores = fraud.score_payments(
        payments,
        Scorecard.load(spark, _train_and_save_fraud_model(spark, data_dir, cut)),
        cut,
    )
    outcomes = with_report_time(scores, read_fraud_reports(spark, data_dir), payments)
    return outcomes.select(*scores.columns, isnotnull("reported_ts").alias("reported"))


def fraud_scoring_stream(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a fraud model, then score post-cutoff payments in a streaming job."""
    model_dir = _train_and_save_fraud_model(spark, data_dir, cut)
    job = scoring.scoring_job(
        read_payments(spark, data_dir, streaming=True), model_dir, cut
    )
    return run_to_completion(job).read(scoring.SCORES)


def alert_triage_model(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Score post-cutoff alerts by how likely the cardholder is to confirm them as fraud."""
    return fraud.triage_alerts(
        RuleEvaluator(read_payments(spark, data_dir)),
        read_fraud_reports(spark, data_dir),
        cut,
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment relative to its card's activity."""
    return anomaly.compute_anomaly_scores(read_payments(spark, data_dir))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four segments by payment frequency, amount, approval rate and location."""
    return segments.with_segments(
        segments.card_profiles(read_payments(spark, data_dir))
    )


def decline_rate_model(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted decline probability and actual outcome of each post-cutoff payment."""
    predictions = _predict_declines(spark, data_dir, cut)
    return predictions.select(
        *LOG_POSITION_COLUMNS,
        "merchant_id",
        "expected",
        is_declined().alias("declined")
    )


def excess_declines(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Detect post-cutoff merchant windows with far more declines than the decline model predicts."""
    return deviations.detect_excess_declines(
        _predict_declines(spark, data_dir, cut), read_payments(spark, data_dir)
    )


def merchant_volume_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Return each merchant's forecast and actual volume for the 24 hours starting at the cutoff."""
    payments = read_payments(spark, data_dir)
    return forecast.with_actual_volume(
        forecast.forecast_volume(payments, cut), payments, cut
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Detect hours in which a merchant's volume dropped or spiked relative to its forecast."""
    payments = read_payments(spark, data_dir)
    volumes = forecast.with_actual_volume(
        forecast.forecast_volume(payments, cut), payments, cut, newcomers=True
    )
    return deviations.detect_volume_anomalies(volumes, payments)


def _predict_declines(spark: SparkSession, data_dir: str, cut: datetime) -> DataFrame:
    payments = read_payments(spark, data_dir)
    is_before_cutoff = col("record_ts") < timestamp_literal(cut)
    return DeclineModel.fit(payments.filter(is_before_cutoff)).with_expected(
        payments.filter(~is_before_cutoff)
    )


def _train_and_save_fraud_model(
    spark: SparkSession, data_dir: str, cut: datetime
) -> str:
    model_dir = create_scratch_target(spark)
    model = fraud.train_fraud_model(
        read_payments(spark, data_dir), read_fraud_reports(spark, data_dir), cut
    )
    model.save(spark, model_dir)
    return model_dir
