"""Supervised models that rank payments and alerts by the probability of a cardholder fraud report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, log10, log1p

from cardvigil.functions.columns import cached_expression
from cardvigil.functions.instants import timestamp_literal, utc_hour
from cardvigil.models.behaviour import behaviour_features, with_behaviour_metrics
from cardvigil.models.scorecard import Features, Scorecard, indicator, ramp
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.reports import reported_payments, with_report_time
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import OrderedGroups, Sum
from cardvigil.rules import ALERT_TYPES, BIG_TICKET, IMPOSSIBLE_TRAVEL, MERCHANT_OUTAGE
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS, TRANSACTION_KEY

_NIGHT_END_HOUR = 6


def train_fraud_model(
    payments: DataFrame, reports: DataFrame, cutoff: datetime
) -> Scorecard:
    """Train a scorecard to predict fraud reports, using only payments and reports from before `cutoff`."""
    train_payments = payments.filter(col("record_ts") < timestamp_literal(cutoff))
    train_reports = reports.filter(col("reported_ts") < timestamp_literal(cutoff))
    labelled = with_report_time(
        with_behaviour_metrics(train_payments), train_reports, train_payments
    )
    return Scorecard.fit(labelled, behaviour_features(), isnotnull("reported_ts"))


def score_payments(
    payments: DataFrame,
    model: Scorecard,
    since: datetime,
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Score each payment at or after `since`, using earlier payments and `prior_totals` as history."""
    recent = with_behaviour_metrics(payments, prior_totals).filter(
        col("record_ts") >= timestamp_literal(since)
    )
    return recent.select(
        *LOG_POSITION_COLUMNS,
        *TRANSACTION_KEY,
        model.probability(behaviour_features()).alias("score"),
    )


def triage_alerts(
    evaluator: RuleEvaluator, reports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train a confirmation model on alerts and reports before `cutoff`, then score the remaining alerts.

    An alert is `confirmed` if it covers a disputed payment, regardless of when the report was filed.
    """
    disputed = reported_payments(
        evaluator.payments, reports, "merchant_id", "reported_ts", *ORIGIN_COLUMNS
    )
    alerts, coverage = evaluator.alerts_and_covers(disputed, "reported_ts")
    subject_groups = OrderedGroups.of(
        alerts, ["type", "subject_id"], ["alert_ts", "alert_id"]
    )
    confirmations = coverage.groupBy("alert_id").agg(
        F.min("reported_ts").alias("confirmed_ts")
    )
    history = materialize(
        subject_groups.accumulate(alerts, {"earlier_alerts": Sum(lit(1))}).join(
            confirmations, "alert_id", "left"
        )
    )

    is_train = col("alert_ts") < timestamp_literal(cutoff)
    model = Scorecard.fit(
        history.filter(is_train),
        _alert_features(),
        col("confirmed_ts") < timestamp_literal(cutoff),
    )
    score = model.probability(_alert_features())
    is_confirmed = isnotnull("confirmed_ts")
    return history.filter(~is_train).select(
        "alert_id", "type", score.alias("score"), is_confirmed.alias("confirmed")
    )


@cached_expression
def _alert_features() -> Features:
    is_type = {
        alert_type: indicator(col("type") == alert_type) for alert_type in ALERT_TYPES
    }
    log_amount = log10("amount")
    measure = col("measure")
    payment_count = col("covered")
    multi_payment_outage = is_type[MERCHANT_OUTAGE] * ramp(payment_count, 1.25, 3)
    # Frequent alerts for the same subject, such as a shared card, are usually false positives.
    alert_frequency = ramp(log1p("earlier_alerts"), 0, 3.5)
    return {
        **is_type,
        **{
            f"habitual_{alert_type}": is_type[alert_type] * alert_frequency
            for alert_type in ALERT_TYPES
        },
        "at_night": indicator(utc_hour("alert_ts") < _NIGHT_END_HOUR),
        "tiny_amount": ramp(log_amount, 0.7, 0.1),
        "large_amount": (1 - is_type[BIG_TICKET]) * ramp(log_amount, 1.4, 2.4),
        "outage_of_several_payments": multi_payment_outage,
        "outage_of_many_payments": is_type[MERCHANT_OUTAGE]
        * ramp(payment_count, 5, 13),
        "outage_with_all_declined": least(multi_payment_outage, ramp(measure, 0.5, 1)),
        "longer_jump": is_type[IMPOSSIBLE_TRAVEL] * ramp(log10(measure), 2.7, 4),
        "higher_ratio": is_type[BIG_TICKET] * ramp(log10(measure), 1, 2),
    }
