"""Tests for the ML models: accuracy on held-out data and no data leakage from after the training cutoff."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from cardvigil.models.fraud import score_payments, train_fraud_model
from cardvigil.models.scorecard import Scorecard
from cardvigil.models.segments import PROFILE_FEATURES
from cardvigil.plans.live.runs import run_in_deliveries
from cardvigil.plans.models import queries
from cardvigil.sources.landing import split_log, compute_split_offsets
from cardvigil.sources.tables import read_fraud_reports, read_payments
from cardvigil.streaming.scoring import SCORES, scoring_job
from tests.support.awkward import awkward_tables
from tests.support.results import (
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    run_ahead,
    run_sql,
    run_sql_spec,
    collect_sorted_values,
)
from tests.support.rows import START, to_log_records, at, payment, write_tables

AWKWARD_DATA_CUTOFF = START + timedelta(hours=4.5)
LABELLED_PAYMENTS_SQL = """
    SELECT log_partition, log_offset, record_ts, status = 'DECLINED' AS refused,
        EXISTS (SELECT 1 FROM fraud_reports r WHERE r.card_id = p.card_id AND r.tx_id = p.tx_id) AS disputed
    FROM payments p
"""

# Each query's label column, which holds the post-cutoff outcome. No other column may depend on that outcome.
LABEL_COLUMNS = {
    "fraud_classifier": "reported",
    "alert_triage_model": "confirmed",
    "decline_rate_model": "declined",
    "merchant_volume_forecast": "actual",
}


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def log_loss(probability, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


@pytest.fixture(scope="module")
def payments(sample_dir):
    return pd.DataFrame(run_sql(LABELLED_PAYMENTS_SQL, sample_dir))


@pytest.fixture(scope="module")
def later(payments):
    return payments[payments.record_ts >= queries.DEFAULT_TRAINING_CUTOFF]


def join_to_payments(rows: list[dict], payments: pd.DataFrame) -> pd.DataFrame:
    """Join result rows to payments, asserting exactly one row per payment."""
    joined = pd.DataFrame(rows).merge(
        payments, on=["log_partition", "log_offset"], validate="1:1"
    )
    assert len(rows) == len(joined) == len(payments)
    return joined


@parametrize_queries("sample", "fraud_classifier")
def test_fraud_model_ranks_reported_payments_first(query, later):
    scored = join_to_payments(query.rows, later)
    assert scored.score.between(0, 1).all() and scored.reported.equals(scored.disputed)
    assert area_under_curve(scored.score, scored.disputed) > 0.9


@parametrize_queries("sample", "payment_anomaly_scores")
def test_anomaly_scores_detect_fraud_without_labels(query, payments):
    scored = join_to_payments(query.rows, payments)
    assert np.isfinite(scored.score).all()
    assert area_under_curve(scored.score, scored.disputed) > 0.9


def test_extreme_outlier_has_highest_finite_score(spark, tmp_path):
    baseline = [
        payment(7200 * i, card_id=card_id) for i in range(10) for card_id in ("", "é")
    ]
    outlier = payment(
        7200 * 9, card_id="é", amount=1e308, lat=-90.0, lon=180.0, status="DECLINED"
    )
    scores = queries.payment_anomaly_scores(
        spark, write_tables(tmp_path, payments=to_log_records([*baseline, outlier]))
    )
    *baseline_scores, outlier_score = (
        score for _, score in collect_sorted_values(scores, "log_offset", "score")
    )
    assert set(baseline_scores) == {0} and 0 < outlier_score < np.inf


@parametrize_queries("sample", "alert_triage_model")
def test_triage_ranks_confirmed_alerts_first(query, sample_dir):
    disputed_keys = {
        (row["card_id"], row["tx_id"])
        for row in run_sql_spec("reported_payments", sample_dir)
    }
    alert_payments = [
        row
        for row in run_sql_spec("alert_covers", sample_dir)
        if row["alert_ts"] >= queries.DEFAULT_TRAINING_CUTOFF
    ]
    confirmed_ids = {
        row["alert_id"]
        for row in alert_payments
        if (row["card_id"], row["tx_id"]) in disputed_keys
    }

    scored = pd.DataFrame(query.rows)
    assert sorted(scored.alert_id) == sorted(
        {row["alert_id"] for row in alert_payments}
    )
    assert set(scored.alert_id[scored.confirmed]) == confirmed_ids
    assert area_under_curve(scored.score, scored.confirmed) > 0.82


@parametrize_queries("sample", "decline_rate_model")
def test_decline_model_outperforms_constant_rate_baseline(query, payments, later):
    base_rate = payments.refused[
        payments.record_ts < queries.DEFAULT_TRAINING_CUTOFF
    ].mean()
    scored = join_to_payments(query.rows, later)
    assert scored.expected.between(
        0, 1, inclusive="neither"
    ).all() and scored.declined.equals(scored.refused)
    assert log_loss(scored.expected, scored.refused) < log_loss(
        base_rate, scored.refused
    )
    assert area_under_curve(scored.expected, scored.refused) > 0.6
    assert scored.expected.mean() == pytest.approx(base_rate, abs=0.01)


@parametrize_queries("sample", "card_segments")
def test_segments_have_low_inertia_and_cards_map_to_nearest_centroid(query, sample_dir):
    cards = pd.DataFrame(query.rows)
    assert_same_rows(
        cards.drop(columns="segment").to_dict("records"),
        run_sql_spec("card_profiles", sample_dir),
    )

    profiles = cards[list(PROFILE_FEATURES)]
    standardized = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = standardized.groupby(cards.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() > 0.95
    assert (
        squared_distances[cards.index, cards.segment].sum()
        < 0.6 * (standardized.to_numpy() ** 2).sum()
    )


def test_cards_with_identical_profiles_share_one_segment(spark, tmp_path):
    rows = to_log_records(
        payment(card_id=card_id, amount=0.1) for card_id in "ab" for _ in range(5)
    )
    assert collect_sorted_values(
        queries.card_segments(spark, write_tables(tmp_path, payments=rows)), "segment"
    ) == [0, 0]


@parametrize_queries("sample", "merchant_volume_forecast")
def test_forecast_outperforms_hourly_mean_baseline(query, sample_dir):
    payment_times = pd.DataFrame(
        run_sql("SELECT merchant_id, record_ts FROM payments", sample_dir)
    )
    hour_offsets = (
        payment_times.record_ts - queries.DEFAULT_TRAINING_CUTOFF
    ) // timedelta(hours=1)
    baseline = (
        payment_times.merchant_id[hour_offsets.between(-48, -1)].value_counts() / 48
    )
    hourly_counts = payment_times.groupby(
        ["merchant_id", payment_times.record_ts.dt.floor("h")]
    ).size()

    result = pd.DataFrame(query.rows)
    assert len(result) == 24 * len(baseline) and (result.forecast >= 0).all()
    assert list(result.actual) == [
        hourly_counts.get(key, 0) for key in zip(result.merchant_id, result.hour_start)
    ]
    errors = result.actual - result.forecast
    baseline_errors = result.actual - result.merchant_id.map(baseline)
    assert (errors**2).sum() < 0.75 * (baseline_errors**2).sum()


def test_forecast_is_robust_to_historical_volume_spike(spark, tmp_path):
    volumes = dict.fromkeys(range(48), 20) | {30: 5000}
    rows = to_log_records(
        payment(3600 * hour) for hour, volume in volumes.items() for _ in range(volume)
    )
    forecast = queries.merchant_volume_forecast(
        spark, write_tables(tmp_path, payments=rows), at(48 * 3600)
    )
    assert all(
        19 < volume < 40 for volume in collect_sorted_values(forecast, "forecast")
    )


def test_excess_declines_account_for_volume_and_merchant_baseline(spark, tmp_path):
    def make_window(merchant_id, seconds, volume, decline_count):
        statuses = ["DECLINED"] * decline_count + ["APPROVED"] * (
            volume - decline_count
        )
        card_ids = (f"{merchant_id}-{seconds}-{i}" for i in range(volume))
        return [
            payment(
                seconds, merchant_id=merchant_id, card_id=next(card_ids), status=status
            )
            for status in statuses
        ]

    baseline_declines = {"reliable": 5, "picky": 38}
    history = [
        row
        for name, count in baseline_declines.items()
        for hour in range(9)
        for row in make_window(name, 3600 * hour, 100, count)
    ]
    current = (
        make_window("reliable", 40_000, 100, 30)
        + make_window("picky", 40_000, 100, 45)
        + make_window("kiosk", 40_000, 2, 1)
    )
    late_arrivals = [payment(41_000), *make_window("picky", 40_001, 100, 100)]
    data_dir = write_tables(
        tmp_path, payments=to_log_records(history + current + late_arrivals)
    )

    anomalies = queries.excess_declines(spark, data_dir, at(36_000))
    assert collect_sorted_values(anomalies, "merchant_id", "declined", "suspect") == [
        ("reliable", 30, False)
    ]


def test_detects_zero_volume_hour_and_volume_spike(spark, tmp_path):
    volumes = dict.fromkeys(range(72), 20) | {50: 0, 55: 26, 60: 70}
    rows = to_log_records(
        payment(3600 * hour) for hour, volume in volumes.items() for _ in range(volume)
    )

    anomalies = queries.volume_anomalies(
        spark, write_tables(tmp_path, payments=rows), at(48 * 3600)
    )
    assert collect_sorted_values(anomalies, "hour_start", "verdict") == [
        (at(50 * 3600), "silent"),
        (at(60 * 3600), "flooded"),
    ]


def test_detects_new_merchant_spike_and_ignores_hours_after_data_ends(spark, tmp_path):
    baseline = [payment(3600 * hour) for hour in range(54) for _ in range(20)]
    rows = to_log_records(baseline + [payment(3600 * 50, merchant_id="new")] * 200)

    anomalies = queries.volume_anomalies(
        spark, write_tables(tmp_path, payments=rows), at(48 * 3600)
    )
    assert collect_sorted_values(anomalies, "merchant_id", "hour_start", "verdict") == [
        ("new", at(50 * 3600), "flooded")
    ]


@pytest.fixture(scope="module")
def in_two_futures(request, spark, awkward_dir, tmp_path_factory):
    tables = awkward_tables()
    training_rows = [
        row for row in tables["payments"] if row["record_ts"] < AWKWARD_DATA_CUTOFF
    ]
    declined_holdout = [
        row | {"status": "DECLINED"}
        for row in tables["payments"]
        if row["record_ts"] >= AWKWARD_DATA_CUTOFF
    ]
    pre_cutoff_reports = {
        "fraud_reports": [
            row
            for row in tables["fraud_reports"]
            if row["reported_ts"] < AWKWARD_DATA_CUTOFF
        ]
    }
    overrides_by_label = {
        "reported": pre_cutoff_reports,
        "confirmed": pre_cutoff_reports,
        "declined": {"payments": training_rows + declined_holdout},
        "actual": {"payments": training_rows},
    }

    def run_on_both_datasets(name):
        modified_dir = write_tables(
            tmp_path_factory.mktemp(name),
            **tables | overrides_by_label[LABEL_COLUMNS[name]],
        )
        return [
            collect_rows(getattr(queries, name)(spark, data_dir, AWKWARD_DATA_CUTOFF))
            for data_dir in (awkward_dir, modified_dir)
        ]

    with run_ahead(request, "predictor", run_on_both_datasets) as results:
        yield results


@pytest.mark.parametrize("predictor", LABEL_COLUMNS)
def test_post_cutoff_labels_do_not_leak_into_predictions(predictor, in_two_futures):
    original, modified = in_two_futures[predictor].result()
    assert sum(row.pop(LABEL_COLUMNS[predictor]) for row in original) != sum(
        row.pop(LABEL_COLUMNS[predictor]) for row in modified
    )
    assert_same_rows(original, modified)


def test_streaming_scores_match_batch_scores_exactly(strained, awkward_dir, tmp_path):
    history = read_payments(strained, awkward_dir)
    model = train_fraud_model(
        history, read_fraud_reports(strained, awkward_dir), AWKWARD_DATA_CUTOFF
    )
    model.save(strained, tmp_path)
    assert Scorecard.load(strained, tmp_path) == model

    job = partial(scoring_job, model_folder=tmp_path, since=AWKWARD_DATA_CUTOFF)
    streamed = run_in_deliveries(
        job, split_log(history, compute_split_offsets(history, 4)), crash_in=3
    ).read(SCORES)
    assert collect_sorted_values(streamed, *streamed.columns) == collect_sorted_values(
        score_payments(history, model, AWKWARD_DATA_CUTOFF), *streamed.columns
    )


def test_retraining_produces_same_scores(spark, awkward_dir):
    streamed = queries.fraud_scoring_stream(spark, awkward_dir, AWKWARD_DATA_CUTOFF)
    assert_same_rows(
        collect_rows(streamed),
        collect_rows(
            queries.fraud_classifier(spark, awkward_dir, AWKWARD_DATA_CUTOFF).drop(
                "reported"
            )
        ),
    )


def test_scorecard_rejects_mismatched_features(spark):
    with pytest.raises(ValueError, match="other features"):
        Scorecard(0.0, {"old": 1.0}).probability({"new": lit(1.0)})
