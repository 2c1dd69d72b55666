"""Tests for reports at their time range boundaries, with manually calculated expected rows."""

from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.plans.directory.queries import merchant_history
from cardvigil.plans.history.queries import travel_blind_spots
from cardvigil.plans.investigation.queries import (
    alert_cases,
    alert_evidence,
    outage_impact,
)
from cardvigil.plans.tuning.queries import id_memory_sweep, outage_backtest
from tests.support.results import collect_sorted_values
from tests.support.rows import (
    BOSTON,
    to_log_records,
    at,
    make_message,
    payment,
    make_payments_df,
    write_tables,
)

ONE_MICROSECOND = 1e-6


def write_payments(data_dir, *payments):
    return write_tables(data_dir, payments=to_log_records(payments))


def declined(seconds, **fields):
    return payment(seconds, status="DECLINED", **fields)


def test_alerts_exactly_30_minutes_apart_share_a_case(spark, tmp_path):
    large_payments = (
        payment(0, amount=1e3),
        payment(1800, amount=1e5),
        payment(3600 + ONE_MICROSECOND, amount=1e7),
    )
    history = (payment(-100 * step) for step in range(5, 0, -1))
    cases = alert_cases(spark, write_payments(tmp_path, *history, *large_payments))
    actual = collect_sorted_values(cases, "case_start", "case_end", "big_ticket_count")
    assert actual == [
        (at(0), at(1800), 2),
        (at(3600 + ONE_MICROSECOND), at(3600 + ONE_MICROSECOND), 1),
    ]


def test_evidence_windows_exclude_start_and_include_end(spark, tmp_path):
    before = [
        payment(-9000),
        payment(-8000),
        payment(-7000),
        declined(-3600),
        declined(-3600 + ONE_MICROSECOND),
    ]
    after = [
        payment(ONE_MICROSECOND, amount=1.0),
        declined(5),
        payment(3600, amount=2.0),
        payment(3600 + ONE_MICROSECOND, amount=4.0),
    ]
    evidence = alert_evidence(
        spark, write_payments(tmp_path, *before, payment(0, amount=500.0), *after)
    )
    assert collect_sorted_values(
        evidence, "before_count", "before_declined", "after_approved", "after_amount"
    ) == [(2, 1, 2, 3.0)]


def test_out_of_order_change_creates_zero_length_version(spark, tmp_path):
    changes = [("A", 10), ("A", 20), ("B", 5), ("C", 20), (None, 30), ("C", 25)]
    changelog = to_log_records(
        make_message("shop", name and f'{{"name": "{name}"}}', second)
        for name, second in changes
    )
    versions = merchant_history(
        spark, write_tables(tmp_path, merchant_messages=changelog)
    )
    assert collect_sorted_values(
        versions, "version", "name", "valid_from", "valid_to"
    ) == [
        (1, "A", at(10), at(20)),
        (2, "B", at(20), at(20)),
        (3, "C", at(20), at(30)),
        (4, "C", at(30), None),
    ]


def test_follow_up_window_excludes_first_decline_time_and_includes_30_minute_limit(
    spark, tmp_path
):
    outage = [declined(0, card_id=str(card)) for card in range(10)]
    follow_ups = [
        payment(0, card_id="0"),
        payment(ONE_MICROSECOND, card_id="1", merchant_id="rival"),
        declined(100, card_id="2"),
        payment(900, card_id="3", merchant_id="rival"),
        payment(1800, card_id="3"),
        payment(1800 + ONE_MICROSECOND, card_id="2"),
    ]
    impact = outage_impact(spark, write_payments(tmp_path, *outage, *follow_ups))
    assert collect_sorted_values(
        impact, "affected_cards", "paid_here", "paid_elsewhere", "gave_up"
    ) == [(10, 1, 1, 8)]


def test_duplicate_accepted_after_expiry_resets_ttl(spark, tmp_path):
    first, *duplicates = (
        payment(60 * minute, tx_id="same", card_id=str(minute))
        for minute in (0, 20, 21, 22)
    )
    sweep = id_memory_sweep(
        spark, write_payments(tmp_path, first, payment(60 * 19), *duplicates)
    )
    actual = collect_sorted_values(
        sweep.filter("memory_minutes IN (10, 30)"),
        "memory_minutes",
        "repeats",
        "beyond_memory",
    )
    assert actual == [(10, 3, 1), (30, 3, 0)]


def test_distinguishes_future_event_time_from_stale_payment(spark, tmp_path):
    future_dated = payment(0, card_id="ahead", event_ts=at(7200)), payment(
        60, card_id="ahead", **BOSTON
    )
    stale = payment(0, card_id="stale"), payment(
        60, card_id="stale", event_ts=at(-3600)
    )
    blind_spots = travel_blind_spots(
        spark, write_payments(tmp_path, *future_dated, *stale)
    )
    actual = collect_sorted_values(
        blind_spots, "card_id", "minutes_ahead", "minutes_stale", "far_away"
    )
    assert actual == [("ahead", 120.0, 119.0, 1), ("stale", 0.0, 60.0, 0)]


def test_future_event_time_does_not_close_windows(spark):
    delayed = [payment(40 * step, event_ts=at(step)) for step in range(5)]
    payments = make_payments_df(
        spark, [payment(0, card_id="ahead", event_ts=at(9000)), *delayed]
    )
    assert RuleEvaluator(payments).window_alerts(at(0)).isEmpty()
    event_time_evaluator = RuleEvaluator(payments, clock="event")
    for as_of, is_final in ((180 - ONE_MICROSECOND, False), (180, True)):
        actual = collect_sorted_values(
            event_time_evaluator.window_alerts(at(as_of)),
            "window_start",
            "covered",
            "is_final",
        )
        assert actual == [(at(0), 5, is_final)]


def test_ticket_overlap_includes_window_start_and_excludes_window_end(spark, tmp_path):
    fault_intervals = [
        (-600, 0),
        (-600, -ONE_MICROSECOND),
        (300, 400),
        (240, 240),
        (-300, None),
        (-360, -900),
    ]
    base_ticket = {"merchant_id": "shop", "symptom": "declines"}
    tickets = [
        base_ticket
        | {
            "ticket_id": ticket_id,
            "fault_from": at(start),
            "fault_to": None if end is None else at(end),
        }
        for ticket_id, (start, end) in enumerate(fault_intervals)
    ]
    data_dir = write_tables(
        tmp_path,
        payments=to_log_records([declined(0), declined(3000)]),
        terminal_tickets=tickets * 2,
    )
    columns = (
        "min_volume",
        "alerts",
        "confirmed",
        "tickets",
        "caught",
        "median_delay_minutes",
    )
    assert collect_sorted_values(outage_backtest(spark, data_dir), *columns) == [
        (1, 2, 1, 6, 3, 12.0),
        (10, 0, 0, 6, 0, None),
    ]
