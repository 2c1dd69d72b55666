"""Boundary cases for the four detection rules, in batch and streaming modes.

Each scenario has its own card, merchant and log partition, so all scenarios can run together.
"""

from datetime import timedelta

import pytest
from cardvigil.operators.amounts import big_ticket_alerts
from cardvigil.operators.merchants import merchant_health
from cardvigil.operators.travel import impossible_travel_alerts
from cardvigil.operators.velocity import velocity_alerts
from cardvigil.rules import Rules
from tests.support.rows import BOSTON, GENEVA, to_log_records, at, payment


def make_payments_at(*seconds: float) -> list[dict]:
    return [payment(second) for second in seconds]


def amounts(*values: float) -> list[dict]:
    return [payment(amount=float(value)) for value in values]


def outcomes(declined_count: int, approved_count: int) -> list[dict]:
    return [payment(status="DECLINED")] * declined_count + [payment()] * approved_count


# Expected values: the transaction count of each alert.
VELOCITY_SCENARIOS = {
    "five in a minute": (make_payments_at(0, 15, 30, 45, 59.999), [5]),
    "four in a minute": (make_payments_at(0, 15, 30, 45, 60), []),
    "a repeated id counts once": (
        [
            payment(0, tx_id="again"),
            *make_payments_at(1, 2, 3),
            payment(4, tx_id="again"),
        ],
        [],
    ),
    "a burst across the minute's edge": (make_payments_at(57, 58, 59, 60, 61, 62), []),
    "declines count": (outcomes(3, 3), [6]),
    "last moment of grace": (make_payments_at(0, 1, 2, 3, 179.999, 4), [5]),
    "too late": (make_payments_at(0, 1, 2, 3, 180, 4), []),
    "a repeat moves no clock": (
        [
            payment(0, tx_id="t"),
            *make_payments_at(1, 2, 3),
            payment(900, tx_id="t"),
            payment(4),
        ],
        [5],
    ),
}

# Expected values: the origin city, destination city and elapsed minutes of each alert.
TRAVEL_SCENARIOS = {
    "across the ocean": (
        [payment(0), payment(240, **BOSTON)],
        [("Lyon", "Boston", 4.0)],
    ),
    "in no time": ([payment(0), payment(0, **BOSTON)], [("Lyon", "Boston", 0.0)]),
    "just under ten minutes": (
        [payment(0), payment(599.999, **BOSTON)],
        [("Lyon", "Boston", 10.0)],
    ),
    "exactly ten minutes": ([payment(0), payment(600, **BOSTON)], []),
    "next town": ([payment(0), payment(1, **GENEVA)], []),
    "a stale payment is ignored": (
        [payment(300), payment(310, event_ts=at(240), **BOSTON), payment(360)],
        [],
    ),
    "over the date line": ([payment(0, lon=179.9), payment(1, lon=-179.9)], []),
    "to the antipodes": (
        [payment(0, lat=8.0, lon=0.0), payment(3, lat=-8.0, lon=180.0)],
        [("Lyon", "Lyon", 0.1)],
    ),
}

# Expected values: the baseline mean and amount-to-mean ratio of each alert.
AMOUNT_SCENARIOS = {
    "history too short": (amounts(10, 10, 10, 10, 1000), []),
    "exactly ten times": (amounts(10, 10, 10, 10, 10, 100), []),
    "a cent more": (amounts(10, 10, 10, 10, 10, 100.01), [(10.0, 10.0)]),
    "an alert lifts the mean": (amounts(10, 10, 10, 10, 10, 200, 200), [(10.0, 20.0)]),
    "a half rounds up": (amounts(*[1.005] * 5, 201), [(1.01, 200.0)]),
    "no upper limit": (amounts(1, 1, 1, 1, 1, 2.0**100), [(1.0, 2.0**100)]),
}

# Expected values: the type, volume and decline rate of each window.
MERCHANT_SCENARIOS = {
    "exactly forty percent": (outcomes(2, 3), [("merchant_stats", 5, 0.4)]),
    "one in two": (outcomes(1, 1), [("merchant_outage", 2, 0.5)]),
    "judged before rounding": (outcomes(401, 601), [("merchant_outage", 1002, 0.4)]),
    "repeats count": ([payment(tx_id="again")] * 2, [("merchant_stats", 2, 0.0)]),
    "late rows do not": (
        make_payments_at(0, 419.999, 1, 420, 2),
        [("merchant_stats", 2, 0.0)] * 2,
    ),
}


def make_scenario_payments() -> list[dict]:
    """Build the log records for all scenarios, ending each with a later payment that closes its windows."""
    rows = []
    for partition, (name, (payments, _)) in enumerate(
        (
            VELOCITY_SCENARIOS
            | TRAVEL_SCENARIOS
            | AMOUNT_SCENARIOS
            | MERCHANT_SCENARIOS
        ).items()
    ):
        partition_rows = [
            *(row | {"card_id": name, "merchant_id": name} for row in payments),
            payment(3600),
        ]
        rows += [
            row | {"log_partition": partition, "log_offset": offset}
            for offset, row in enumerate(partition_rows)
        ]
    return to_log_records(rows)


@pytest.mark.parametrize(
    "setting",
    [
        {"velocity_window": timedelta(0)},
        {"grace": timedelta(seconds=-1)},
        {"amount_history": 0},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
