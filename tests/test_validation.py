"""Test validation and repair of raw messages. All malformed messages here are synthetic."""

import json
import random
from datetime import datetime, timezone

import pytest

from cardvigil.jobs.repair import RECOVERED, DEAD_LETTERS, run_repair
from cardvigil.operators.feed_quality import detect_faulty_terminals
from cardvigil.operators.validation import (
    dead_letters,
    valid_transactions,
    validate_transactions,
)
from cardvigil.schemas import TRANSACTION_FIELDS
from tests.support import sequential
from tests.support.results import collect_rows, collect_sorted_values
from tests.support.rows import make_message, make_messages_df, payload, payment


def text(**raw: str | None) -> str:
    """Build a valid JSON payload, then override the given fields with raw JSON. A value of None omits the field."""
    fields = {
        name: json.dumps(value) for name, value in payload(payment()).items()
    } | raw
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}' for name, value in fields.items() if value is not None
        )
        + "}"
    )


REJECTION_CASES = [
    ("card", text(), None),
    (
        "card",
        text(amount="1e9", lat="90", lon="-180", city='""', extra='{"amount": -1}'),
        None,
    ),
    ("card", text() + " trailing text", None),
    ("card", '{"amount": "wrong at first", ' + text()[1:], None),
    ("7", text(card_id="7"), None),
    ("-0", text(card_id="-0", lat="-0"), None),
    ("0", text(card_id="-0"), "cle Kafka != card_id"),
    ("0", text(card_id="0"), None),
    ("", text(card_id='["card"]'), None),
    ("card", None, "JSON illisible"),
    ("card", "", "JSON illisible"),
    ("card", "null", "JSON illisible"),
    ("card", "42", "JSON illisible"),
    ("card", f"[{text()}]", "JSON illisible"),
    ("card", text()[:20], "JSON illisible"),
    ("card", text(amount="NaN"), "JSON illisible"),
    ("card", text(city="'Lyon'"), "JSON illisible"),
    (None, "{}", "champ requis manquant: tx_id"),
    ("card", text(city="null", status=None), "champ requis manquant: city"),
    (None, text(amount="0"), "cle Kafka absente (attendu card_id)"),
    ("CARD", text(), "cle Kafka != card_id"),
    ("card", text(amount='"19.90"'), "amount: type invalide"),
    ("card", text(amount='"Infinity"'), "amount: type invalide"),
    ("card", text(amount='""'), "amount: type invalide"),
    ("card", text(amount="true"), "amount: type invalide"),
    ("card", text(amount="-4.5"), "amount <= 0"),
    ("card", text(amount="0", currency='"eur"'), "amount <= 0"),
    ("card", text(currency='"eur"'), "currency inconnue: eur"),
    ("card", text(currency="978"), "currency inconnue: 978"),
    ("card", text(currency='["EUR"]'), "currency inconnue: "),
    ("card", text(status='"APPROVED "'), "status inconnu: APPROVED "),
    ("card", text(lat="91", lon='"4.8"'), "lat/lon: type invalide"),
    ("card", text(lat="-90.01", lon="181"), "lat hors bornes"),
    ("card", text(lon="1e999"), "lon hors bornes"),
    ("card", text(timestamp='"2025-03-30"'), "timestamp non ISO-8601"),
    ("card", text(timestamp='"2025-03-30T10:00:00"'), "timestamp non ISO-8601"),
    ("card", text(timestamp='"2025-02-29T10:00:00Z"'), "timestamp non ISO-8601"),
    ("card", text(timestamp='"2025-03-30T10:00:00+18:01"'), "timestamp non ISO-8601"),
    ("card", text(timestamp='"2025-03-30T10:00:00Z\\n"'), "timestamp non ISO-8601"),
]

TIMESTAMP_CASES = {
    "2025-03-30T02:30:00+02:00": datetime(2025, 3, 30, 0, 30),
    "2025-03-30t02:30:00.123999999z": datetime(2025, 3, 30, 2, 30, 0, 123000),
    "2024-12-31T24:00:00Z": datetime(2025, 1, 1),
    "2016-12-31T23:59:60.5Z": datetime(2016, 12, 31, 23, 59, 59, 500000),
    "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999000),
    "1500-01-01T00:00:00-18:00": datetime(1500, 1, 1, 18),
}


@pytest.fixture(scope="module")
def checked(spark):
    return validate_transactions(
        make_messages_df(
            spark, (make_message(key, value) for key, value, _ in REJECTION_CASES)
        )
    )


@pytest.fixture(scope="module")
def reasons(checked):
    return dict(collect_sorted_values(checked, "log_offset", "reason"))


@pytest.mark.parametrize("case", range(len(REJECTION_CASES)))
def test_rejection_reason_is_first_failed_check(reasons, case):
    assert reasons[case] == REJECTION_CASES[case][2]


def test_messages_are_valid_or_dead_lettered_with_raw_payload_preserved(checked):
    expected_dead_letters = [
        (offset, key, value)
        for offset, (key, value, reason) in enumerate(REJECTION_CASES)
        if reason
    ]
    assert (
        collect_sorted_values(dead_letters(checked), "log_offset", "msg_key", "raw")
        == expected_dead_letters
    )
    assert valid_transactions(checked).count() == len(REJECTION_CASES) - len(
        expected_dead_letters
    )


def test_timestamps_parse_to_millisecond_precision_in_any_session_timezone(strained):
    messages_df = make_messages_df(
        strained,
        (
            make_message("card", text(timestamp=f'"{raw_ts}"'))
            for raw_ts in TIMESTAMP_CASES
        ),
    )
    actual = dict(
        collect_sorted_values(
            valid_transactions(validate_transactions(messages_df)),
            "timestamp",
            "event_ts",
        )
    )
    assert actual == {
        raw_ts: expected_ts.replace(tzinfo=timezone.utc)
        for raw_ts, expected_ts in TIMESTAMP_CASES.items()
    }


def test_validation_of_fuzzed_messages_matches_reference_parser(spark):
    rng = random.Random(1)
    strings = [
        "",
        "|",
        "|7",
        "-1",
        "7",
        "true",
        "{}",
        "[",
        '"',
        "\\",
        'a": "1',
        "a:",
        "é\n",
        "x" * 30_000,
        *TIMESTAMP_CASES,
    ]
    json_values = [
        None,
        "null",
        "true",
        "12",
        "-7",
        "[]",
        '{"a": "1"}',
        '"\\u0037"',
        *map(json.dumps, strings),
    ]
    payloads = []
    for _ in range(4000):
        field_names = rng.sample(TRANSACTION_FIELDS, rng.randrange(3))
        fuzzed = text(**{name: rng.choice(json_values) for name in field_names})
        if rng.random() < 0.4:
            index = rng.randrange(len(fuzzed))
            fuzzed = (
                fuzzed[:index]
                + rng.choice(['"', ":", " ", "\\", "}", ",", "0", ""])
                + fuzzed[index + 1 :]
            )
        payloads.append(fuzzed)

    for row in collect_rows(
        validate_transactions(
            make_messages_df(spark, (make_message("card", value) for value in payloads))
        )
    ):
        expected = sequential.validate("card", payloads[row["log_offset"]])
        actual = row["reason"] or {
            name: row[name] for name in (*TRANSACTION_FIELDS, "event_ts")
        }
        assert actual == expected, payloads[row["log_offset"]]


def test_repaired_messages_are_replayable_and_unrepairable_ones_are_unchanged(
    spark, tmp_path
):
    unrepairable_payload = text(amount='"1e3"', currency='"eur"')
    messages = [
        make_message(None, text(amount='"007,50"', currency='" gbp "', lat='"-3"')),
        make_message("", unrepairable_payload),
    ]
    store = run_repair(
        dead_letters(validate_transactions(make_messages_df(spark, messages))), tmp_path
    )

    replayed_df = validate_transactions(store.read(RECOVERED))
    assert collect_sorted_values(
        replayed_df, "reason", "msg_key", "amount", "currency", "lat"
    ) == [(None, "card", 7.5, "GBP", -3.0)]
    assert collect_sorted_values(
        store.read(DEAD_LETTERS), "msg_key", "reason", "raw"
    ) == [("", "amount: type invalide", unrepairable_payload)]


def test_faulty_terminal_detection_ignores_non_string_merchant_ids(spark):
    merchant_ids = ['"12"', "12", '"true"', "true", '""', "{}", '"|x"', "null"]
    messages_df = make_messages_df(
        spark,
        (
            make_message("card", text(merchant_id=merchant_id))
            for merchant_id in merchant_ids
        ),
    )
    message_counts = collect_sorted_values(
        detect_faulty_terminals(messages_df), "merchant_id", "messages"
    )
    assert message_counts == [("", 1), ("12", 1), ("true", 1), ("|x", 1)]
