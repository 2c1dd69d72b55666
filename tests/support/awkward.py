"""Small tables covering edge cases of valid input. All data, including corrupt records, is synthetic.

The data is skewed towards one card, one merchant and one transaction ID. Cards move between partitions,
offsets can be negative or tie across partitions, timestamps fall on window boundaries and arrive out of
order, and the time range spans midnight and the start of European daylight saving time.
"""

import json
import random
from datetime import timedelta
from functools import cache

from cardvigil.schemas import TRANSACTION_FIELDS
from tests.support.rows import (
    BOSTON,
    GENEVA,
    LYON,
    as_message,
    at,
    make_message,
    payload,
    payment,
)

_CARDS = ["busy"] * 6 + [
    "",
    " busy",
    "BUSY",
    "shop",
    "a|b",
    "7",
    "é",
    "\U0001f4b3",
    "￮",
    "c1",
    "c2",
    "c3",
]
_MERCHANTS = ["chain"] * 5 + ["", "shop", "Shop", "busy", "12", "münz", "unlisted"]
_LOCATIONS = [LYON] * 8 + [
    GENEVA,
    BOSTON,
    {"city": "", "lat": 45.77, "lon": 4.8357},
    {"city": "lyon", "lat": 45.778, "lon": 4.8357},
    {"city": "Pole", "lat": 90.0, "lon": 0.0},
    {"city": "Pole", "lat": 89.999, "lon": 135.0},
    {"city": "Date line", "lat": -16.8, "lon": 180.0},
    {"city": "Date line", "lat": -16.8, "lon": -179.997},
]
_AMOUNTS = [10.0] * 30 + [0.25, 0.5, 4.75, 12.5, 100.0, 100.25, 400.0, 3000.0]
_EVENT_GAPS = [0] * 12 + [0.001, 5, 5, 5, 5, 10, 10, 10, 20, 59.999, 60, 120, 300, 600]
_DELAYS = [0] * 24 + [60, 120, 180, 420, 595, 600, 3600]
_BAD_VALUES = {
    "amount": [0, -3, "12,50", "7", "1e3", True],
    "currency": ["eur", " GBP ", "XXX", 978],
    "status": ["declined", "PENDING", ""],
    "lat": [90.5, "45.1"],
    "lon": [-181, "east"],
    "timestamp": ["2025-03-30", "2025-02-30T10:00:00Z", "2025-03-30T10:00:00"],
    "merchant_id": [12, None],
}


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    payments = _generate_payments(rng, 700)
    return {
        "payments": payments,
        "tx_messages": _generate_feed(rng, 500),
        "merchant_messages": _generate_merchant_log(rng, 120),
        "fraud_reports": _generate_reports(rng, payments),
        "archive_lines": _generate_archive(rng),
        "terminal_tickets": _generate_tickets(rng, payments),
    }


def _assign_log_positions(rng: random.Random, rows: list[dict]) -> list[dict]:
    offsets = {0: -40, 1: -40, 4: -40}
    for row in rows:
        default_partition = len(row.get("card_id", "")) % 2
        partition = (
            default_partition if rng.random() < 0.8 else rng.choice(list(offsets))
        )
        offsets[partition] = max(
            offsets[partition] + 1, max(offsets.values()) + rng.choice([-9, 0, 1, 3])
        )
        row.update(log_partition=partition, log_offset=offsets[partition])
    return rows


def _generate_payments(rng: random.Random, count: int) -> list[dict]:
    rows, elapsed_seconds, card_id = [], 0.0, "busy"
    for i in range(count):
        elapsed_seconds += rng.choice(_EVENT_GAPS)
        record_seconds = elapsed_seconds - rng.choice(_DELAYS)
        if rng.random() < 0.35:
            card_id = rng.choice(_CARDS + [f"rare-{i}"] * 4)
        in_outage = i // 70 % 3 == 1
        row = payment(
            record_seconds,
            tx_id=(
                "stuck"
                if rng.random() < 0.2
                else f"tx-{i - rng.choice([0] * 12 + [1, 2, 15, 40])}"
            ),
            card_id=card_id,
            merchant_id=(
                "chain" if in_outage and rng.random() < 0.8 else rng.choice(_MERCHANTS)
            ),
            merchant_name=rng.choice(["Corner Shop", "corner shop", "{braces}", ""]),
            category=rng.choice(["GROCERY", "FUEL", ""]),
            amount=1e9 if i == 300 else rng.choice(_AMOUNTS),
            currency=rng.choice(["EUR", "USD", "GBP"]),
            status=(
                "DECLINED" if rng.random() < (0.7 if in_outage else 0.1) else "APPROVED"
            ),
            event_ts=at(record_seconds - rng.choice(_DELAYS + [-600])),
            **rng.choice(_LOCATIONS),
        )
        rows.append(row)
    return _assign_log_positions(rng, rows)


def _generate_feed(rng: random.Random, count: int) -> list[dict]:
    messages = []
    for row in _generate_payments(rng, count):
        message = as_message(row)
        fields = payload(row)
        fault = rng.randrange(40)
        if fault < 4:
            field_name = rng.choice(list(_BAD_VALUES))
            message["msg_value"] = json.dumps(
                fields | {field_name: rng.choice(_BAD_VALUES[field_name])}
            )
        elif fault == 4:
            del fields[rng.choice(TRANSACTION_FIELDS)]
            message["msg_value"] = json.dumps(fields)
        elif fault == 5:
            message["msg_value"] = rng.choice(
                [None, "", "[]", "null", message["msg_value"][:-1]]
            )
        elif fault == 6:
            message["msg_key"] = rng.choice([None, "", "other"])
        messages.append(message)
    return messages


def _generate_merchant_log(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for i in range(count):
        merchant = {
            "merchant_id": "whoever",
            "name": rng.choice(["Corner Shop"] * 6 + ['"Q" \\ / \t\x1f é', None, 24]),
            "category": rng.choice(["GROCERY"] * 6 + ["", None]),
            "city": "Lyon",
        }
        value = rng.choice(
            [json.dumps(merchant)] * 12
            + [None, None, "", "{}", '{"name": []}', '{"name": "cut']
        )
        seconds = (i - rng.choice([0, 0, 0, 5])) * 300 + rng.choice([0, 120])
        rows.append(
            make_message(rng.choice(_MERCHANTS[:-1] + ["idle"]), value, seconds)
        )
    return _assign_log_positions(rng, rows)


def _generate_reports(rng: random.Random, payments: list[dict]) -> list[dict]:
    reports = [
        {
            "report_id": report_id,
            "card_id": row["card_id"],
            "tx_id": rng.choice([row["tx_id"]] * 8 + [None, "unknown"]),
            "reported_ts": row["record_ts"]
            + timedelta(hours=rng.choice([-1, 0, 0.5, 2, 72, 72.001])),
        }
        for report_id, row in enumerate(rng.sample(payments, 90))
    ]
    return reports + reports[:10]


def _generate_tickets(rng: random.Random, payments: list[dict]) -> list[dict]:
    tickets = []
    for ticket_id, row in enumerate(rng.sample(payments, 120)):
        start = row["record_ts"].replace(second=0, microsecond=0)
        minutes = rng.choice([None, -3, 0, 0, 1, 4, 30])
        tickets.append(
            {
                "ticket_id": ticket_id,
                "merchant_id": rng.choice([row["merchant_id"]] * 9 + ["nobody"]),
                "symptom": rng.choice(
                    ["declines"] * 4 + ["Declines", "printer", "", None]
                ),
                "fault_from": start,
                "fault_to": (
                    None if minutes is None else start + timedelta(minutes=minutes)
                ),
            }
        )
    return tickets + tickets[:15]


def _generate_archive(rng: random.Random) -> list[dict]:
    logs = {
        "pay.transactions.jsonl": _generate_feed(rng, 250),
        "pay.merchants.jsonl": _generate_merchant_log(rng, 40),
        "pay.jsonl": _generate_merchant_log(rng, 10),
        "_odd: [50%] name*.jsonl": _generate_merchant_log(rng, 5),
        "notes.JSONL": _generate_merchant_log(rng, 2),
    }
    lines = []
    for file_name, messages in logs.items():
        for i, message in enumerate(messages):
            ts_ms = rng.choice(
                [round(message["record_ts"].timestamp() * 1000)] * 30 + [None]
            )
            text = json.dumps(
                {
                    "key": message["msg_key"],
                    "value": message["msg_value"],
                    "ts_ms": ts_ms,
                }
            )
            edge_cases = [
                "",
                " \t",
                f"  {text}\t",
                text[:-1],
                f"{text} {{}}",
                "{ }",
                '{"ts_ms": 1.5}',
                '{"key": 7}',
            ]
            text = rng.choice([text] * 70 + edge_cases)
            lines.append(
                {"file_name": file_name, "line_pos": 3 * i - 9, "line_text": text}
            )
    return rng.sample(lines, len(lines))
