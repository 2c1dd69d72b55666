"""Sequential Python reference implementation of the monitor, used to verify the Spark jobs."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from cardvigil.functions.instants import EPOCH
from cardvigil.operators import validation as reasons
from cardvigil.rules import Rules
from cardvigil.schemas import CURRENCIES, NUMERIC_FIELDS, TRANSACTION_FIELDS
from tests.support.rows import format_iso_timestamp

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)
_MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["log_offset"], row["log_partition"]))


def parse_timestamp(text: str) -> datetime | None:
    match = _TIMESTAMP_PATTERN.fullmatch(text.upper())
    if not match:
        return None
    day, time, fraction, zone = match.groups("0")
    adjustment = timedelta(milliseconds=int(fraction[:3].ljust(3, "0")))
    if time == "24:00:00" and not int(fraction):
        time, adjustment = "00:00:00", timedelta(days=1)
    try:
        parsed = datetime.fromisoformat(
            f"{day}T{time.replace('23:59:60', '23:59:59')}{zone.replace('Z', '+00:00')}"
        )
    except ValueError:
        return None
    return (
        parsed + adjustment if abs(parsed.utcoffset()) <= timedelta(hours=18) else None
    )


def validate(key: str | None, value: str | None) -> str | dict:
    """Return the parsed fields of a valid message, or the rejection reason for an invalid one."""
    try:
        # `int` raises on NaN and Infinity, which are not valid in strict JSON.
        document, _ = json.JSONDecoder(parse_constant=int).raw_decode(
            (value or "").lstrip(" \t\r\n")
        )
    except ValueError:
        return reasons.UNREADABLE
    if not isinstance(document, dict):
        return reasons.UNREADABLE
    missing = [name for name in TRANSACTION_FIELDS if document.get(name) is None]
    if missing:
        return reasons.MISSING_FIELD + missing[0]

    fields = {
        name: (_number if name in NUMERIC_FIELDS else _to_text)(document[name])
        for name in TRANSACTION_FIELDS
    }
    fields["event_ts"] = parse_timestamp(fields["timestamp"])
    checks = (
        (key is not None, reasons.MISSING_KEY),
        (key == fields["card_id"], reasons.WRONG_KEY),
        (not math.isnan(fields["amount"]), reasons.AMOUNT_NOT_A_NUMBER),
        (fields["amount"] > 0, reasons.AMOUNT_NOT_POSITIVE),
        (
            fields["currency"] in CURRENCIES,
            reasons.UNKNOWN_CURRENCY + fields["currency"],
        ),
        (
            fields["status"] in ("APPROVED", "DECLINED"),
            reasons.UNKNOWN_STATUS + fields["status"],
        ),
        (
            not (math.isnan(fields["lat"]) or math.isnan(fields["lon"])),
            reasons.POSITION_NOT_NUMBERS,
        ),
        (abs(fields["lat"]) <= 90, reasons.LAT_OUT_OF_RANGE),
        (abs(fields["lon"]) <= 180, reasons.LON_OUT_OF_RANGE),
        (fields["event_ts"], reasons.BAD_TIMESTAMP),
    )
    return next((reason for passed, reason in checks if not passed), fields)


def deduplicate_recent(rows: list[dict], ttl: timedelta) -> list[dict]:
    stream_times = defaultdict(lambda: _MIN_TIMESTAMP)
    expires_at = {}
    deduplicated = []
    for row in sort_by_arrival(rows):
        partition = row["log_partition"]
        dedup_key = (partition, row["tx_id"])
        if (
            dedup_key not in expires_at
            or expires_at[dedup_key] < stream_times[partition]
        ):
            expires_at[dedup_key] = row["record_ts"] + ttl
            deduplicated.append(row)
        stream_times[partition] = max(stream_times[partition], row["record_ts"])
    return deduplicated


def distance_km(start: dict, end: dict) -> float:
    def to_unit_vector(location: dict) -> tuple[float, float, float]:
        lat = math.radians(location["lat"])
        lon = math.radians(location["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2))
    )


def compute_expected_digests(messages: list[dict], rules: Rules) -> list[dict]:
    """Return the streaming monitor's expected output at the end of a feed, in the format of `read_digests`."""
    digests, valid = [], []
    for message in sort_by_arrival(messages):
        result = validate(message["msg_key"], message["msg_value"])
        if isinstance(result, str):
            digests.append(
                ("dlq", message["msg_key"], result, message["msg_value"], None)
            )
        else:
            valid.append(message | result)
    for rule in (
        _detect_velocity_alerts,
        _detect_travel_alerts,
        _detect_amount_alerts,
        _compute_merchant_statistics,
    ):
        digests += rule(valid, rules)
    return [
        dict(zip(("output", "msg_key", "kind", "detail", "measure"), digest))
        for digest in digests
    ]


def _detect_velocity_alerts(valid: list[dict], rules: Rules):
    deduplicated = deduplicate_recent(valid, rules.id_memory)
    windows, stream_times = _assign_windows(
        deduplicated, "card_id", rules.velocity_window, rules.grace
    )
    for (card_id, start), rows in windows.items():
        min_stream_time = min(stream_times[row["log_partition"]] for row in rows)
        if (
            len(rows) >= rules.velocity_count
            and start + rules.velocity_window + rules.grace <= min_stream_time
        ):
            yield "alerts.velocity", card_id, "velocity_attack", format_iso_timestamp(
                start
            ), float(len(rows))


def _detect_travel_alerts(valid: list[dict], rules: Rules):
    latest_by_card = {}
    for row in valid:
        previous = latest_by_card.get(row["card_id"], row)
        if row["event_ts"] >= previous["event_ts"]:
            latest_by_card[row["card_id"]] = row
            km = distance_km(previous, row)
            if (
                km > rules.travel_km
                and row["event_ts"] - previous["event_ts"] < rules.travel_time
            ):
                yield "alerts.geo", row["card_id"], "impossible_travel", row[
                    "timestamp"
                ], round(km, 1)


def _detect_amount_alerts(valid: list[dict], rules: Rules):
    counts, totals = Counter(), Counter()
    for row in valid:
        card_id = row["card_id"]
        if counts[card_id] >= rules.amount_history and row[
            "amount"
        ] > rules.amount_factor * (totals[card_id] / counts[card_id]):
            yield "alerts.amount", card_id, "big_ticket", row["tx_id"], round(
                totals[card_id] / counts[card_id] + 1e-8, 2
            )
        counts[card_id] += 1
        totals[card_id] += row["amount"]


def _compute_merchant_statistics(valid: list[dict], rules: Rules):
    windows, stream_times = _assign_windows(
        valid, "merchant_id", rules.merchant_window, rules.grace
    )
    for (merchant_id, start), rows in windows.items():
        if start + rules.merchant_window + rules.grace <= min(stream_times.values()):
            is_outage = (
                sum(row["status"] == "DECLINED" for row in rows) / len(rows)
                > rules.outage_share
            )
            kind = "merchant_outage" if is_outage else "merchant_stats"
            yield "merchant.stats", merchant_id, kind, format_iso_timestamp(
                start
            ), float(len(rows))


def _assign_windows(
    rows: list[dict], key: str, size: timedelta, grace: timedelta
) -> tuple[dict, dict]:
    windows = defaultdict(list)
    stream_times = defaultdict(lambda: _MIN_TIMESTAMP)
    for row in rows:
        stream_time = stream_times[row["log_partition"]] = max(
            stream_times[row["log_partition"]], row["record_ts"]
        )
        start = row["record_ts"] - (row["record_ts"] - EPOCH) % size
        if stream_time < start + size + grace:
            windows[row[key], start].append(row)
    return windows, stream_times


def _number(value: object) -> float:
    return float(value) if type(value) in (int, float) else math.nan


def _to_text(value: object) -> str:
    if isinstance(value, (list, dict)):
        return ""
    return value if isinstance(value, str) else json.dumps(value)
