"""Tests for decoding and encoding merchant records. The malformed records are synthetic."""

import json

import pytest

from cardvigil.jobs.snapshots import snapshot_merchants
from cardvigil.operators.directory import decode_merchants
from cardvigil.operators.messages import decode_records
from cardvigil.schemas import MERCHANT_FIELDS
from cardvigil.sources.tables import read_merchant_log
from tests.support.results import collect_rows, run_sql_spec, collect_sorted_values
from tests.support.rows import make_message, make_messages_df

RECORD_CASES = [
    (None, "deleted", None),
    ("{}", "ok", None),
    ('{"name": " Caf\\u00e9 ", "extra": [1.0]} and more', "ok", " Café "),
    ('{"name": "24/7"}', "ok", "24/7"),
    ('{"name": "|", "city": 1}', "ok", "|"),
    ('{"name": "{\\"a\\": 1.50}"}', "ok", '{"a": 1.50}'),
    ('{"name": 1.50}', "ok", "1.50"),
    ('{"name": -2E+3 }', "ok", "-2E+3"),
    ('{"name": false}', "ok", "false"),
    ('{"name": [], "name": "last"}', "ok", "last"),
    ('{"NAME": "other case"}', "ok", None),
    ("", "malformed", None),
    ('"bare"', "malformed", None),
    ('[{"name": "in an array"}]', "malformed", None),
    ('{"name": "cut', "malformed", None),
    ('{"name": 007}', "malformed", None),
    ('{"name": "fine", "city": {}}', "malformed", None),
]


@pytest.fixture(scope="module")
def changelog(spark):
    return make_messages_df(
        spark, (make_message("shop", value) for value, _, _ in RECORD_CASES)
    )


def test_decoding_preserves_field_text(changelog):
    decoded = collect_sorted_values(
        decode_merchants(changelog), "log_offset", "msg_value", "state", "name"
    )
    assert [row[1:] for row in decoded] == RECORD_CASES


def test_strict_decoding_reports_partition_and_offset_of_malformed_record(changelog):
    assert (
        len(
            collect_rows(
                decode_merchants(changelog.filter("log_offset < 11"), strict=True)
            )
        )
        == 11
    )
    with pytest.raises(
        Exception, match="malformed merchant record in partition 0 at offset 11"
    ):
        collect_rows(
            decode_merchants(changelog.filter("log_offset <= 11"), strict=True)
        )


def test_decoded_snapshot_matches_latest_merchants(spark, awkward_dir, tmp_path):
    snapshot = collect_sorted_values(
        snapshot_merchants(read_merchant_log(spark, awkward_dir), tmp_path),
        "msg_key",
        "msg_value",
    )
    latest_merchants = run_sql_spec("latest_merchants", awkward_dir)
    expected = {
        row["merchant_id"]: {name: row[name] for name in MERCHANT_FIELDS}
        for row in latest_merchants
    }
    assert {key: json.loads(value) for key, value in snapshot} == expected


def test_snapshot_uses_minimal_json_escaping(spark, tmp_path):
    changelog = make_messages_df(
        spark,
        [
            make_message(
                "shop", json.dumps({"name": '"a" \\ / \t\x1f\x7f é \U0001f4b3'})
            )
        ],
    )
    assert collect_sorted_values(
        snapshot_merchants(changelog, tmp_path), "msg_value"
    ) == [
        '{"merchant_id":"shop","name":"\\"a\\" \\\\ / \\t\\u001F\x7f é \U0001f4b3","category":null,"city":null}'
    ]


def test_generic_decoding_is_strict_by_default(spark):
    messages = make_messages_df(
        spark,
        [
            make_message("a", '{"n": 1, "m": 2}'),
            make_message("b", '{"n": 1, "m": "two"}'),
        ],
    )
    fields = {"n": "int", "m": "int"}
    permissive = decode_records(messages, fields, strict=False)
    assert collect_sorted_values(permissive, "msg_key", "n", "m") == [
        ("a", 1, 2),
        ("b", None, None),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        collect_rows(decode_records(messages, fields))
