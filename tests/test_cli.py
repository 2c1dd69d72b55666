"""End-to-end CLI tests, from argument parsing to printed counters."""

import json

import pytest

from cardvigil.cli import main
from cardvigil.sources.tables import read_messages
from tests.support.results import collect_sorted_values
from tests.support.rows import GENEVA, to_log_records, as_message, payment, write_tables

FEED = [
    as_message(row)
    for row in to_log_records([payment(0, status="DECLINED"), payment(30, **GENEVA)])
]


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *flags, **options):
        main(
            [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
        )
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def logs(tmp_path):
    write_tables(
        tmp_path,
        tx_messages=FEED,
        payments=to_log_records([payment(-60, amount=0.5)] * 5),
    )
    return {
        "source": tmp_path / "tx_messages.parquet",
        "merchants": tmp_path / "merchant_messages.parquet",
    }


def test_streaming_monitor_applies_rule_overrides_and_leaves_last_window_open(
    run, logs, tmp_path
):
    output_options = {"target": tmp_path / "out", "namespace": "team"}
    assert run("summary", **output_options) == ["{}"]
    rule_overrides = "--rule=travel_km=100", "--rule=travel_time=31"
    run(
        "monitor",
        *rule_overrides,
        **logs,
        **output_options,
        progress=tmp_path / "progress",
        partitions=1,
    )
    assert run("summary", **output_options) == ['{"impossible_travel": 1}']
    assert json.loads(*run("status", **output_options))["positions"] == [[0, 1]]


def test_streaming_monitor_bootstraps_from_history(run, logs, tmp_path):
    output_options = {
        "target": tmp_path / "out",
        "namespace": "team",
        "progress": tmp_path / "progress",
    }
    assert run(
        "monitor", **logs, **output_options, history=tmp_path / "payments.parquet"
    ) == ['{"big_ticket": 1}']


def test_batch_monitor_closes_all_windows(run, logs, tmp_path):
    assert run("batch", **logs, target=tmp_path / "out", namespace="team") == [
        '{"merchant_outage": 1}'
    ]


def test_dumps_are_replayed_and_backfilled(spark, run, tmp_path):
    lines = (
        json.dumps(
            {"key": message["msg_key"], "value": message["msg_value"], "ts_ms": 1000}
        )
        for message in FEED
    )
    (tmp_path / "cards.jsonl").write_text("\n".join(lines))

    report = [
        json.loads(line)
        for line in run("replay", dumps=tmp_path, target=tmp_path / "logs")
    ]
    assert [(counts["topic"], counts["messages"]) for counts in report] == [
        (None, 2),
        ("cards", 2),
    ]
    assert collect_sorted_values(
        read_messages(spark, report[1]["log"]), "msg_key", "log_offset"
    ) == [("card", 1), ("card", 2)]
    counters = run(
        "backfill",
        "--transaction-topic=cards",
        dumps=tmp_path,
        target=tmp_path / "out",
        namespace="team",
    )
    assert counters == ['{"merchant_outage": 1}']


def test_archived_logs_can_be_backfilled_and_outputs_compacted(run, logs, tmp_path):
    output_options = {"target": tmp_path / "out", "namespace": "team"}
    assert run("freeze", **logs, dumps=tmp_path / "dumps") == ['{"superseded": []}']
    assert run("backfill", dumps=tmp_path / "dumps", **output_options) == [
        '{"merchant_outage": 1}'
    ]
    assert json.loads(*run("compact", **output_options)) == {
        "commit": 1,
        "superseded": [],
    }


def test_queries_are_listed_and_exported(spark, run, logs, tmp_path):
    assert "valid_transactions: The valid messages as a typed table." in run("queries")
    run(
        "query",
        "valid_transactions",
        data=tmp_path,
        output=tmp_path / "valid",
        format="json",
    )
    assert spark.read.json(str(tmp_path / "valid")).count() == 2


def test_rejects_unknown_rule_setting(run, logs, capsys):
    with pytest.raises(SystemExit):
        run("batch", "--rule=speed=3", **logs, target="out", namespace="team")
    assert "no rule setting 'speed'" in capsys.readouterr().err
