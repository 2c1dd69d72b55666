"""Tests for reading and merging directories of topic dumps. The malformed lines are synthetic."""

import heapq
import json
import random

import pytest

from cardvigil.jobs.archive import (
    MALFORMED_LINES,
    TOPIC_COUNTS,
    backfill_archive,
    log_table_name,
    read_replayed_messages,
    replay_archive,
)
from cardvigil.schemas import ARCHIVE_LINE_SCHEMA
from cardvigil.sources.archive import (
    read_topic_archive,
    restore_dumps,
    write_topic_archive,
)
from tests.support.results import collect_sorted_values
from tests.support.rows import START, make_df, make_message, make_messages_df

MALFORMED = (None, None, None, True)
LINE_CASES = [
    (
        '{"key": "k", "value": "{\\"a\\": \\"1\\"}", "ts_ms": 5}',
        ("k", '{"a": "1"}', 5, False),
    ),
    ("", None),
    (' \t{"value": "12", "ts_ms": -5, "more": {"key": 1}}\t ', (None, "12", -5, False)),
    (" \t", None),
    ("{ }", (None, "", 0, False)),
    ('{"key": null, "value": null, "ts_ms": null}', (None, "", 0, False)),
    ('{"key": 12}', MALFORMED),
    ('{"value": {}}', MALFORMED),
    ('{"ts_ms": "5"}', MALFORMED),
    ('{"ts_ms": 5.0}', MALFORMED),
    ('{"key": "k",}', MALFORMED),
    ('{"key": "k"} {"key": "k"}', MALFORMED),
    ('{"key": "k", "_end_of_line": 1} {"key": "z"}', MALFORMED),
    ('{"key": "k"}}', MALFORMED),
    ('{"key": "k}', MALFORMED),
    ("[]", MALFORMED),
]


def test_lines_are_numbered_and_validated(spark, tmp_path):
    (tmp_path / "a.b.jsonl").write_text("\n".join(line for line, _ in LINE_CASES))
    (tmp_path / "notes.txt").write_text("no dump")
    archive = read_topic_archive(spark, tmp_path)
    actual = collect_sorted_values(
        archive, "topic", "line_no", "msg_key", "msg_value", "ts_ms", "malformed"
    )
    assert actual == [
        ("a.b", line_no, *fields)
        for line_no, (_, fields) in enumerate(LINE_CASES, start=1)
        if fields
    ]


def test_restore_preserves_special_file_names_and_byte_order_mark(spark, tmp_path):
    file_contents = {
        ".jsonl": "{}",
        "_é/%41=.jsonl": "{}",
        "marked.jsonl": "\ufeff{}",
        "": "{}",
    }
    lines = (
        {"file_name": name, "line_pos": 7, "line_text": text}
        for name, text in file_contents.items()
    )
    restore_dumps(make_df(spark, lines, ARCHIVE_LINE_SCHEMA), f"{tmp_path}/dumps")
    actual = collect_sorted_values(
        read_topic_archive(spark, tmp_path / "dumps"), "topic", "malformed"
    )
    assert actual == [("", False), ("_é/%41=", False), ("marked", True)]


def test_replay_across_input_splits_matches_k_way_merge(spark, tmp_path):
    rng = random.Random(2)
    dumps = []
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    for topic in ("a.b", "a", "b"):
        timestamps = [i // 4 + rng.choice([0, 0, 0, -30, 6]) for i in range(300)]
        (dump_dir / f"{topic}.jsonl").write_text(
            "".join(json.dumps({"ts_ms": ts}) + "\n" for ts in timestamps) + "cut {"
        )
        dumps.append(
            [(ts, topic, line_no) for line_no, ts in enumerate(timestamps, start=1)]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    store = replay_archive(session, dump_dir, tmp_path / "logs")

    merged = heapq.merge(*dumps, key=lambda entry: entry[0])
    expected = [
        (replay_no, topic, line_no)
        for replay_no, (_, topic, line_no) in enumerate(merged, start=1)
    ]
    assert (
        collect_sorted_values(
            read_replayed_messages(store), "replay_no", "topic", "log_offset"
        )
        == expected
    )
    assert (
        collect_sorted_values(store.read(log_table_name("a")), "topic", "msg_key")
        == [("a", "")] * 300
    )
    assert collect_sorted_values(store.read(MALFORMED_LINES), "raw") == ["cut {"] * 3
    assert collect_sorted_values(
        store.read(TOPIC_COUNTS).filter("topic IS NULL"), "messages", "malformed_lines"
    ) == [(900, 3)]


def test_write_preserves_special_characters_and_overwrites_on_rerun(spark, tmp_path):
    assert (
        write_topic_archive(
            {"log": make_messages_df(spark, [make_message("old", "old")])}, tmp_path
        )
        == []
    )
    text = '\ufeff"a"\r\n\\ \x00\u2028\U0001f4b3'
    log = make_messages_df(
        spark,
        [
            make_message(text, text, 0.0019),
            make_message("", None, -5),
            make_message(None, "12"),
        ],
    )
    assert len(write_topic_archive({"log": log}, tmp_path)) == 1

    start_ms = round(START.timestamp() * 1000)
    actual = collect_sorted_values(
        read_topic_archive(spark, tmp_path), "line_no", "msg_key", "msg_value", "ts_ms"
    )
    assert actual == [
        (1, text, text, start_ms + 1),
        (2, "", "", start_ms - 5000),
        (3, None, "12", start_ms),
    ]


def test_read_raises_on_missing_directory_or_hidden_dump(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_topic_archive(spark, tmp_path / "missing")
    (tmp_path / "_hidden.jsonl").write_text("{}")
    with pytest.raises(ValueError, match="hidden"):
        read_topic_archive(spark, tmp_path)
