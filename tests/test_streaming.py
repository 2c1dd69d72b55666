"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from cardvigil.operators.cards import card_snapshot
from cardvigil.operators.messages import (
    DEAD_LETTERS,
)
from cardvigil.plans.live.runs import run_in_deliveries
from cardvigil.plans.targets import create_scratch_target
from cardvigil.rules import Rules
from cardvigil.sources.landing import (
    LandingFolder,
    split_log,
    end_offsets,
    compute_split_offsets,
)
from cardvigil.sources.store import Store, Transaction
from cardvigil.sources.tables import read_feed, read_fraud_reports, read_payments
from cardvigil.streaming import aggregates, ingest, reports, sessions, warm_start
from cardvigil.streaming.broker import start_monitor_on_records
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.monitor import monitor_job
from tests.support.results import collect_rows, collect_sorted_values
from tests.support.rows import to_log_records, as_message, at, make_messages_df, payment

CUSTOM_RULES = Rules(
    velocity_window=timedelta(seconds=90),
    velocity_count=3,
    travel_km=100.0,
    travel_time=timedelta(minutes=3),
    amount_factor=2.5,
    amount_history=2,
    merchant_window=timedelta(minutes=7),
    outage_share=0.5,
    grace=timedelta(seconds=50),
    id_memory=timedelta(minutes=4),
)


def split_log_evenly(log_df, num_batches=4):
    return split_log(log_df, compute_split_offsets(log_df, num_batches))


def run_with_crash_recovery(job_factory, *inputs, target=None):
    return run_in_deliveries(job_factory, *inputs, target=target, crash_in=2)


def make_feed_df(spark, payments):
    return make_messages_df(spark, map(as_message, to_log_records(payments)))


def make_feed_runner(job_factory, table):
    return lambda spark, data_dir: run_with_crash_recovery(
        job_factory, split_log_evenly(read_feed(spark, data_dir))
    ).read(table)


def stream_sessions(spark, data_dir):
    # Deliver records out of order so that later batches extend and merge sessions from earlier ones.
    feed_df = read_feed(spark, data_dir)
    interleaved_batches = [
        feed_df.filter(f"pmod(log_offset, 4) = {remainder}") for remainder in range(4)
    ]
    return sessions.sustained_sessions(
        run_with_crash_recovery(sessions.card_sessions_job, interleaved_batches)
    )


def stream_with_warm_start(spark, data_dir):
    target = create_scratch_target(spark)
    snapshot_df = card_snapshot(read_payments(spark, data_dir))
    assert warm_start.load_card_snapshot(snapshot_df, target)
    store = run_with_crash_recovery(
        warm_start.card_alerts_job,
        split_log_evenly(read_feed(spark, data_dir)),
        target=target,
    )
    assert not warm_start.load_card_snapshot(snapshot_df, target)
    return store.read(warm_start.CARD_ALERTS)


def stream_reports(spark, data_dir, **job_kwargs):
    reports_df = read_fraud_reports(spark, data_dir)
    overlapping_batches = [
        reports_df.filter("report_id < 50"),
        reports_df.filter("false"),
        reports_df.filter("report_id > 30"),
    ]
    job_factory = partial(reports.report_matching_job, **job_kwargs)
    return run_with_crash_recovery(
        job_factory,
        split_log_evenly(read_payments(spark, data_dir), 3),
        overlapping_batches,
    ).read(reports.MATCHES)


@pytest.fixture(scope="module")
def monitored(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    return run_with_crash_recovery(
        partial(monitor_job, rules=CUSTOM_RULES, announced=end_offsets(feed_df).copy),
        split_log_evenly(feed_df),
    )


def test_card_totals_recover_from_crash_before_commit_with_pending_input(
    spark, tmp_path
):
    landing = LandingFolder(spark, tmp_path / "feed")
    job_dirs = (tmp_path / "target", tmp_path / "progress")
    amounts = [10.0, 10.0, 40.0, 20.0, 20.0, 300.0, 1000.0]
    batches = split_log(
        make_feed_df(spark, [payment(amount=amount) for amount in amounts]), [2, 5]
    )
    job = warm_start.card_alerts_job(landing.stream())

    def simulate_crash(batch, txn):
        raise RuntimeError("power cut")

    landing.deliver(batches[0])
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, apply=simulate_crash).start(
            *job_dirs, step_rows=2
        ).awaitTermination()
    for batch_df in batches[1:]:
        landing.deliver(batch_df)
        job.start(*job_dirs).awaitTermination()
    assert collect_sorted_values(
        Store(spark, job_dirs[0]).read(warm_start.CARD_ALERTS), "measure"
    ) == [15.0, 15.0]


@pytest.fixture
def parts_read(monkeypatch):
    """Record the table and requested partition count of each transaction read, keyed by target directory."""
    reads_by_target = defaultdict(list)
    original_read = Transaction.read

    def spy_read(txn, table, parts=None, matching=None):
        reads_by_target[txn.store.root.path].append(
            (table, None if parts is None else len(parts))
        )
        return original_read(txn, table, parts, matching)

    monkeypatch.setattr(Transaction, "read", spy_read)
    return reads_by_target


def test_daily_totals_read_only_date_partitions_in_batch(spark, parts_read):
    feed_df = make_feed_df(spark, [payment(86_400 * day) for day in (0, 1, 2, 1)])
    store = run_in_deliveries(aggregates.daily_totals_job, split_log(feed_df, [2]))
    assert parts_read[store.root.path][-1] == (aggregates.DAILY_TOTALS, 1)
    assert collect_sorted_values(store.read(aggregates.DAILY_TOTALS), "approved") == [
        1,
        1,
        2,
    ]


def test_session_extension_skips_history_and_merge_reads_only_its_hour_partition(
    spark, parts_read
):
    seconds = -200_000, 0, 200, 300, 100
    feed_df = make_feed_df(
        spark, [payment(second, tx_id=f"tx-{second % 300}") for second in seconds]
    )
    store = run_in_deliveries(sessions.card_sessions_job, split_log(feed_df, [2, 3]))
    assert parts_read[store.root.path] == [
        (sessions.SESSIONS, 1),
        (sessions.SESSIONS, 1),
        (sessions.SEEN_IDS, 1),
    ]
    actual = collect_sorted_values(
        sessions.sustained_sessions(store, 2),
        "session_start",
        "session_end",
        "transactions",
    )
    assert actual == [(at(0), at(300), 3)]


def test_crash_before_commit_causes_no_partial_output_or_data_loss(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "feed")
    job_dirs = (tmp_path / "target", tmp_path / "progress")
    landing.deliver(make_feed_df(spark, [payment(), payment(amount=0.0)]))
    job = ingest.ingest_job(landing.stream())

    def write_then_crash(batch, txn):
        job.apply(batch, txn)
        assert txn.written(ingest.TRANSACTIONS).count() == 1
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        StreamJob(job.stream, write_then_crash).start(*job_dirs).awaitTermination()
    assert Store(spark, job_dirs[0]).version == 0

    job.start(*job_dirs).awaitTermination()
    store = Store(spark, job_dirs[0])
    assert (
        store.read(ingest.TRANSACTIONS).count(),
        store.read(ingest.DEAD_LETTERS_TABLE).count(),
    ) == (1, 1)

    with pytest.raises(StreamingQueryException, match="another progress folder"):
        job.start(job_dirs[0], tmp_path / "lost").awaitTermination()
    landing.deliver(make_feed_df(spark, [payment(log_offset=2)]))
    with pytest.raises(StreamingQueryException, match="some input would be skipped"):
        job.start(tmp_path / "elsewhere", job_dirs[1]).awaitTermination()


def test_job_cannot_resume_with_changed_window_settings(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "feed")
    job_dirs = (tmp_path / "target", tmp_path / "progress")

    def run_monitor(offset, rules):
        landing.deliver(make_feed_df(spark, [payment(log_offset=offset)]))
        monitor_job(landing.stream(), outputs=[DEAD_LETTERS], rules=rules).start(
            *job_dirs
        ).awaitTermination()

    run_monitor(0, Rules())
    run_monitor(1, Rules(velocity_count=9))
    with pytest.raises(
        StreamingQueryException, match="window lengths and grace cannot change"
    ):
        run_monitor(2, CUSTOM_RULES)


def test_job_fails_on_out_of_order_offsets(spark):
    with pytest.raises(StreamingQueryException, match="went back to offset 0"):
        run_in_deliveries(
            ingest.deduplicate_job,
            split_log(make_feed_df(spark, [payment(), payment()]), [0])[::-1],
        )


def test_heavy_hitters_stay_within_error_bounds_above_sketch_capacity(spark):
    counts = {"heavy": 3000, "just over": 205, "well under": 150} | {
        f"rare-{n}": 1 for n in range(36_645)
    }
    feed_df = make_feed_df(
        spark, (payment(card_id=card_id) for card_id in Counter(counts).elements())
    )
    heavy_hitters_df = run_with_crash_recovery(
        aggregates.heavy_hitters_job, split_log_evenly(feed_df, 3)
    ).read(aggregates.HEAVY_HITTERS)
    actual = collect_sorted_values(
        heavy_hitters_df, "kind", "subject_id", "approx_count", "total"
    )
    assert [row[:2] for row in actual] == [
        ("card", "heavy"),
        ("card", "just over"),
        ("merchant", "shop"),
    ]
    assert all(
        total == 40_000 and abs(approx_count - counts.get(subject_id, total)) <= 40
        for _, subject_id, approx_count, total in actual
    )


def test_records_resent_after_crash_keep_their_message_ids(spark, tmp_path):
    schema = (
        "key binary, value binary, timestamp timestamp, partition int, offset bigint"
    )
    topics = [
        LandingFolder(spark, tmp_path / name, schema)
        for name in ("transactions", "merchants")
    ]
    topics[0].deliver(
        spark.createDataFrame(
            [(b"card", b"garbled", at(0), 0, offset) for offset in (0, 1)], schema
        )
    )
    attempts = []

    def send(records_df):
        attempts.append(sorted(collect_rows(records_df), key=str))
        if len(attempts) == 1:
            raise ConnectionError("broker went away")

    def start_monitor():
        streams = (topic.stream() for topic in topics)
        return start_monitor_on_records(
            *streams, send, tmp_path, "team", tmp_path / "progress"
        )

    with pytest.raises(StreamingQueryException, match="broker went away"):
        start_monitor().awaitTermination()
    start_monitor().awaitTermination()

    (first_record, second_record), resent_records = attempts
    assert resent_records == [first_record, second_record]
    assert (
        first_record["topic"],
        first_record["key"],
        json.loads(first_record["value"])["raw"],
    ) == ("team.dlq", b"card", "garbled")
    assert (
        first_record["value"] == second_record["value"]
        and first_record["headers"] != second_record["headers"]
    )
