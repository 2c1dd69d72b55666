"""Tests that batch jobs are idempotent."""

import pytest

from cardvigil.jobs import corrections, ledger
from cardvigil.jobs.snapshots import snapshot_cards
from cardvigil.sources.tables import read_feed, read_payments
from tests.support.results import (
    assert_same_rows,
    collect_rows,
    run_sql_spec,
    collect_sorted_values,
)
from tests.support.rows import BOSTON, payment, make_payments_df


def test_upserting_overlapping_and_repeated_feeds_creates_no_duplicates(
    spark, awkward_dir, tmp_path
):
    feed = read_feed(spark, awkward_dir)
    for batch in (
        feed.filter("log_offset < 200"),
        feed.filter("log_offset > 100"),
        feed,
    ):
        store = ledger.initialize_ledger(read_payments(spark, awkward_dir), tmp_path)
        ledger.upsert_feed(batch, store)

    assert_same_rows(
        collect_rows(store.read(ledger.LEDGER)),
        run_sql_spec("merge_feed_into_history", awkward_dir),
    )
    assert_same_rows(
        collect_rows(store.read(ledger.DEAD_LETTERS).drop("record_ts")),
        run_sql_spec("dead_letters", awkward_dir),
    )


def test_corrections_add_late_payments_and_are_idempotent(spark, tmp_path):
    payments = make_payments_df(
        spark, [payment(0), payment(900), payment(1, status="DECLINED"), payment(300)]
    )
    store = corrections.publish_statistics(payments, tmp_path)

    changed = corrections.correct_statistics(payments, store)
    actual = collect_sorted_values(
        changed, "old_volume", "old_suspect", "new_volume", "new_suspect"
    )
    assert actual == [(0, None, 1, False), (1, False, 2, True)]
    assert corrections.correct_statistics(payments, store).isEmpty()
    assert collect_sorted_values(store.read(corrections.STATISTICS), "volume") == [
        1,
        1,
        2,
    ]


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    snapshot_cards(make_payments_df(spark, [payment(card_id="gone")]), tmp_path)
    snapshot = snapshot_cards(
        make_payments_df(spark, [payment(5), payment(5, **BOSTON), payment(1)]),
        tmp_path,
    )
    assert collect_sorted_values(snapshot, "card_id", "prev_city", "amount_count") == [
        ("card", "Boston", 3)
    ]
