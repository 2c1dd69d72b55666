"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cardvigil.jobs import summaries
from cardvigil.operators import sketches
from cardvigil.plans.live.queries import heavy_hitters_stream
from cardvigil.plans.sketches import queries
from tests.support.results import (
    collect_rows,
    run_sql,
    run_sql_spec,
    collect_sorted_values,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_cards_per_day_and_overall(strained, data_dir):
    sql = """
        SELECT merchant_id, record_ts::DATE AS stat_day, count(*) AS payments, count(DISTINCT card_id) AS cards
        FROM payments GROUP BY merchant_id, ROLLUP (stat_day)
    """
    exact_counts = {
        (row["merchant_id"], row["stat_day"]): row for row in run_sql(sql, data_dir)
    }
    for row in collect_rows(queries.approx_distinct_cards(strained, data_dir)):
        expected = exact_counts.pop((row["merchant_id"], row["stat_day"]))
        assert row["payment_count"] == expected["payments"]
        assert row["approx_cards"] == pytest.approx(expected["cards"], rel=0.03)
    assert not exact_counts


def test_card_sketch_size_is_bounded_at_high_cardinality(spark):
    payments_df = spark.range(400_000).selectExpr(
        "'chain' AS merchant_id",
        "string(id % 300000) AS card_id",
        "timestamp_seconds(id % 172800) AS record_ts",
    )
    daily_sketches_df = sketches.daily_card_sketches(payments_df)
    assert max(map(len, collect_sorted_values(daily_sketches_df, "sketch"))) < 17_000
    overall_df = sketches.estimate_distinct_cards(daily_sketches_df).filter(
        "stat_day IS NULL"
    )
    assert collect_sorted_values(overall_df, "approx_cards") == [
        pytest.approx(300_000, rel=0.03)
    ]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = "SELECT category, currency, list(amount ORDER BY amount) AS amounts FROM payments GROUP BY ALL"
    amounts_by_group = {
        (row["category"], row["currency"]): row["amounts"]
        for row in run_sql(sql, data_dir)
    }
    quantiles = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(amounts_by_group)
    for row in quantiles:
        amounts = amounts_by_group[row["category"], row["currency"]]
        min_rank = bisect_left(amounts, row["approx_amount"]) + 1
        max_rank = bisect_right(amounts, row["approx_amount"])
        tolerance = 0.0005 * len(amounts) + 1
        assert row["payment_count"] == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * row["permille"] / 1000
            <= max_rank + tolerance
        )


def test_approx_seen_before_has_no_false_negatives(strained, data_dir):
    known_keys = {
        (row["card_id"], row["tx_id"])
        for row in run_sql("SELECT card_id, tx_id FROM payments", data_dir)
    }
    actual = collect_sorted_values(
        queries.approx_seen_before(strained, data_dir), "card_id", "tx_id", "maybe_seen"
    )
    assert len(actual) == len(run_sql_spec("valid_transactions", data_dir))
    assert {
        maybe_seen
        for card_id, tx_id, maybe_seen in actual
        if (card_id, tx_id) in known_keys
    } == {True}


def test_membership_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_transactions_df(start, end):
        return spark.range(start, end).selectExpr(
            "string(id % 1000) AS card_id", "concat('tx-', id) AS tx_id"
        )

    store = summaries.write_transaction_filter(
        make_transactions_df(0, 100_000), tmp_path
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )
    assert (
        summaries.flag_possible_duplicates(
            make_transactions_df(100_000, 200_000), store
        )
        .filter("maybe_seen")
        .count()
        < 400
    )


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, data_dir):
    valid_rows = run_sql_spec("valid_transactions", data_dir)
    counts = Counter(
        (kind, row[f"{kind}_id"]) for row in valid_rows for kind in ("card", "merchant")
    )
    expected = sorted(
        (*subject, count, len(valid_rows))
        for subject, count in counts.items()
        if count > 0.005 * len(valid_rows)
    )
    assert (
        collect_sorted_values(
            heavy_hitters_stream(spark, data_dir),
            "kind",
            "subject_id",
            "approx_count",
            "total",
        )
        == expected
    )
