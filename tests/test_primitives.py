"""Test the skew-handling primitives against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from cardvigil.operators import clean_baseline
from cardvigil.operators.lateness import MAX_BROADCAST_WINDOWS, WindowCloseOffsets
from cardvigil.primitives.graphs import connected_components, two_core
from cardvigil.primitives.ordered import SLICE, OrderedGroups, Sum, with_row_numbers
from cardvigil.primitives.proximity import cluster_places
from cardvigil.primitives.skew import MAX_BROADCAST_ROWS, HotKeys, lookup_join
from cardvigil.primitives.trailing import with_trailing_sums
from cardvigil.sources.tables import read_payments
from tests.support import sequential
from tests.support.results import collect_rows, run_sql_spec, collect_sorted_values
from tests.support.rows import to_log_records, make_df, payment, make_payments_df


def make_edges_df(spark, edges):
    return make_df(
        spark,
        ({"src": src, "dst": dst} for src, dst in edges),
        "src bigint, dst bigint",
    )


def groups(pairs):
    """Group (member, label) pairs by label and return the member sets."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {
                    src,
                    dst,
                    *component_by_node.get(src, ()),
                    *component_by_node.get(dst, ()),
                }
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_skewed_group_is_sliced_evenly_and_running_totals_span_slices(strained):
    df = strained.range(900).selectExpr(
        "if(id % 3 = 0, -1, id % 200) AS key", "id AS log_offset"
    )
    ordered_groups = OrderedGroups.of(df, ["key"], ["log_offset"])
    assert (
        max(
            collect_sorted_values(
                ordered_groups.with_slices(df).groupBy("key", SLICE).count(), "count"
            )
        )
        <= 12
    )

    seed_df = strained.range(1).selectExpr("-1L AS key", "1000L AS before")
    totals_df = ordered_groups.accumulate(
        df, {"before": Sum(lit(1))}, {"after": Sum(lit(1))}, seed_df
    )
    hot_key_totals = collect_sorted_values(
        totals_df.filter("key = -1"), "log_offset", "before", "after"
    )
    assert hot_key_totals == [(3 * i, 1000 + i, 299 - i or None) for i in range(300)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    df = strained.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE id END AS key", "id"
    )
    lookup_df = strained.range(0, 300, 2).toDF("key")
    hot_keys = HotKeys.of(df, ["key"])
    assert hot_keys.salts.count() == 2
    assert collect_sorted_values(
        hot_keys.join(df, lookup_df, how), "id"
    ) == collect_sorted_values(df.join(lookup_df, "key", how), "id")


@pytest.mark.parametrize("size", [3000, 3_000_000])
def test_hot_keys_are_detected_by_row_share_at_any_scale(spark, size):
    df = spark.range(size).selectExpr(
        "CASE WHEN id % 5 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 ELSE id END AS key"
    )
    assert HotKeys.of(df, ["key"]).salts.count() == 1


def test_lookup_join_result_is_unchanged_above_broadcast_limit(strained):
    df = strained.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = strained.range(3).toDF("key")
    for lookup_row_count in (None, MAX_BROADCAST_ROWS + 1):
        assert collect_sorted_values(
            lookup_join(df, lookup_df, ["key"], "semi", lookup_row_count), "id"
        ) == [0, 1, 2, *range(3, 300, 3)]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_numbers(session.range(500), [desc("id")], "number")
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (value, 500 - value) for value in range(500)
    ]


@pytest.mark.parametrize("include_end", [True, False])
def test_trailing_sums_with_tied_timestamps_and_extreme_outlier(strained, include_end):
    rng = random.Random(3)
    window_duration = timedelta(seconds=60)
    times = [0] + [rng.choice([300, 10 * rng.randrange(60)]) for _ in range(200)]
    rows = to_log_records(
        payment(time, amount=1e30 if i == 0 else float(i))
        for i, time in enumerate(times)
    )
    events_df = make_payments_df(strained, rows)
    sums_df = with_trailing_sums(
        events_df,
        events_df,
        ["card_id"],
        window_duration,
        {"total": col("amount")},
        include_end=include_end,
    )

    def is_in_window(age):
        return (
            timedelta(0) <= age < window_duration
            if include_end
            else timedelta(0) < age <= window_duration
        )

    expected = [
        sum(
            event["amount"]
            for event in rows
            if is_in_window(row["record_ts"] - event["record_ts"])
        )
        for row in rows
    ]
    assert [
        total for _, total in collect_sorted_values(sums_df, "log_offset", "total")
    ] == pytest.approx(expected)


def test_late_record_filtering_is_unchanged_above_broadcast_limit(
    strained, awkward_dir
):
    payments_df = read_payments(strained, awkward_dir)
    close_offsets = WindowCloseOffsets.of(
        payments_df,
        timedelta(minutes=5),
        timedelta(minutes=2),
        MAX_BROADCAST_WINDOWS + 1,
    )
    expected = sorted(
        (row["log_partition"], row["log_offset"])
        for row in run_sql_spec("merchant_rows", awkward_dir)
    )
    assert (
        collect_sorted_values(
            close_offsets.on_time(payments_df), "log_partition", "log_offset"
        )
        == expected
    )


def test_clean_baselines_converge_when_each_alert_depends_on_the_previous(strained):
    rng = random.Random(5)
    amounts = [1.0] * 6 + [1.02**i * rng.choice([1, 1, 9, 11, 14]) for i in range(300)]
    baseline, expected = [], []
    for offset, amount in enumerate(amounts):
        if len(baseline) >= 5 and amount > 10 * sum(baseline) / len(baseline):
            expected.append((offset, len(baseline)))
        else:
            baseline.append(amount)

    session = strained.newSession()
    session.conf.set("spark.cardvigil.sliceRows", "30")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    payments_df = make_payments_df(
        session, (payment(amount=amount) for amount in amounts)
    )
    alerts_df = clean_baseline.detect_clean_baseline_big_tickets(payments_df)
    assert collect_sorted_values(alerts_df, "log_offset", "baseline_count") == expected


def test_clean_baseline_passes_are_bounded_and_scan_only_hot_cards(spark, monkeypatch):
    rng = random.Random(8)
    session = spark.newSession()
    cards_per_pass = []
    original_walk = clean_baseline._walk

    def spy_walk(rows, starts, rules):
        if rows.sparkSession is session:
            cards_per_pass.append(
                collect_sorted_values(rows.select("card_id").distinct(), "card_id")
            )
        return original_walk(rows, starts, rules)

    monkeypatch.setattr(clean_baseline, "_walk", spy_walk)
    amounts = [10.0] * 5 + rng.choices(
        [8.0, 12.0, 150.0, 5000.0], [45, 45, 8, 2], k=4000
    )
    rows = [payment(amount=amount) for amount in amounts] + [
        payment(card_id="quiet")
    ] * 1000
    alerts_df = clean_baseline.detect_clean_baseline_big_tickets(
        make_payments_df(session, rows)
    )
    assert alerts_df.count() == sum(amount > 100 for amount in amounts)
    assert (
        cards_per_pass == [["card"]] * len(cards_per_pass) and len(cards_per_pass) <= 6
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(150)
    ]
    edges = [
        *pairwise(range(300)),
        *((400, leaf) for leaf in range(401, 600)),
        *random_edges,
    ]
    components_df = connected_components(make_edges_df(spark, edges))
    expected = sorted(
        (node, min(nodes))
        for nodes in find_connected_components(edges)
        for node in nodes
    )
    assert collect_sorted_values(components_df, "node", "component") == expected


def test_two_core_keeps_cycles_and_the_bridge_between_them(spark):
    core_edges = [
        *pairwise([*range(30), 0]),
        *pairwise(range(29, 51)),
        *pairwise([*range(50, 60), 50]),
    ]
    tail_edges = pairwise([5, *range(100, 250)])
    tree_edges = ((1000 + node // 2, 1000 + node) for node in range(2, 8))
    edges = [*core_edges, *tail_edges, (40, 1001), *tree_edges, (2000, 2001)]
    assert collect_sorted_values(
        two_core(make_edges_df(spark, edges)), "src", "dst"
    ) == sorted(core_edges)


def test_spatial_clustering_handles_dense_areas_pole_and_antimeridian(spark):
    rng = random.Random(7)
    dense_areas = [(45 + 0.0107 * i, 4.8, 0.001, 0.001) for i in range(4)]
    areas = [*dense_areas, (89.97, 0, 0.03, 180), (0, 180, 0.04, 0.04)]
    points = [
        {
            "lat": lat + rng.uniform(-lat_delta, lat_delta),
            "lon": (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180,
        }
        for lat, lon, lat_delta, lon_delta in areas
        for _ in range(90)
    ]
    neighbor_pairs = [
        (a["lat"], b["lat"])
        for a, b in combinations(points, 2)
        if sequential.distance_km(a, b) <= 1
    ]
    expected = find_connected_components(
        [*neighbor_pairs, *((point["lat"], point["lat"]) for point in points)]
    )

    clusters = collect_rows(
        cluster_places(make_df(spark, points, "lat double, lon double"), reach_km=1.0)
    )
    assert groups((row["lat"], row["cluster"]) for row in clusters) == expected
