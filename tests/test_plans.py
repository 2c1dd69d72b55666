"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from cardvigil.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name, session=spark):
        all_queries()[name](session, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_filters_on_validated_feed_do_not_reparse_json(plan_of):
    assert plan_of("valid_transactions").count("from_json(") == 2


def test_amount_rule_prunes_location_columns(plan_of):
    assert not re.search(r"\b(lat|lon|city)\b", plan_of("big_ticket_alerts"))


def test_merchant_windows_are_aggregated_before_shuffle(plan_of):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan_of("merchant_window_stats"), re.MULTILINE
    )
    assert exchanges and not any("log_offset#" in exchange for exchange in exchanges)


def test_skewed_cards_are_split_across_window_partitions(plan_of, strained):
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*log_offset[^()]*)",
        plan_of("all_alerts", strained),
    )
    assert window_specs and all("_slice" in spec for spec in window_specs)


@pytest.mark.parametrize(
    "name",
    ["all_alerts", "alert_evidence", "merchant_stats_as_of", "feed_reconciliation"],
)
def test_plan_avoids_cartesian_joins_nested_loops_and_python_udfs(plan_of, name):
    assert not [
        operator
        for operator in extract_operators(plan_of(name))
        if re.search("Cartesian|NestedLoop|Python|Arrow", operator)
    ]
