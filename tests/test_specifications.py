"""Test each query against its SQL specification on sample, edge-case and empty datasets."""

import pytest

from cardvigil.plans.catalog import all_queries
from cardvigil.plans.specifications import list_specification_names
from tests.support.awkward import awkward_tables
from tests.support.results import (
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    run_sql_spec,
)
from tests.support.rows import write_tables

QUERIES = all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in list_specification_names()]
QUERIES_REQUIRING_DUMP = ("archive_replay",)


@parametrize_queries("sample", *QUERIES_WITH_SPECS)
def test_matches_spec_on_sample_data(query):
    assert query.rows
    assert_same_rows(query.rows, run_sql_spec(query.name, query.data_dir))


@parametrize_queries("awkward", *QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_cases_with_all_hot_keys_split(query):
    assert query.rows
    assert_same_rows(query.rows, run_sql_spec(query.name, query.data_dir))


@pytest.mark.parametrize(
    "name",
    ["payment_risk_signals", "sliding_velocity_alerts", "moving_average_big_tickets"],
)
def test_matches_spec_when_many_payments_share_a_timestamp(name, strained, tmp_path):
    payments = awkward_tables()["payments"]
    tied_payments = (
        payments[200]
        | {"log_partition": 9, "log_offset": n, "tx_id": f"tx-{n % 2 * n}"}
        for n in range(350)
    )
    data_dir = write_tables(tmp_path, payments=[*payments, *tied_payments])
    assert_same_rows(
        collect_rows(QUERIES[name](strained, data_dir)), run_sql_spec(name, data_dir)
    )


@parametrize_queries(
    "empty", *(name for name in QUERIES if name not in QUERIES_REQUIRING_DUMP)
)
def test_handles_empty_tables(query):
    expected = (
        run_sql_spec(query.name, query.data_dir)
        if query.name in QUERIES_WITH_SPECS
        else []
    )
    assert_same_rows(query.rows, expected)


@parametrize_queries("empty", *QUERIES_REQUIRING_DUMP)
def test_jobs_raise_on_empty_archive(query):
    with pytest.raises(FileNotFoundError, match="no .jsonl dump"):
        query.outcome.result()
