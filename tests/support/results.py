"""Helpers for collecting and comparing query results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame

from cardvigil.plans.specifications import load_specification
from tests.support.rows import TABLES

_MAX_CONCURRENT_RUNS = 4


@dataclass(frozen=True)
class QueryRun:
    """An asynchronous run of a built-in query against a data directory."""

    name: str
    data_dir: str
    outcome: Future

    @property
    def rows(self) -> list[dict]:
        return self.outcome.result()


def parametrize_queries(dataset: str, *names: str) -> pytest.MarkDecorator:
    """Parametrize the `query` fixture with the named queries on the "sample", "awkward" or "empty" dataset."""
    return pytest.mark.parametrize(
        "query", [(dataset, name) for name in names], ids=names, indirect=True
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table().to_pylist()


def run_sql_spec(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL specification in DuckDB and return its rows."""
    return run_sql(load_specification(name), data_dir)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row[name] for name in sorted(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[Mapping[Hashable, Future]]:
    """Submit `run` to a thread pool for each distinct value of `parameter` in the selected tests.

    Scheduling overhead dominates Spark jobs on small tables, so running them concurrently is much faster.
    """
    dependent_tests = (
        item for item in request.session.items if parameter in item.fixturenames
    )
    values = dict.fromkeys(item.callspec.params[parameter] for item in dependent_tests)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_RUNS)
    try:
        yield {value: pool.submit(run, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(values: Iterable) -> tuple:
    exact_values, rounded_floats = [], []
    for value in values:
        if isinstance(value, float):
            rounded_floats.append(float(f"{value:.6g}"))
        else:
            exact_values.append(
                (
                    type(value).__name__,
                    value.timestamp() if isinstance(value, datetime) else value,
                )
            )
    return exact_values, rounded_floats
