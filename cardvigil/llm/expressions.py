"""Column expressions and small DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)

from cardvigil.functions.columns import ColumnOrName, let_bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "row"


def text_or_empty(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array of non-negative numbers.

    Each pass doubles the range that a total covers. Appending totals one at a time would copy the
    array on every append, which is too expensive for very long texts.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda total, i: combine(total, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let_bind(values, scan)


def wrap_in_struct(rows: DataFrame) -> DataFrame:
    """Wrap all columns in a single `ROW_COLUMN` struct to avoid name collisions with intermediate columns."""
    return rows.select(struct("*").alias(ROW_COLUMN))


def unwrap_struct(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the original columns. Each of `new_columns` replaces the column of the same name or is appended."""
    row = col(ROW_COLUMN)
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")
