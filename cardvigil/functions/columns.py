"""Small helpers for working with columns."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce, wraps
from operator import or_
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardvigil.schemas import APPROVED, DECLINED

ColumnOrName = Column | str
Built = TypeVar("Built")


def cached_expression(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds column expressions, per SparkContext.

    Every Column operation is a round trip to the JVM, so a streaming job should not rebuild
    large expressions for each micro-batch.
    """

    @lru_cache
    def build_for_context(
        context: SparkContext, *args: object, **kwargs: object
    ) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to an expensive `value`, evaluating `value` once however often it is referenced.

    Spark interprets the result instead of using codegen, which suits large expressions needed by few rows.
    """
    return transform(array(value), body)[0]


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters reuse their values.

    Catalyst pushes a filter through a projection by inlining the projected expression into each
    predicate, which would parse a message once per check. A generator blocks that pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def prepend_key_hash(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash to the grouping keys to speed up sorting.

    Spark sorts on the first eight bytes of the first key, and compares whole rows only on a tie.
    IDs tend to share a prefix, so a leading hash cuts the time by 25% or more.
    """
    return [F.hash(*keys), *keys]


def sorted_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` with a leading hash, to speed up Spark's sort-based aggregation of structs or strings."""
    aggregated_df = rows.groupBy(prepend_key_hash(keys)).agg(*aggregates)
    return aggregated_df.select(aggregated_df.columns[1:])


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Passing a plain list would start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return coalesce(reduce(or_, conditions), lit(False))


def is_approved() -> Column:
    """Return whether the payment was approved."""
    return col("status") == APPROVED


def is_declined() -> Column:
    """Return whether the payment was declined."""
    return col("status") == DECLINED
