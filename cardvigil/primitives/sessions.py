"""Gap-based sessionization: a key's consecutive rows share a session if they are at most `gap` apart.

Rows in the same time bucket of width `gap` always share a session, so they are pre-aggregated
into one span. The number of rows sorted per key then depends on the time range, not on the key's
event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardvigil.functions.instants import add_interval, window_index


def bucket_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per key and `bucket`, with the min and max timestamps as `span_start` and `span_end`."""
    return df.groupBy(*keys, window_index(time_col, gap).alias("bucket")).agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        *agg_exprs
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add the start of the session that each span belongs to. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        col("span_start") <= add_interval(prev_max_end, gap), None
    ).otherwise(col("span_start"))
    return spans.withColumn("session_start", new_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
