"""Merchant statistics per tumbling window, and outage detection based on the decline rate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from cardvigil.functions.columns import is_declined
from cardvigil.functions.instants import add_interval, utc_date, window_start
from cardvigil.functions.numbers import round_half_up
from cardvigil.operators.directory import DELETED, OK
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import HotKeys
from cardvigil.rules import DEFAULT_RULES, MERCHANT_OUTAGE, MERCHANT_STATS, Rules
from cardvigil.schemas import MERCHANT_DETAILS

MERCHANT_WINDOW = ("merchant_id", "window_start")
WINDOW_TOTALS = ("volume", "amount_sum", "declined")


def merchant_windows(windowed_payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate unrounded `volume`, `amount_sum` and `declined`, plus any `extra_aggs`, per merchant and window."""
    return windowed_payments.groupBy(*MERCHANT_WINDOW).agg(
        count("*").alias("volume"),
        F.sum("amount").alias("amount_sum"),
        count_if(is_declined()).alias("declined"),
        *extra_aggs,
    )


def merge_windows(partial_totals: DataFrame) -> DataFrame:
    """Sum partial `merchant_windows` aggregates for the same merchant and window."""
    return partial_totals.groupBy(*MERCHANT_WINDOW).agg(
        *(F.sum(name).alias(name) for name in WINDOW_TOTALS)
    )


def declined_share() -> Column:
    """Return the unrounded share of a window's payments that were declined."""
    return col("declined") / col("volume")


def is_suspect(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a window's decline rate exceeds the outage threshold. There is no minimum volume."""
    return declined_share() > rules.outage_share


def enrich_merchants(df: DataFrame, directory: DataFrame | None) -> DataFrame:
    """Add the name, category and city from the directory, or nulls for unlisted merchants.

    The directory grows over time, so there is no broadcast hint; Spark broadcasts it while it is small.
    """
    if directory is None:
        return df.withColumns(dict.fromkeys(MERCHANT_DETAILS, lit(None).cast("string")))
    return df.join(
        directory.select("merchant_id", *MERCHANT_DETAILS), "merchant_id", "left"
    )


def merchant_health(
    windows: DataFrame, directory: DataFrame | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Round, enrich and flag `merchant_windows` rows for publishing."""
    return enrich_merchants(windows, directory).select(
        when(is_suspect(rules), MERCHANT_OUTAGE)
        .otherwise(MERCHANT_STATS)
        .alias("type"),
        "merchant_id",
        *MERCHANT_DETAILS,
        "volume",
        round_half_up("amount_sum", 2).alias("total_amount"),
        round_half_up(declined_share(), 3).alias("declined_rate"),
        is_suspect(rules).alias("suspect"),
        "window_start",
        add_interval("window_start", rules.merchant_window).alias("window_end"),
    )


def merchant_outages(health: DataFrame) -> DataFrame:
    """Return the `merchant_health` rows flagged as outages."""
    return health.filter("suspect")


def enrich_as_of(
    windows: DataFrame, versions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each `merchant_windows` row to the `merchant_versions` row valid when the window closed.

    Versions are first aligned to window boundaries, and those that span no close time are dropped.
    This leaves at most two rows per merchant and window to sort, however often the merchant changes.
    """

    def align_to_window(timestamp_column: str) -> Column:
        return window_start(
            add_interval(timestamp_column, -rules.grace - timedelta(microseconds=1)),
            rules.merchant_window,
        )

    detail_columns = ("version", *MERCHANT_DETAILS)
    is_effective = col("entry.until").isNull() | (
        col("window_start") < col("entry.until")
    )
    aligned_versions = versions.select(
        "merchant_id",
        align_to_window("valid_from").alias("window_start"),
        struct(align_to_window("valid_to").alias("until"), *detail_columns).alias(
            "entry"
        ),
    ).filter(is_effective)
    forward_fill_window = Window.partitionBy("merchant_id").orderBy("window_start")
    return (
        windows.select(*MERCHANT_WINDOW, "volume", is_suspect(rules).alias("suspect"))
        .unionByName(aligned_versions, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(forward_fill_window))
        .filter(col("volume").isNotNull())
        .withColumn("entry", when(is_effective, col("entry")))
        .select(
            *MERCHANT_WINDOW,
            "volume",
            "suspect",
            *(f"entry.{name}" for name in detail_columns),
        )
    )


def risk_rollup(
    windows: DataFrame, directory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up `merchant_windows` by day, directory category and city, with subtotals.

    `depth` is the number of those columns that a row is grouped by. It is the only way to distinguish
    a subtotal from the null category or city of unlisted merchants.
    """
    aggs = {
        "volume": F.sum("volume"),
        "declined": F.sum("declined"),
        "total_amount": F.sum(round_half_up("amount_sum", 2)),
        "outage_windows": count_if(is_suspect(rules)),
    }
    daily_totals = windows.groupBy(
        "merchant_id", utc_date("window_start").alias("stat_day")
    ).agg(*(expr.alias(name) for name, expr in aggs.items()))
    rollup_columns = ("stat_day", "category", "city")
    return (
        enrich_merchants(daily_totals, directory)
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            count_distinct("merchant_id").alias("merchants"),
            *(F.sum(name).alias(name) for name in aggs),
        )
        .select("depth", *rollup_columns, "merchants", *aggs)
    )


def audit_directory(payments: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Compare the merchant details reported by terminals with the directory rows from `get_latest_changes`.

    `listing` is listed, deleted or unknown, and an inactive merchant has a `payment_count` of 0. A
    mismatch count is null where the directory has no value to compare with.
    """
    reported_columns = {
        "name": "merchant_name",
        "category": "sent_category",
        "city": "sent_city",
    }
    reported_details = (
        payments.withColumnsRenamed({"category": "sent_category", "city": "sent_city"})
        .groupBy("merchant_id", *reported_columns.values())
        .count()
    )
    directory_entries = materialize(
        latest_changes.select("merchant_id", "state", *MERCHANT_DETAILS)
    )
    listed_merchants = directory_entries.filter(col("state") == OK).withColumn(
        "count", lit(0)
    )

    def count_mismatches(field: str) -> Column:
        mismatch_count = when(
            col(field) != col(reported_columns[field]), col("count")
        ).when(isnotnull(field), 0)
        return F.sum(mismatch_count).alias(f"{field}_mismatches")

    is_listed, is_deleted = (bool_or(col("state") == state) for state in (OK, DELETED))
    listing_status = (
        when(is_listed, "listed").when(is_deleted, "deleted").otherwise("unknown")
    )
    return (
        HotKeys.of(payments, ["merchant_id"])
        .join(reported_details, directory_entries, "left")
        .unionByName(listed_merchants, allowMissingColumns=True)
        .groupBy("merchant_id")
        .agg(
            listing_status.alias("listing"),
            F.sum("count").alias("payment_count"),
            *map(count_mismatches, reported_columns),
        )
    )
