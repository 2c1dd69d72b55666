"""Joins cardholder dispute reports to the disputed payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import HotKeys, salted_join
from cardvigil.schemas import LOG_POSITION_COLUMNS, TRANSACTION_KEY


def disputed_transactions(reports: DataFrame) -> DataFrame:
    """Return one row per disputed transaction, with its earliest report time as `reported_ts`."""
    return (
        reports.filter(isnotnull("tx_id"))
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min("reported_ts").alias("reported_ts"))
    )


def with_report_time(
    df: DataFrame, reports: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `reported_ts` (null for undisputed transactions) to `df`, which must be derived from `payments`."""
    return HotKeys.of(payments, TRANSACTION_KEY).join(
        df, disputed_transactions(reports), "left"
    )


def reported_payments(
    payments: DataFrame, reports: DataFrame, *columns: str
) -> DataFrame:
    """Return the transaction key and `columns` of disputed payments, deduplicated and materialized.

    `columns` may include `reported_ts` as well as any column of `payments`.
    """
    payment_columns = [
        name
        for name in payments.columns
        if name in (*TRANSACTION_KEY, *LOG_POSITION_COLUMNS, *columns)
    ]
    reported = salted_join(
        payments.select(payment_columns),
        disputed_transactions(reports),
        TRANSACTION_KEY,
    )
    return materialize(reported.select(*TRANSACTION_KEY, *columns).distinct())
