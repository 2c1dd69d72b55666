"""Stream-stream join of fraud reports to the payments they dispute."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from cardvigil.functions.instants import (
    DAY,
    to_interval_string,
    minutes_between,
    add_interval,
)
from cardvigil.schemas import LOG_POSITION_COLUMNS, TRANSACTION_KEY
from cardvigil.streaming.job import StateSize, StreamJob

MATCHES = "report_matches"


def report_matching_job(
    payments: DataFrame,
    reports: DataFrame,
    deadline: timedelta = timedelta(hours=72),
    max_lag: timedelta | None = None,
    salts: int = 16,
) -> StreamJob:
    """Build a job that appends one row for each matching pair of report and payment delivery.

    A report matches if it was filed no earlier than the payment and within `deadline` of it,
    regardless of arrival order. By default both sides stay in state indefinitely, so no match is lost.
    Setting `max_lag`, the maximum lateness of either stream, adds watermarks so that old state is evicted.

    The join key is salted to spread a heavily duplicated payment over `salts` tasks. Each report is
    replicated for every salt value, which is cheap because report volume is low.
    """
    reports_df = reports.filter(isnotnull("tx_id")).select(
        "report_id", *TRANSACTION_KEY, "reported_ts"
    )
    payments_df = payments.select(
        *LOG_POSITION_COLUMNS, *TRANSACTION_KEY, "merchant_id", "amount", "record_ts"
    )
    if max_lag is None:
        reports_df = reports_df.dropDuplicates(["report_id"])
    else:
        reports_df = reports_df.withWatermark(
            "reported_ts", to_interval_string(max_lag)
        ).dropDuplicates(["report_id", "reported_ts"])
        payments_df = payments_df.withWatermark(
            "record_ts", to_interval_string(max_lag)
        )

    reports_df = reports_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    ).alias("report")
    payments_df = payments_df.withColumn(
        "salt", pmod(F.hash(*LOG_POSITION_COLUMNS), lit(salts))
    ).alias("payment")
    key_conditions = [
        col(f"report.{name}") == col(f"payment.{name}")
        for name in (*TRANSACTION_KEY, "salt")
    ]
    # Spark derives state eviction bounds only from interval arithmetic, which depends on the session
    # time zone. Pad that bound by a day and enforce the exact deadline with a separate condition.
    within_padded_deadline = col("reported_ts").between(
        col("record_ts"), col("record_ts") + lit(deadline + DAY)
    )
    within_deadline = unix_micros("reported_ts") <= unix_micros(
        add_interval("record_ts", deadline)
    )
    matches = payments_df.join(
        reports_df, [*key_conditions, within_padded_deadline, within_deadline]
    ).select(
        "report_id",
        *LOG_POSITION_COLUMNS,
        *(f"payment.{name}" for name in TRANSACTION_KEY),
        "merchant_id",
        "amount",
        minutes_between("record_ts", "reported_ts").alias("delay_minutes"),
    )
    return StreamJob(
        matches, lambda step, txn: txn.append(MATCHES, step.rows), state=StateSize.LARGE
    )
