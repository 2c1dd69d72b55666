"""The amount rule, which flags payments far above the card's average amount."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from cardvigil.functions.columns import cached_expression
from cardvigil.functions.instants import DAY
from cardvigil.functions.numbers import round_half_up
from cardvigil.primitives.trailing import with_trailing_sums
from cardvigil.rules import BIG_TICKET, DEFAULT_RULES, Rules
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS


def prior_mean() -> Column:
    """Return the card's mean prior amount for a `with_card_history` row, or null for its first payment."""
    return try_divide("prior_sum", "prior_count")


def amount_ratio() -> Column:
    """Return the ratio of the amount to `prior_mean`."""
    return try_divide("amount", prior_mean())


@cached_expression
def is_big_ticket(
    rules: Rules = DEFAULT_RULES, count: str = "prior_count", total: str = "prior_sum"
) -> Column:
    """Return whether the amount violates the rule, using the `count` and `total` columns as the baseline."""
    mean = try_divide(total, count)
    return (col(count) >= rules.amount_history) & (
        col("amount") > rules.amount_factor * mean
    )


def compute_amount_baselines(history: DataFrame) -> DataFrame:
    """Return each payment with the count, sum and mean of its card's earlier payments."""
    return history.select(
        *LOG_POSITION_COLUMNS,
        "card_id",
        "amount",
        "prior_count",
        "prior_sum",
        prior_mean().alias("prior_mean"),
    )


def big_ticket_alerts(
    history: DataFrame, rules: Rules = DEFAULT_RULES, time: str = "event_ts"
) -> DataFrame:
    """Return one alert per `with_card_history` row that violates the rule, timestamped by the `time` column.

    The mean covers the card's full history, including flagged payments. Currencies are not converted.
    """
    return history.filter(is_big_ticket(rules)).select(
        lit(BIG_TICKET).alias("type"),
        "card_id",
        "amount",
        round_half_up(prior_mean(), 2).alias("average"),
        round_half_up(amount_ratio(), 1).alias("ratio"),
        "tx_id",
        time,
        *ORIGIN_COLUMNS,
    )


def moving_average_big_tickets(
    payments: DataFrame, rules: Rules = DEFAULT_RULES, lookback: timedelta = DAY
) -> DataFrame:
    """Apply the rule using the card's moving average over the `lookback` period strictly before each `record_ts`."""
    candidates = payments.select(
        *LOG_POSITION_COLUMNS, "card_id", "amount", "record_ts"
    )
    sum_columns = {"recent_count": lit(1), "recent_sum": col("amount")}
    baselines = with_trailing_sums(
        candidates, payments, ["card_id"], lookback, sum_columns, include_end=False
    )
    mean = col("recent_sum") / col("recent_count")
    return baselines.filter(is_big_ticket(rules, "recent_count", "recent_sum")).select(
        *LOG_POSITION_COLUMNS,
        "card_id",
        "amount",
        "recent_count",
        mean.alias("recent_mean"),
    )
