"""Point-in-time risk signals for all four rules, computed as of each payment's arrival."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from cardvigil.functions.columns import is_declined
from cardvigil.functions.instants import window_index
from cardvigil.functions.numbers import round_half_up
from cardvigil.operators.amounts import amount_ratio
from cardvigil.operators.cards import history_measures
from cardvigil.operators.travel import has_leg, leg_km, leg_minutes
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import OrderedGroups, Sum
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import LOG_POSITION_COLUMNS

_MERCHANT_WINDOW = ["merchant_id", "merchant_window"]


def payment_risk_signals(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per payment with point-in-time signals that later arrivals cannot change.

    `minute_count` is the card's running count of distinct transaction ids in the velocity window, including
    the current row. `merchant_declined_rate` covers only the preceding rows in the same merchant window.
    """
    row_count = payments.count()
    windowed = payments.withColumns(
        {
            "card_window": window_index("record_ts", rules.velocity_window),
            "merchant_window": window_index("record_ts", rules.merchant_window),
        }
    )
    card_groups = OrderedGroups.of(windowed, ["card_id"], row_count=row_count)
    card_window_groups = card_groups.subgroups(windowed, "card_window", row_count)
    transaction_groups = card_window_groups.subgroups(windowed, "tx_id", row_count)
    merchant_window_groups = OrderedGroups.of(
        windowed, _MERCHANT_WINDOW, row_count=row_count
    )

    card_signals = {
        "distance_km": when(has_leg(), round_half_up(leg_km(), 1)),
        "minutes": when(has_leg(), leg_minutes()),
        "prior_count": zeroifnull("prior_count"),
        "amount_ratio": amount_ratio(),
    }
    df = card_groups.accumulate(windowed, history_measures()).withColumns(card_signals)
    df = df.select(
        *LOG_POSITION_COLUMNS,
        *transaction_groups.keys,
        *_MERCHANT_WINDOW,
        "status",
        *card_signals,
    )
    df = transaction_groups.accumulate(df, {"earlier_copies": Sum(lit(1))})
    if card_window_groups.cuts is not None:
        # Running totals over split groups need a second pass, so materialize to avoid recomputing the steps above.
        df = materialize(df)

    new_id_flag = isnull("earlier_copies").cast("int")
    df = card_window_groups.accumulate(df, {"earlier_ids": Sum(new_id_flag)})
    merchant_measures = {
        "merchant_volume": Sum(lit(1)),
        "merchant_declined": Sum(is_declined().cast("int")),
    }
    return merchant_window_groups.accumulate(df, merchant_measures).select(
        *LOG_POSITION_COLUMNS,
        "card_id",
        (zeroifnull("earlier_ids") + new_id_flag).alias("minute_count"),
        *card_signals,
        (col("merchant_declined") / col("merchant_volume")).alias(
            "merchant_declined_rate"
        ),
    )
