"""Per-payment decline probability under normal conditions, a more accurate baseline than a fixed rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from cardvigil.functions.columns import is_declined
from cardvigil.functions.instants import window_start
from cardvigil.operators.merchants import MERCHANT_WINDOW, is_suspect, merchant_windows
from cardvigil.primitives.execution import materialize, materialize_all
from cardvigil.primitives.skew import HotKeys, salted_join
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import LOG_POSITION_COLUMNS

# Upper bounds of the amount bands. Very small amounts are typical of card testing and are often declined.
_AMOUNT_BANDS = (1.0, 2.0)

# Pseudo-counts that smooth each estimate towards the average rate, so a few declines have little effect.
_BAND_PRIOR_WEIGHT = 20
_FACTOR_PRIOR_WEIGHTS = {"merchant_id": 60, "card_id": 60}

# A suspect window with fewer declines than this is treated as noise rather than an outage.
_MIN_OUTAGE_DECLINES = 3

_LOWEST_CHANCE, _HIGHEST_CHANCE = 0.001, 0.999


@dataclass(frozen=True)
class DeclineModel:
    """Models decline odds as the amount band's base odds times a merchant factor and a card factor.

    Attributes:
        band_rates: The decline rate of each amount band, excluding outages.
        factors: A `factor` lookup table for each key column. Unseen keys default to 1.
        outage_risk: The probability that an otherwise approved payment is declined due to an outage.
            Outages can affect any merchant, so this risk is applied uniformly to all payments.
    """

    band_rates: list[float]
    factors: dict[str, DataFrame]
    outage_risk: float

    @classmethod
    def fit(cls, payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DeclineModel:
        """Fit the model to historical payments."""
        window = window_start("record_ts", rules.merchant_window).alias("window_start")
        windowed = payments.select(
            *LOG_POSITION_COLUMNS, *_FACTOR_PRIOR_WEIGHTS, "amount", "status", window
        )
        outages = merchant_windows(windowed).filter(
            is_suspect(rules) & (col("declined") >= _MIN_OUTAGE_DECLINES)
        )
        non_outage = salted_join(
            windowed,
            materialize(outages.select(*MERCHANT_WINDOW)),
            MERCHANT_WINDOW,
            "anti",
        )
        non_outage = materialize(
            non_outage.select(
                *_FACTOR_PRIOR_WEIGHTS, "status", _amount_band().alias("band")
            )
        )

        count_aggs = count_if(is_declined()), F.count("*")
        band_counts = dict.fromkeys(range(len(_AMOUNT_BANDS) + 1), (0, 0))
        band_counts |= {
            band: counts
            for band, *counts in non_outage.groupBy("band").agg(*count_aggs).collect()
        }
        base_rate = _smoothed_rate(
            *map(sum, zip(*band_counts.values())), rate=0.5, weight=1
        )
        overall_rate = _smoothed_rate(
            *payments.agg(*count_aggs).first(), rate=0.5, weight=1
        )
        band_rates = [
            _smoothed_rate(*counts, base_rate, _BAND_PRIOR_WEIGHT)
            for counts in band_counts.values()
        ]

        def compute_factors(key: str, weight: int) -> DataFrame:
            declines = count_if(is_declined()), F.sum(lit(band_rates)[col("band")])
            observed, expected = (
                _odds(_smoothed_rate(count, F.count("*"), base_rate, weight))
                for count in declines
            )
            return non_outage.groupBy(key).agg((observed / expected).alias("factor"))

        factor_tables = materialize_all(
            *(
                compute_factors(key, weight)
                for key, weight in _FACTOR_PRIOR_WEIGHTS.items()
            )
        )
        outage_risk = max(0.0, (overall_rate - base_rate) / (1 - base_rate))
        return cls(
            band_rates, dict(zip(_FACTOR_PRIOR_WEIGHTS, factor_tables)), outage_risk
        )

    def with_expected(self, payments: DataFrame) -> DataFrame:
        """Add `expected`, the predicted decline probability. The payment's actual status is not used."""
        scored = payments.withColumn(
            "odds", _odds(lit(self.band_rates)[_amount_band()])
        )
        for key, factor_table in self.factors.items():
            joined = HotKeys.of(payments, [key]).join(scored, factor_table, "left")
            scored = joined.withColumn(
                "odds", col("odds") * coalesce("factor", lit(1.0))
            ).drop("factor")
        probability = 1 - (1 - self.outage_risk) / (1 + col("odds"))
        clipped = least(
            greatest(probability, lit(_LOWEST_CHANCE)), lit(_HIGHEST_CHANCE)
        )
        return scored.select(*payments.columns, clipped.alias("expected"))


def _amount_band() -> Column:
    return sum(
        (col("amount") > upper_bound).cast("int") for upper_bound in _AMOUNT_BANDS
    )


def _smoothed_rate(
    decline_count: Column | float, total_count: Column | int, rate: float, weight: int
) -> Column | float:
    """Return the decline rate, smoothed towards the prior `rate` with a pseudo-count of `weight`."""
    return (decline_count + rate * weight) / (total_count + weight)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
