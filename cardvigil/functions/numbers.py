"""Numeric helpers for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, pmod, when

from cardvigil.functions.columns import ColumnOrName, as_column

# Slightly above 0.5, so that floating-point summation order does not affect how ties are rounded.
_ROUNDING_OFFSET = 0.500001

# At or above this magnitude every double is an integer, and `floor` could overflow its bigint result.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round a double of any magnitude to `decimals` places, with ties towards positive infinity."""
    scale = 10.0**decimals
    scaled = as_column(value) * scale + _ROUNDING_OFFSET
    return (
        when(
            F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)
        / scale
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
