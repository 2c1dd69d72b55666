"""Sketches for approximate distinct counts, quantiles and membership tests with known error bounds."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cardvigil.functions.instants import utc_date
from cardvigil.primitives.skew import salted_join
from cardvigil.schemas import TRANSACTION_KEY

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# A blocked Bloom filter (Putze, Sanders and Singler, 2007). All bits for a transaction fall in one
# block, stored as one row, so the filter is built with an aggregation, probed with a join, and
# never has to fit on one machine. These sizes give a false positive rate of about 0.15 percent.
_WORDS_PER_BLOCK = 4
_BITS_SET_PER_WORD = 2
_BITS_PER_TRANSACTION = 16
_WORDS = [f"word_{index}" for index in range(_WORDS_PER_BLOCK)]


def daily_card_sketches(payments: DataFrame) -> DataFrame:
    """Return the payment count and a mergeable HyperLogLog `sketch` of card ids per merchant and UTC day."""
    # The sketch skips empty strings, so hash first to ensure an empty card id is counted.
    sketch = hll_sketch_agg(xxhash64("card_id"), _HLL_PRECISION)
    return payments.groupBy("merchant_id", utc_date("record_ts").alias("stat_day")).agg(
        count("*").alias("payment_count"), sketch.alias("sketch")
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per merchant from `daily_card_sketches`, by day and overall (null `stat_day`)."""
    merchant_totals = sketches.groupBy("merchant_id").agg(
        F.sum("payment_count").alias("payment_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(merchant_totals, allowMissingColumns=True).select(
        "merchant_id",
        "stat_day",
        "payment_count",
        hll_sketch_estimate("sketch").alias("approx_cards"),
    )


def amount_quantiles(
    payments: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate amount quantiles per category and currency. Each result is an observed amount."""
    quantiles = percentile_approx(
        "amount", [permille / 1000 for permille in permilles], _QUANTILE_ACCURACY
    )
    by_permille = map_from_arrays(lit(list(permilles)), "quantiles")
    return (
        payments.groupBy("category", "currency")
        .agg(count("*").alias("payment_count"), quantiles.alias("quantiles"))
        .select("*", explode(by_permille).alias("permille", "approx_amount"))
        .select("category", "currency", "permille", "payment_count", "approx_amount")
    )


def required_filter_blocks(max_transactions: int) -> int:
    """Return the number of Bloom filter blocks needed for up to `max_transactions` transactions."""
    return max(
        1, math.ceil(max_transactions * _BITS_PER_TRANSACTION / (64 * _WORDS_PER_BLOCK))
    )


def build_bloom_filter(payments: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter of the payments' transaction keys, at two bytes per transaction."""
    return payments.groupBy(_block(num_blocks)).agg(
        *(bit_or(_word_bitmask(word)).alias(word) for word in _WORDS)
    )


def with_maybe_seen(
    transactions: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add `maybe_seen` by probing a `build_bloom_filter` result, with rare false positives and no false negatives."""
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(_word_bitmask(word)) == _word_bitmask(word)
            for word in _WORDS
        ),
    )
    joined = salted_join(
        transactions.select("*", _block(num_blocks)), bloom_filter, ["block"], "left"
    )
    return joined.select(
        *transactions.columns, coalesce(all_bits_set, lit(False)).alias("maybe_seen")
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64(*TRANSACTION_KEY), lit(num_blocks)).alias("block")


def _word_bitmask(word: str) -> Column:
    """Return a transaction's bitmask for one word. Only the low six bits of a shift distance are used."""
    digest = xxhash64(lit(word), *TRANSACTION_KEY)
    bit_positions = (
        shiftrightunsigned(digest, 58 - 6 * index).cast("int")
        for index in range(_BITS_SET_PER_WORD)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
