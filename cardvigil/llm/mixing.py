"""Resamples the sources of a corpus to target weights, without sorting or shuffling the documents.

A source whose target exceeds its size is repeated for as many full epochs as fit. The remainder is
sampled by selecting documents whose id hash is below a threshold. To find the threshold, sizes are
aggregated by hash prefix, and only the bucket that contains the target is refined further.

All budgets use the same hash, so the mix for a smaller budget is a subset of that for a larger one.
Only built-in functions are used, and sizes are summed as integers, so results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardvigil.functions.columns import union_all
from cardvigil.llm.expressions import (
    ROW_COLUMN,
    wrap_in_struct,
    unwrap_struct,
    word_count,
)
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import lookup_join

_HASH_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for one budget. A document's copy count depends only on `doc_id` and `source`.

    Attributes:
        sources: One row per source, with its `source_size`, `target`, number of full `epochs`, and
            the hash `threshold` below which a document gets one extra copy.
        seed: Seed for the sampling hash.
    """

    sources: DataFrame
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add `source_size`, the source's `target` and `copies` to each row, overwriting any existing ones."""
        return unwrap_struct(
            self._counted(docs),
            **{name: col(name) for name in ("source_size", "target", "copies")},
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row, with its columns unchanged."""
        return unwrap_struct(
            self._counted(docs).select(
                ROW_COLUMN, explode(array_repeat(lit(0), col("copies")))
            )
        )

    def _counted(self, docs: DataFrame) -> DataFrame:
        row = col(ROW_COLUMN)
        docs_with_plan = lookup_join(
            wrap_in_struct(docs).withColumn("key", _null_safe_join_key(row["source"])),
            self.sources,
            ["key"],
            "left",
        )
        copies = col("epochs") + (
            _sampling_hash(row["doc_id"], self.seed) < col("threshold")
        ).cast("int")
        return docs_with_plan.withColumn("copies", zeroifnull(copies).cast("int"))


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `doc_id`, `source` and `size`. Size defaults to the word count of `text` and is 0 for null."""
    size = word_count("text") if size is None else zeroifnull(size).cast("bigint")
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def plan_mixes(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> list[MixPlan]:
    """Build one `MixPlan` per budget. Each source's sampled size is within half a document of its target.

    Args:
        sizes: Output of `compute_document_sizes`.
        weights: The `weight` of each `source`. Null is treated as a regular source. Sources without
            a positive weight are excluded, and weights of duplicate sources are summed.
        budgets: Sizes of the mixes, as multiples of the corpus size.
        max_epochs: Caps each target at this multiple of its source's size. The excess is redistributed
            to the other sources by weight, and is left unused once all are capped.
        seed: Seed for the sampling hash. Different seeds select different documents.

    Rows of a source with the same id, including null, are sampled together. An empty corpus gives empty mixes.
    """
    hashed_sizes = sizes.select(
        _null_safe_join_key(col("source")).alias("key"),
        _sampling_hash(col("doc_id"), seed).alias("hash"),
        "size",
    )
    weights_by_source = weights.filter(col("weight") > 0).groupBy(
        _null_safe_join_key(col("source")).alias("key")
    )
    sources = materialize(
        hashed_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_by_source.agg(F.sum("weight").alias("weight")), "key", "left")
    )
    targets = union_all(
        _with_targets(sources, budget, max_epochs).withColumn("budget", lit(index))
        for index, budget in enumerate(budgets)
    )
    plans = _with_thresholds(targets, hashed_sizes.filter(col("size") > 0))
    return [
        MixPlan(plans.filter(col("budget") == index).drop("budget"), seed)
        for index in range(len(budgets))
    ]


def _null_safe_join_key(source: Column) -> Column:
    """Wrap `source` in a struct so that nulls match in a join."""
    return struct(source.alias("source"))


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(doc_id, lit("mix"), lit(seed)), 64 - _HASH_BITS)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Set targets by water-filling: raise the size per unit of weight until uncapped sources use up the budget."""
    max_size = max_epochs * col("source_size")
    weight = zeroifnull("weight")
    scale = 0.0
    while True:
        is_capped = scale * weight > max_size
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "key",
                "source_size",
                least(scale * weight, max_size).cast("double").alias("target"),
            )
        scale = next_scale


def _with_thresholds(targets: DataFrame, hashed_sizes: DataFrame) -> DataFrame:
    """Refine each target's threshold, `_BUCKET_BITS` at a time, until its boundary bucket has a single hash."""
    target_size = "CAST(rint(target) AS BIGINT)"
    divisor = "greatest(source_size, 1)"
    remainders = targets.selectExpr(
        "*",
        f"{target_size} DIV {divisor} AS epochs",
        f"{target_size} % {divisor} AS missing",
        "0L AS prefix",
    )
    output_columns = [*targets.columns, "epochs", "threshold"]
    remaining = col("missing")
    bucket = col("bucket")
    bucket_size = col("mass")

    resolved = [
        remainders.filter(remaining == 0)
        .withColumn("threshold", col("prefix"))
        .select(output_columns)
    ]
    pending = remainders.filter(remaining > 0)
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            hashed_sizes.groupBy("key", shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("mass"),
                (F.min("hash") == F.max("hash")).alias("indivisible"),
            )
            .withColumn("prefix", shiftright(bucket, _BUCKET_BITS))
            .withColumn(
                "below",
                F.sum(bucket_size).over(
                    Window.partitionBy("key", "prefix").orderBy(bucket)
                )
                - bucket_size,
            )
        )
        boundaries = materialize(
            pending.join(histogram, ["key", "prefix"])
            .withColumns({"missing": remaining - col("below"), "prefix": bucket})
            .filter((remaining >= 0) & (remaining < bucket_size))
        )
        nearest_threshold = shiftleft(
            bucket + (2 * remaining >= bucket_size).cast("int"), shift
        )
        resolved.append(
            boundaries.filter("indivisible")
            .withColumn("threshold", nearest_threshold)
            .select(output_columns)
        )
        pending = boundaries.filter("NOT indivisible").select(remainders.columns)
        if not (pending_count := pending.count()):
            break
        prefixed_sizes = hashed_sizes.withColumn("prefix", shiftright("hash", shift))
        hashed_sizes = materialize(
            lookup_join(
                prefixed_sizes, pending, ["key", "prefix"], "semi", pending_count
            )
        )
    return materialize(union_all(resolved))
