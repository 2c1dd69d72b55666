"""Rejects documents that are too short, too repetitive, or outliers for their language and source.

No labels or per-feature thresholds are needed: the baseline distribution is estimated robustly from
the corpus itself. Only built-in functions are used, and texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cardvigil.functions.columns import let_bind, with_pushdown_barrier
from cardvigil.llm.expressions import WORD_PATTERN, extract_matches, text_or_empty
from cardvigil.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from cardvigil.primitives.execution import materialize, materialize_and_count
from cardvigil.primitives.skew import lookup_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# Maps each feature, transformed to be roughly normal, to its minimum meaningful spread.
_FEATURE_SCALES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `source` with counts over its full `text`. Counts are 0 for null text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. `n_lines`
    counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any repeated n-gram of `WINDOW_WORDS` words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    texts = docs.select("doc_id", "lang", "source", text_or_empty("text").alias("text"))
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": length(regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
        "n_lines": size(lines),
    }
    tokenized = with_pushdown_barrier(
        texts, words=extract_matches(text, WORD_PATTERN), lines=non_blank_lines
    )
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def evaluate_document_quality(
    docs: DataFrame,
    support_fraction: float = 0.75,
    confidence: float = 0.9999,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return the output of `compute_text_metrics` with `base_failed`, a robust `distance` and a `kept` flag.

    A text fails the base rules if it is null, empty, shorter than `MIN_WORDS` words, or has over
    `MAX_REPEATED_PERCENT` of its words in repeated n-grams. Its distance is then null. Other texts are kept
    unless their Mahalanobis distance from their cohort exceeds the `confidence` quantile for normal data.

    Args:
        docs: `doc_id`, `text`, `lang` and `source`, any of which may be null. Other columns are ignored.
        support_fraction: Fraction of a cohort used for its minimum covariance determinant estimate.
        confidence: Confidence level for the distance cutoff. A row exactly at the cutoff is kept.
        min_cohort_size: A (language, source) pair with fewer points falls back to its whole language,
            and a language with fewer falls back to the whole corpus.

    Null is treated as a regular language or source. Rows with identical features count as one point in
    their cohort, so mass duplicates cannot skew the estimate, and they all get the same result.
    """
    n_words = col("n_words")
    dimensions = len(_FEATURE_SCALES)
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    metrics = materialize(compute_text_metrics(docs)).withColumn(
        "base_failed", base_failed
    )
    feature_vector = when(
        ~base_failed,
        array(*(expr(feature) / scale for feature, scale in _FEATURE_SCALES.items())),
    )
    features = metrics.withColumns(
        {"group": struct("lang", "source"), "point": feature_vector}
    )

    estimates = _estimate_covariance_by_group(
        features.filter(~base_failed).select("group", "point"),
        dimensions,
        support_fraction,
        min_cohort_size,
    )
    distance = when(~base_failed, sqrt(squared_mahalanobis_distance(dimensions)))
    is_inlier = coalesce(
        distance <= chi_square_quantile(confidence, dimensions) ** 0.5, lit(False)
    )
    with_estimates = lookup_join(features, estimates, ["group"], "left")
    return with_estimates.select(
        *metrics.columns, distance.alias("distance"), is_inlier.alias("kept")
    )


def _estimate_covariance_by_group(
    points: DataFrame, dimensions: int, support_fraction: float, min_cohort_size: int
) -> DataFrame:
    """Estimate the covariance for each `group` from its most specific cohort that is large enough."""
    points = materialize(points.distinct())
    cohort_keys = to_json("group"), to_json(array("group.lang")), lit("corpus")
    cohort_levels = posexplode(array(*map(xxhash64, cohort_keys))).alias(
        "breadth", "cohort"
    )
    candidates, candidate_count = materialize_and_count(
        points.groupBy("group").count().select("*", cohort_levels)
    )
    cohort_sizes = candidates.groupBy("cohort").agg(F.sum("count").alias("size"))
    selected_cohorts = materialize(
        lookup_join(candidates, cohort_sizes, ["cohort"], table_rows=candidate_count)
        .filter(
            (col("size") >= min_cohort_size) | (col("breadth") == len(cohort_keys) - 1)
        )
        .groupBy("group")
        .agg(min_by("cohort", "breadth").alias("cohort"))
    )
    cohort_points = lookup_join(
        points.select("point", cohort_levels),
        selected_cohorts.select("cohort").distinct(),
        ["cohort"],
        "semi",
        candidate_count,
    )
    estimates = minimum_covariance_determinant(
        materialize(cohort_points), dimensions, support_fraction
    )
    return materialize(
        lookup_join(selected_cohorts, estimates, ["cohort"], table_rows=candidate_count)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by a 64-bit hash."""

    def hash_ngrams(word_hashes: Column) -> Column:
        # Inside a lambda, `slice` copies the whole array each time.
        starts = sequence(lit(0), size(word_hashes) - WINDOW_WORDS)
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + offset] for offset in range(WINDOW_WORDS))
            ),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(ngram_hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngram_hashes,
                lambda value, i: struct(value.alias("hash"), i.alias("start")),
            )
        )
        all_distinct = size(array_distinct(ngram_hashes)) == size(ngram_hashes)
        return when(all_distinct, 0).otherwise(
            let_bind(let_bind(sorted_ngrams, find_repeated_starts), count_covered_words)
        )

    ngram_hashes = let_bind(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return when(
        size(words) > WINDOW_WORDS, let_bind(ngram_hashes, count_from_hashes)
    ).otherwise(0)
