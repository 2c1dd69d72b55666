"""Trains a text quality classifier on labelled documents and uses it to score text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from cardvigil.functions.columns import ColumnOrName
from cardvigil.llm.batches import configure_arrow_batch_size
from cardvigil.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from cardvigil.llm.expressions import text_or_empty
from cardvigil.llm.text_statistics import STATISTICS, compute_text_statistics
from cardvigil.primitives.execution import materialize, materialize_and_count

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Boosted tree classifier over text statistics. Scores depend only on the text."""

    trees: BoostedTrees

    def score(self, text: ColumnOrName) -> Column:
        """Predict the probability that the full text is labelled good. Null texts and texts with no words score 0."""
        trees = self.trees

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = compute_text_statistics(texts)
            return pa.array(
                np.where(
                    features[:, STATISTICS.index("words")] > 0,
                    trees.probabilities(features),
                    0.0,
                )
            )

        return quality_score(text_or_empty(text))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose `text` scores at least `min_score`. Keeps all columns and does not shuffle."""
        return docs.filter(self.score("text") >= min_score)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> QualityClassifier:
    """Fit a classifier on at most `max_examples` labelled documents, sampled by smallest id hash.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        labels: `doc_id` and `quality`, 1 for good and 0 for bad.
        max_examples: Limits the number of broadcast ids and of feature rows used for training.

    Null labels and labels with no matching document are ignored. A duplicate id counts as one example,
    labelled bad if any of its labels is. With no examples, every text with a word scores 0.5 and is accepted.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels, label_count = materialize_and_count(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    # Downsample to about twice `max_examples` first, because the final top-k ends in a single task.
    doc_hash = pmod(xxhash64("doc_id"), lit(2**40))
    downsampled = matched_labels.filter(
        doc_hash < 2**40 * (2 * max_examples + 100) / max(label_count, 1)
    )
    training_labels = materialize(
        downsampled.orderBy(doc_hash, "doc_id").limit(max_examples)
    )

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = compute_text_statistics(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(STATISTICS), features.ravel()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(training_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            extract_features(text_or_empty("text")).alias("statistics"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityClassifier(
        fit_boosted_trees(features, examples["quality"].to_numpy())
    )
