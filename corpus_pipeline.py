"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the cost of later stages. Deduplication runs before sanitisation,
where duplicates would count as evidence, and before mixing, where they would inflate their source's size.
Each stage consumes the previous stage's output, and all but the last return documents.

Every stage processes full texts of any length, treats null text as empty, accepts nulls in any other column,
and returns no rows for empty input. Extra columns of any name pass through all stages but the last.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardvigil.llm.mixing import compute_document_sizes
from cardvigil.llm.near_duplicates import drop_near_duplicates
from cardvigil.llm.packing import pack_best_fit
from cardvigil.llm.quality_classifier import fit_quality_classifier
from cardvigil.llm.queries import plan_cyclic_weight_mix
from cardvigil.llm.sanitisation import sanitise
from cardvigil.llm.tables import is_held_out, read_documents, read_labels
from cardvigil.llm.tokens import tokenize_and_chunk, with_checksums
from cardvigil.primitives.execution import materialize_result

# Chunks include their token ids, so a shard holds up to 160 MB.
PIECES_PER_SHARD = 10_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`, excluding the holdout set.

    Identical texts get the same prediction, and the threshold is inclusive. Texts with no words are dropped.
    If there are no labels, all other documents are kept.
    """
    return fit_quality_classifier(
        docs, read_labels(spark, sf_dir).filter(~is_held_out())
    ).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows collapse to one row, as do all texts with no words. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and identifying terms from each document and recompute `n_chars`.

    Text without PII is unchanged, null text stays null, and duplicate rows are preserved.
    """
    return sanitise(docs, spans=None).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that the sources reach their target weights.

    Upsampled documents keep their id. Null counts as a separate source, and rows sharing an id are sampled together.
    """
    return plan_cyclic_weight_mix(compute_document_sizes(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a packed sequence of at most 4096 tokens, keeping duplicates.

    Empty text becomes a single end token. Chunks of equal length are packed in id order.
    """
    return pack_best_fit(
        with_checksums(tokenize_and_chunk(docs)), shard_pieces=PIECES_PER_SHARD
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
