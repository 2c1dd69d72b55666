"""Queries that each apply one corpus operator, with default parameters, to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from cardvigil.llm.hamming_search import find_nearest_neighbours, binary_quantize
from cardvigil.llm.language import train_language_model
from cardvigil.llm.main_text import extract_main_text
from cardvigil.llm.mixing import MixPlan, compute_document_sizes, plan_mixes
from cardvigil.llm.near_duplicates import cluster_near_duplicates
from cardvigil.llm.packing import pack_best_fit
from cardvigil.llm.personal_data import PII_KINDS
from cardvigil.llm.quality_classifier import MIN_SCORE, fit_quality_classifier
from cardvigil.llm.quality_rules import evaluate_document_quality
from cardvigil.llm.sanitisation import TERM_KIND, sanitise
from cardvigil.llm.tables import (
    is_held_out,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from cardvigil.llm.tokens import tokenize_and_chunk, with_checksums
from cardvigil.primitives.ordered import with_row_numbers

QUERY_SAMPLE_INTERVAL = 20


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's redactions: counts by kind, a digest of the PII spans, and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(TERM_KIND)).cast("bigint").alias("n_terms"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, robust distance from its language and source cohort, and `kept` flag."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_document_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    top_prediction = (
        train_language_model(docs.filter(~is_held_out())).predict("text").alias("best")
    )
    predictions = docs.select("doc_id", is_held_out().alias("held_out"), top_prediction)
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = extract_main_text(read_pages(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a packed training sequence and a checksum of its token ids."""
    return pack_best_fit(
        with_checksums(tokenize_and_chunk(read_documents(spark, data_dir))).drop(
            "token_ids"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of the same size as the corpus takes, repeats counted."""
    sizes = compute_document_sizes(read_documents(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return (
        plan_cyclic_weight_mix(sizes)
        .with_copies(sizes)
        .select("doc_id", "size", "source_size", "target", sampled_words)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth vector among all vectors, by Hamming distance of sign bits."""
    codes = read_embeddings(spark, data_dir).select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbours(
        codes.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0), codes
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, training on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    classifier = fit_quality_classifier(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        classifier.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def plan_cyclic_weight_mix(sizes: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 1, 2, 3, ordering sources by code point with nulls last."""
    sources = with_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    return plan_mixes(sizes, sources.withColumn("weight", (col("number") - 1) % 3 + 1))[
        0
    ]
