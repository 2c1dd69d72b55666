"""Schemas and readers for the tables in a corpus directory, each a Parquet file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from cardvigil.sources.tables import read_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int"
PAGE_SCHEMA = "page_id bigint, url string, html string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with their language and source."""
    return read_table(spark, f"{data_dir}/documents.parquet", DOCUMENT_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `quality` is 1 for good and 0 for bad."""
    return read_table(spark, f"{data_dir}/labels.parquet", LABEL_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return read_table(spark, f"{data_dir}/pages.parquet", PAGE_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense embedding vectors."""
    return read_table(spark, f"{data_dir}/embeddings.parquet", EMBEDDING_SCHEMA)


def is_held_out() -> Column:
    """Flag the deterministic 20% of documents held out from training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
