"""Builders for small test corpora. All texts, people, addresses and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardvigil.functions.columns import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key hash size count weight score spans class_id digest holder term words lines group point cohort
    number shard site nodes page rank distance copies target offset quality position odd.name""".split()

_WORDS = [
    "".join(parts)
    for parts in product("bdklmnprst", ("a", "ei", "o", "ulu"), ("", "n", "rst"))
]


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    words = random.Random(seed).choices(_WORDS, k=num_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples and add `CONFLICTING_COLUMNS`."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        create_literal_df(
            spark,
            rows_with_defaults,
            "doc_id bigint, text string, lang string, source string",
        )
    )


def untouched(row: dict, *results: str) -> bool:
    """Return whether the row's `CONFLICTING_COLUMNS` are unchanged, ignoring the output columns in `results`."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS if name not in results)
