"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest substrings (phrases) that occur in a language's training
sample. The phrase count times the log of the sample length estimates the cost of encoding the text
in that language. The language with the lowest cost is predicted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from cardvigil.functions.columns import ColumnOrName
from cardvigil.llm.batches import iter_chunks, get_bytes_and_offsets
from cardvigil.llm.expressions import extract_matches, text_or_empty
from cardvigil.llm.suffix_automaton import PADDING, SuffixAutomaton
from cardvigil.primitives.execution import materialize_and_count

UNDETERMINED = "und"

# Limits the size of the model sent to tasks, which is about 2 MB per language.
MAX_LANGUAGES = 250

# Texts are split into blocks of this many bytes for vectorised parsing. Phrases cannot span blocks.
BLOCK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,56}"
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, ordered by language name."""

    automata: Mapping[str, SuffixAutomaton]

    def predict(self, text: ColumnOrName) -> Column:
        """Predict the `lang` of the whole text, with a `score` from 0 to 1 (softmax of the normalised phrase counts).

        Case, ASCII digits and ASCII punctuation are ignored. Ties go to the first language by name. Returns
        `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.automata:
            return undetermined
        languages = list(self.automata)
        automata = list(self.automata.values())
        phrase_costs = np.log([automaton.length + 1 for automaton in automata])

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            counts = np.concatenate(
                [phrase_counts(chunk, automata) for chunk in iter_chunks(texts, 2**23)]
            )
            costs = counts * (phrase_costs / phrase_costs.mean())
            scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
            predictions = pa.array(languages).take(costs.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang", "score"], mask=pc.invert(has_letter)
            )

        return coalesce(
            predict_language(
                text_or_empty(text), text_or_empty(text).rlike(_LETTER_PATTERN)
            ),
            undetermined,
        )


def train_language_model(docs: DataFrame, max_passages: int = 600) -> LanguageModel:
    """Train on the `text` of documents labelled with a `lang`, using a bounded sample per language.

    About `max_passages` documents per language are sampled by a hash of `doc_id` and text, then split
    into passages of at most 256 characters. The `max_passages` distinct passages with the smallest hashes
    form the training sample, so very long or heavily duplicated texts cannot dominate it. Rows with a null
    language or no letters are ignored. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    text = col("text")
    labelled_docs = docs.filter(isnotnull("lang")).select(
        "doc_id", "lang", text_or_empty("text").alias("text")
    )
    doc_counts, num_languages = materialize_and_count(
        labelled_docs.groupBy("lang").count()
    )
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} different values of lang are too many for one model"
        )

    is_sampled = pmod(xxhash64("doc_id", text), "count") < max_passages
    passages = (
        labelled_docs.join(broadcast(doc_counts), "lang")
        .filter(is_sampled)
        .select("lang", explode(extract_matches(text, _PASSAGE_PATTERN)).alias("text"))
        .filter(text.rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy(xxhash64(text), text)),
        )
        .filter(col("rank") <= max_passages)
    )
    schema = "lang string, length int, sources binary, symbols binary, targets binary"
    automata_df = (
        passages.repartition(max(num_languages, 1), "lang")
        .groupBy("lang")
        .applyInArrow(_build_automaton, schema)
    )
    dtypes = np.int32, np.uint8, np.int32
    return LanguageModel(
        {
            lang: SuffixAutomaton(length, *map(np.frombuffer, edges, dtypes))
            for lang, length, *edges in sorted(automata_df.collect())
        }
    )


def phrase_counts(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the phrases needed to parse each text against each automaton."""
    padded = [
        text + bytes([PADDING]) * (-len(text) % BLOCK_BYTES)
        for text in normalise_texts(texts)
    ]
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
    text_indices = np.repeat(
        np.arange(len(padded)), [len(text) // BLOCK_BYTES for text in padded]
    )
    return np.column_stack(
        [
            np.bincount(text_indices, automaton.phrase_counts(blocks), len(padded))
            for automaton in automata
        ]
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8, space-padded at both ends, with each run of ASCII non-letters collapsed to a space."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    in_word = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    data = np.where(in_word, data, np.uint8(_SPACE))
    return [
        data[start:stop][keep_mask[start:stop]].tobytes()
        for start, stop in zip(offsets, offsets[1:])
    ]


def _build_automaton(passages: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.of(
        b"".join(normalise_texts(passages.sort_by("rank")["text"].combine_chunks()))
    )
    edges = {
        name: [getattr(automaton, name).tobytes()]
        for name in ("sources", "symbols", "targets")
    }
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "length": pa.array([automaton.length], pa.int32()),
            **edges,
        }
    )
