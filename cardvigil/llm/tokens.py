"""Tokenizes documents and splits the token ids into chunks that each fit in a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from cardvigil.llm.batches import (
    iter_chunks,
    indices_within_runs,
    configure_arrow_batch_size,
    release_memory,
    split_words,
)
from cardvigil.llm.expressions import text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKEN_ID_DTYPE = "<u4"

_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 10_000

# Most words are Latin-1 letters with optional trailing punctuation, so they can skip expensive pre-tokenization.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([{_MARKS}]*)")


def get_default_tokenizer_path() -> Path:
    """Return the path of the word-level BPE vocabulary, located via the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into chunks of `max_tokens`; only the last may be shorter.

    Each chunk has a `doc_id`, a zero-based index `piece`, a token offset `start`, a `length`, and
    `token_ids` packed as little-endian unsigned 32-bit integers. A null or empty text yields one chunk
    containing only `eos_token_id`. Rows are chunked independently, even with duplicate or null ids. Other
    columns are ignored. The tokenizer file is read on the driver and sent to the tasks.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json)
            row_offset = 0
            for texts in iter_chunks(batch["text"], 2**22):
                ids, token_counts = encoder.encode(texts)
                release_memory()
                ids_with_eos = np.insert(
                    ids, np.cumsum(token_counts), eos_token_id
                ).astype(TOKEN_ID_DTYPE, copy=False)
                yield _chunk_token_ids(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    token_counts + 1,
                    max_tokens,
                )
                row_offset += len(texts)
        del encoder
        release_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, piece int, start bigint, length bigint, token_ids binary"
    )
    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that readers can verify each chunk's `token_ids`."""
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunks_per_doc)
    chunk_indices = indices_within_runs(chunks_per_doc)
    lengths = np.minimum(
        token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "token_ids": [
                chunk.tobytes()
                for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }
    )


class _CachingEncoder:
    """Encodes texts with two fast paths, each enabled only if it leaves the token ids of a probe input unchanged.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached. If it normalizes plain
    words character by character and splits off their punctuation, they are passed directly to its subword model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = None
        probe = " One  probe,\tof 2\r\nlines\v\f. "
        full_text_ids, per_word_ids = (
            self._encoded(pa.array(texts)).flatten()
            for texts in ([probe], probe.split())
        )
        self._by_word = full_text_ids == per_word_ids
        self._learn_spelling()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words, text_indices = split_words(texts)
            dict_encoded = words.dictionary_encode()
            ids = self._looked_up(dict_encoded.dictionary.cast(pa.large_string())).take(
                dict_encoded.indices
            )
        else:
            ids = self._encoded(texts)
            text_indices = np.arange(len(texts))
        token_counts = np.bincount(
            text_indices, ids.value_lengths().to_numpy(), len(texts)
        )
        return ids.flatten().to_numpy(), token_counts.astype(np.int64)

    def _looked_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        release_memory()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encoded(words.take(cache_misses))]
        )
        return self._ids.take(cache_indices)

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.uint32())
        encoded_batches = [pa.array([], list_type)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            fast_path_ids = self._of_plain_words(batch)
            fallback_texts = [
                text for text, ids in zip(batch, fast_path_ids) if ids is None
            ]
            encodings = iter(
                self._tokenizer.encode_batch_fast(
                    fallback_texts, add_special_tokens=False
                )
            )
            encoded_batches.append(
                pa.array(
                    [
                        next(encodings).ids if ids is None else ids
                        for ids in fast_path_ids
                    ],
                    list_type,
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _of_plain_words(self, texts: list[str]) -> list[list[int] | None]:
        tokenize_subwords = self._tokenizer.model.tokenize
        translation_table = self._spelling
        matches = (
            map(_PLAIN_WORD_PATTERN.fullmatch, texts)
            if translation_table
            else [None] * len(texts)
        )
        return [
            match
            and [
                token.id
                for piece in match.groups()
                if piece
                for token in tokenize_subwords(piece.translate(translation_table))
            ]
            for match in matches
        ]

    def _learn_spelling(self) -> None:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map(_PLAIN_WORD_PATTERN.fullmatch, added_tokens))
        ):
            return
        probes = pa.array([_LETTERS + _MARKS, *(f"Probe{mark}" for mark in _MARKS)])
        expected = self._encoded(probes)
        self._spelling = {
            ord(char): "".join(
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(char)
                )
            )
            for char in _LETTERS + _MARKS
        }
        if self._encoded(probes) != expected:
            self._spelling = None

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = self._encoded(self._words)
