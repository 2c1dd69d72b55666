"""Array helpers for operators that process Arrow batches of text inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and text rows easily fill Spark's 64 MB default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "8m")


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, keeping intermediate arrays small regardless of batch size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, stop in pairwise([*starts, len(texts)]):
        yield texts[start:stop]
    release_memory()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, returning the non-empty strings and the parent list index of each."""
    strings = lists.flatten()
    list_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        (strings, list_indices)
        if non_empty.all()
        else (strings.filter(non_empty), list_indices[non_empty])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and the text index of each."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 mixing function."""
    mixed = values + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_shingles(
    word_hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle of `size` words. A shorter text forms a single shingle."""
    word_counts = np.bincount(text_indices)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(word_hashes) + size * (len(word_counts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + size * text_indices] = word_hashes
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes *= _GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    text_starts = np.cumsum(word_counts + size) - word_counts - size
    shingle_text_idx = np.repeat(np.arange(len(word_counts)), shingle_counts)
    return (
        splitmix64(
            hashes[text_starts[shingle_text_idx] + indices_within_runs(shingle_counts)]
        ),
        shingle_text_idx,
    )
