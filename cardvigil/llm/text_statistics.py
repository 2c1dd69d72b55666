"""Language-independent document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardvigil.llm.batches import (
    iter_chunks,
    flatten_non_empty,
    splitmix64,
    hash_shingles,
    split_words,
    get_bytes_and_offsets,
)

# ASCII character classes, each measured as a fraction of a text's bytes.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]{}",
    "separators": "|/\\_-=~",
    "symbols": "#*$%&<>@^+`",
}
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 5

STATISTICS = (
    "bytes",
    *_CHARACTER_CLASSES,
    "words",
    "mean_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "mean_line_bytes",
    "repeated_lines",
    "finished_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All except counts and means are ratios, which are 0 for empty text."""
    rows = [np.empty((0, len(STATISTICS)), np.float32)]
    for chunk in iter_chunks(texts):
        stats = (
            _compute_character_stats(chunk)
            | _compute_word_stats(chunk)
            | _compute_line_stats(chunk)
        )
        rows.append(
            np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)
        )
    return np.concatenate(rows)


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    num_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_index, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_index
    data, offsets = get_bytes_and_offsets(texts)
    text_lengths = np.diff(offsets)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, text_lengths)
        + byte_to_class[data]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return {"bytes": text_lengths} | dict(
        zip(_CHARACTER_CLASSES, counts.T / np.maximum(text_lengths, 1))
    )


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    word_lengths = pc.binary_length(words).to_numpy()
    codes = _dictionary_encode_per_text(words, text_indices)
    word_counts = np.bincount(text_indices, minlength=len(texts))

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(word_counts, 1)

    distinct_codes, frequencies = np.unique(codes, return_counts=True)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_codes >> 32, frequencies)

    shingles, shingle_text_indices = hash_shingles(
        splitmix64(codes.view(np.uint64)), text_indices, _PHRASE_WORDS
    )
    order = np.argsort(shingles)
    duplicate_indices = order[1:][np.diff(shingles[order]) == 0]
    return {
        "words": word_counts,
        "mean_word_bytes": average_per_word(text_indices, word_lengths),
        "short_words": average_per_word(
            text_indices[word_lengths <= _SHORT_WORD_BYTES]
        ),
        "distinct_words": average_per_word(distinct_codes >> 32),
        "commonest_word": max_frequencies / np.maximum(word_counts, 1),
        "doubled_words": average_per_word(text_indices[1:][np.diff(codes) == 0]),
        "repeated_phrases": average_per_word(shingle_text_indices[duplicate_indices]),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = flatten_non_empty(pc.split_pattern(texts, "\n"))
    line_counts = np.bincount(text_indices, minlength=len(texts))
    data, offsets = get_bytes_and_offsets(lines)
    has_terminal_punctuation = np.isin(data[offsets[1:] - 1], list(b".!?\"'"))
    distinct_counts = np.bincount(
        np.unique(_dictionary_encode_per_text(lines, text_indices)) >> 32,
        minlength=len(texts),
    )
    totals = {
        "mean_line_bytes": np.bincount(text_indices, np.diff(offsets), len(texts)),
        "repeated_lines": line_counts - distinct_counts,
        "finished_lines": np.bincount(
            text_indices[has_terminal_punctuation], minlength=len(texts)
        ),
    }
    return {name: total / np.maximum(line_counts, 1) for name, total in totals.items()}


def _dictionary_encode_per_text(
    values: pa.Array, text_indices: np.ndarray
) -> np.ndarray:
    """Assign the same code to equal values within a text, storing the text index in the upper 32 bits."""
    return text_indices << 32 | values.dictionary_encode().indices.to_numpy()
