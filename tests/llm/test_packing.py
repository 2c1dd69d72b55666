"""Test token IDs against direct tokenizer output, and packing against a linear best-fit search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardvigil.llm.packing import BestFitBins, assemble_sequences, pack_best_fit
from cardvigil.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_and_chunk,
    get_default_tokenizer_path,
)
from tests.llm.brute_force import compute_best_fit_loads
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    untouched,
    with_conflicting_columns,
)
from tests.support.results import collect_rows


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 16, 100]))
def test_best_fit_bins_match_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    bins = BestFitBins(capacity)
    loads = Counter()
    for length in sorted(lengths, reverse=True):
        bin_id, offset = bins.place(length)
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert sorted(loads.values()) == compute_best_fit_loads(lengths, capacity)


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="cannot go into"):
        BestFitBins(8).place(9)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(1)
    tokenizer_path = get_default_tokenizer_path().with_name(vocabulary)
    fragments = [
        *"  \n\t\x0b\x1c\x85\xa0.,!?'-7aZßÉµªİΣ́漢\U0001f600\x00",
        "it's",
        "Word",
        "<|endoftext|>",
    ]
    texts = [None, "", " ", "a " * 63, "a " * 64, generate_prose(1, 50_000), "x" * 5000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    chunks = defaultdict(list)
    for row in collect_rows(
        tokenize_and_chunk(
            make_documents_df(spark, enumerate(texts)), tokenizer_path, max_tokens=64
        )
    ):
        assert (row["piece"], row["start"]) == (
            len(chunks[row["doc_id"]]),
            64 * row["piece"],
        )
        chunks[row["doc_id"]].append(
            np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE, row["length"]).tolist()
        )

    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for doc_id, token_ids in enumerate([*encoding.ids, 1] for encoding in encodings):
        assert chunks[doc_id] == [
            token_ids[start : start + 64] for start in range(0, len(token_ids), 64)
        ]


def test_sharded_packing_fills_sequences_and_preserves_chunks(spark):
    rows = [(seed, generate_prose(seed, seed % 70)) for seed in range(600)] + [
        (None, "a copy")
    ] * 300
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(make_documents_df(spark, rows), max_tokens=100)
    )
    packed_df = pack_best_fit(chunks_df, capacity=100, shard_pieces=300)
    packed_rows = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }

    assert Counter(
        row["doc_id"] for row in packed_rows if row["piece"] == 0
    ) == Counter(doc_id for doc_id, _ in rows)
    for row in packed_rows:
        assert sequences[row["sequence_id"]]["token_ids"].startswith(
            row["token_ids"], 4 * row["offset"]
        )
        assert untouched(row, "offset")
    assert len({(row["sequence_id"], row["offset"]) for row in packed_rows}) == len(
        packed_rows
    )
    assert all(
        4 * sum(row["lengths"]) == len(row["token_ids"]) <= 400
        for row in sequences.values()
    )
    assert len(sequences) <= 1.02 * sum(row["length"] for row in packed_rows) / 100
