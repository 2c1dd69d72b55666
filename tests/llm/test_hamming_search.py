"""Tests for multi-index Hamming search, checked against a brute-force reference."""

import random

import numpy as np
import pytest

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbours,
    binary_quantize,
)
from tests.llm.brute_force import nearest
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import collect_sorted_values


def make_codes_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "id bigint, code binary")
    )


@pytest.mark.parametrize(
    "tiles", [{}, {"shard_rows": 200, "block_rows": 20}], ids=["whole", "in tiles"]
)
def test_neighbours_match_brute_force(spark, tiles):
    rng = random.Random(1)
    codes = (
        [rng.randbytes(8) for _ in range(500)]
        + [bytes(8)] * 300
        + [bytes(7) + bytes([n]) for n in range(100)]
    )
    codes += [rng.randbytes(3) for _ in range(60)] + [
        rng.randbytes(64) for _ in range(30)
    ]
    corpus = dict(zip(rng.sample(range(5000), len(codes)), codes)) | {
        -10: b"\x00\x00",
        -11: b"\xff\xff",
    }
    queries = {code_id: code for code_id, code in corpus.items() if code_id % 10 == 0}
    queries |= {9000: b"other", 9001: b"stranger"}
    edge_cases = [
        (None, bytes(8)),
        (7000, None),
        (7001, b""),
        (-10, b"\x00\x00"),
        (-10, b"\x00\x01"),
    ]

    neighbours_df = find_nearest_neighbours(
        *(
            make_codes_df(spark, [*rows.items(), *edge_cases])
            for rows in (queries, corpus)
        ),
        k=7,
        **tiles
    )
    assert collect_sorted_values(
        neighbours_df, "query_id", "rank", "neighbour_id", "distance"
    ) == nearest(queries, corpus, 7)


def test_search_checks_few_candidates_when_neighbours_are_close():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**16, (2000, 4), np.uint16).repeat(20, axis=0)
    codes ^= 1 << rng.integers(0, 16, codes.shape, np.uint16)
    index = MultiIndex(codes, 10)
    neighbour_indices, _ = index.nearest(codes[0])
    assert (
        neighbour_indices.max() < 20
        and np.count_nonzero(index._last_search) < len(codes) / 100
    )


def test_empty_corpus_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        make_codes_df(spark, [(1, b"ab")]), make_codes_df(spark, [])
    ).isEmpty()


def test_binary_quantize_encodes_vector_signs(spark):
    vectors = [
        None,
        [],
        [0.5, -1.0, 0.0, None, float("nan"), float("inf"), -0.0, 1.0, 2.0],
    ]
    df = create_literal_df(
        spark, list(enumerate(vectors)), "id int, vector array<float>"
    )
    assert collect_sorted_values(df, "id", binary_quantize("vector")) == [
        (0, None),
        (1, None),
        (2, bytes([0b10000101, 0b10000000])),
    ]
