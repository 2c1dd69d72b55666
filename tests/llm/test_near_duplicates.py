"""Test MinHash signatures against exact similarities, and clusters against brute-force pairwise comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from cardvigil.llm.bag_minhash import build_shingle_bags, compute_signatures
from cardvigil.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.brute_force import find_duplicate_clusters, weighted_jaccard
from tests.llm.corpus import make_documents_df, generate_prose, untouched
from tests.support.results import collect_rows, collect_sorted_values


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "left, right",
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 5, "b": 1}, {"a": 6, "c": 1}),
        ({"a": 1000, "b": 3}, {"a": 700, "b": 300}),
        ({str(i): 1 + i % 4 for i in range(400)}, {str(i): 2 for i in range(100, 450)}),
        ({"a": 9}, {"b": 9}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    texts = pa.array([" ".join(Counter(bag).elements()) for bag in (left, right)])
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(texts, 1), 8192
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(Counter(left), Counter(right)), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["", "short", generate_prose(1), "echo " * 500, ""])
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 128).tolist()
    assert batch_signatures == [
        compute_signatures(build_shingle_bags(texts[i : i + 1], 5), 128)[0].tolist()
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=12)],
    ids=["whole", "in blocks"],
)
def test_clusters_match_brute_force(spark, similarity):
    variants = [
        apply_random_edits(generate_prose(1, 150), 1 + seed % 6, seed)
        for seed in range(90)
    ]
    shared_prefix = [
        f"{generate_prose(2, 100)} {generate_prose(100 + seed, 5 + seed)}"
        for seed in range(50)
    ]
    chain = [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(10)
    ]
    threshold_cases = [
        make_numbered_words(0, 84),
        make_numbered_words(0, 104),
        make_numbered_words(200, 283),
        make_numbered_words(200, 304),
    ]
    weighted = ["la " * 100, "la " * 110, "la " * 300]
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "words two",
        generate_prose(3, 50_000),
        apply_random_edits(generate_prose(3, 50_000), 300, 0),
    ]
    texts = [
        *variants,
        *shared_prefix,
        *chain,
        *threshold_cases,
        *weighted,
        *edge_cases,
        *[generate_prose(4)] * 80,
    ]
    texts_by_id = dict(
        zip(random.Random(5).sample(range(-500, 500), len(texts)), texts)
    )

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts_by_id.items()), similarity
    )
    assert collect_sorted_values(clusters_df, "doc_id", "class_id") == sorted(
        find_duplicate_clusters(texts_by_id).items()
    )


def test_deduplication_keeps_one_complete_row_per_cluster(strained):
    rows = [
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (3, apply_random_edits(generate_prose(1), 1, 0)),
        (4, None),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    deduplicated = collect_rows(drop_near_duplicates(make_documents_df(strained, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[1:2] + rows[3:]
    )
    assert all(map(untouched, deduplicated))
