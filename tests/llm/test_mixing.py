"""Tests for source mixing: targets match an iterative reference, and sampled sizes match the targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm.mixing import compute_document_sizes, plan_mixes
from tests.llm.brute_force import compute_capped_targets, words
from tests.llm.corpus import make_documents_df, untouched
from tests.support.results import collect_rows, collect_sorted_values

COUNTS = {"hot": 6000, "middle": 900, "small": 40, None: 700, "": 300, "unwanted": 50}
WEIGHTS = {
    "hot": 1.0,
    "middle": 2.0,
    "small": 3.0,
    None: 1.0,
    "": 0.5,
    "silent": 2.0,
    "absent": 9.0,
}
BUDGETS = (0.0, 0.1, 1.0, 50.0)
MAX_WORDS = 30

SOURCES = [source for source, count in COUNTS.items() for _ in range(count)]
ROWS = [
    (doc_id, "a\tword\n" * (doc_id % (MAX_WORDS // 2 + 1)), None, source)
    for doc_id, source in enumerate(SOURCES)
]
ROWS += [
    (-1, None, None, "silent"),
    (None, "no id", None, "hot"),
    (1, "again", None, "hot"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def weights(spark):
    return create_literal_df(
        spark, [*WEIGHTS.items(), ("unwanted", None)], "source string, weight double"
    )


@pytest.fixture(scope="module")
def mixes(docs, weights):
    return plan_mixes(compute_document_sizes(docs), weights, BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampled_source_size_is_within_half_a_document_of_target(docs, mixes, budget):
    rows = collect_rows(mixes[BUDGETS.index(budget)].with_copies(docs))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += len(words(row["text"]))
        sampled_sizes[row["source"]] += len(words(row["text"])) * row["copies"]
    targets = compute_capped_targets(source_sizes, WEIGHTS, budget)
    assert len(rows) == len(ROWS) and max(row["copies"] for row in rows) <= 3
    assert {row["source"]: row["source_size"] for row in rows} == dict(source_sizes)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=MAX_WORDS / 2 + 0.5)


def test_smaller_mix_is_subset_of_larger_mix(docs, mixes):
    small_mix, large_mix = (collect_rows(mix.apply(docs)) for mix in mixes[1:3])
    assert (
        Counter()
        < Counter(row["doc_id"] for row in small_mix)
        < Counter(row["doc_id"] for row in large_mix)
    )
    assert len(large_mix) == sum(
        collect_sorted_values(mixes[2].with_copies(docs), "copies")
    ) and all(map(untouched, large_mix))


def test_sampling_depends_on_seed_but_not_partitioning(docs, weights, mixes):
    sizes = compute_document_sizes(docs.repartition(5))
    same_seed_ids, other_seed_ids = (
        collect_sorted_values(
            plan_mixes(sizes, weights, seed=seed)[0].apply(docs), "doc_id"
        )
        for seed in (0, 1)
    )
    assert (
        other_seed_ids
        != same_seed_ids
        == collect_sorted_values(mixes[2].apply(docs), "doc_id")
    )


def test_document_sizes_support_long_texts_and_custom_measures(spark):
    docs = make_documents_df(spark, [(1, "word " * 500_000), (2, None)])
    assert collect_sorted_values(compute_document_sizes(docs), "size") == [0, 500_000]
    assert collect_sorted_values(
        compute_document_sizes(docs, length("text")), "size"
    ) == [0, 2_500_000]
