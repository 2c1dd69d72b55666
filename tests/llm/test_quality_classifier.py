"""Test text statistics, boosted trees and the quality classifier, using synthetic corrupted texts."""

import numpy as np
import pyarrow as pa
import pytest

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm import quality_classifier
from cardvigil.llm.boosted_trees import fit_boosted_trees
from cardvigil.llm.quality_classifier import fit_quality_classifier
from cardvigil.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import make_documents_df, generate_prose, untouched
from tests.support.results import collect_rows, collect_sorted_values


def generate_low_quality_text(seed):
    text = generate_prose(seed)
    return [text.upper(), text.replace(" ", "### "), f"{text.split()[1]} " * 70][
        seed % 3
    ]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_are_correct_regardless_of_batch_position():
    text = "go go go go go go\nEnd 42.\n\nEnd 42."
    stats = compute_text_statistics(
        pa.array(["", text, generate_prose(1, 500_000), text, " \n"])
    )
    expected = {
        "bytes": 34,
        "words": 10,
        "upper_case": 2 / 34,
        "digits": 4 / 34,
        "mean_word_bytes": 2.4,
    }
    expected |= {
        "distinct_words": 0.3,
        "commonest_word": 0.6,
        "doubled_words": 0.5,
        "repeated_phrases": 0.1,
    }
    expected |= {"repeated_lines": 1 / 3, "finished_lines": 2 / 3}
    assert {
        name: stats[1, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert (
        (stats[1] == stats[3]).all() and not stats[0].any() and np.isfinite(stats).all()
    )


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 4)).astype(np.float32)
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.5)).astype(int)
    model = fit_boosted_trees(samples[:2000], labels[:2000])
    assert ((model.probabilities(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def predict_by_traversal(sample):
        log_odds = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-log_odds))

    assert model.probabilities(samples[:30]) == pytest.approx(
        [predict_by_traversal(sample) for sample in samples[:30]]
    )


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark, monkeypatch):
    training_sizes = []

    def spy_fit(samples, labels):
        training_sizes.append(len(samples))
        return fit_boosted_trees(samples, labels)

    monkeypatch.setattr(quality_classifier, "fit_boosted_trees", spy_fit)
    training_rows = [
        (
            seed,
            (
                generate_prose(seed, 20 + seed)
                if seed % 4
                else generate_low_quality_text(seed)
            ),
        )
        for seed in range(300)
    ]
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(900)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    classifier = fit_quality_classifier(
        make_documents_df(spark, training_rows * 2),
        make_labels_df(spark, label_rows),
        max_examples=150,
    )
    assert 150 in training_sizes

    high_quality = [
        (1, generate_prose(1000)),
        (1, generate_prose(1000)),
        (None, generate_prose(1001, 100_000)),
    ]
    accepted = collect_rows(
        classifier.accepted(
            make_documents_df(
                spark,
                high_quality
                + [(2, generate_low_quality_text(seed)) for seed in range(1000, 1009)],
            )
        )
    )
    assert sorted(row["text"] for row in accepted) == sorted(
        text for _, text in high_quality
    ) and all(map(untouched, accepted))
    assert (
        collect_sorted_values(
            make_documents_df(spark, enumerate([None, "", " \n"])),
            classifier.score("text"),
        )
        == [0.0] * 3
    )


def test_non_blank_text_scores_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, generate_prose(1)), (2, None)])
    assert collect_sorted_values(
        docs_df,
        fit_quality_classifier(docs_df, make_labels_df(spark, [])).score("text"),
    ) == [0.0, 0.5]
