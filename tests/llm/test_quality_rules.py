"""Test text metrics against brute force, and robust covariance estimation with injected outliers."""

import random

import numpy as np
import pytest

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm.quality_rules import evaluate_document_quality, compute_text_metrics
from cardvigil.llm.robust_covariance import minimum_covariance_determinant
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support.results import collect_rows


def make_table_row(seed):
    return " | ".join(generate_prose(seed).split())


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b\n", " \t\n", "\x0b", "#é\U0001f600\r", "\xa0"]
    texts = [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        generate_prose(0, 100_000),
        (generate_prose(1, 5000) + "\n") * 10,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    for row in collect_rows(
        compute_text_metrics(make_documents_df(spark, enumerate(texts)))
    ):
        assert compute_text_counts(texts[row["doc_id"]]).items() <= row.items()


def test_covariance_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[100.0, 80, 0], [80, 100, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([50, -20, 7], covariance, 3000)
    outliers = rng.normal([90, -60, 7], 1, (600, 3))
    rows = [("clean", point) for point in inliers.tolist()] + [
        ("single", [1.0, 2.0, 3.0])
    ]
    rows += [("spoilt", point) for point in [*inliers.tolist(), *outliers.tolist()]]
    estimates_df = minimum_covariance_determinant(
        create_literal_df(spark, rows, "cohort string, point array<double>"), 3
    )

    estimates = {row["cohort"]: row for row in collect_rows(estimates_df)}
    scatter = {
        name: np.linalg.inv(np.reshape(row["precision"], (3, 3)))
        for name, row in estimates.items()
    }
    assert scatter["clean"] == pytest.approx(covariance + np.eye(3), rel=0.25, abs=0.1)
    assert scatter["spoilt"] == pytest.approx(covariance + np.eye(3), rel=0.35, abs=0.1)
    assert estimates["spoilt"]["centre"] == pytest.approx([50, -20, 7], abs=1)
    assert estimates["spoilt"]["log_determinant"] == pytest.approx(
        np.linalg.slogdet(scatter["spoilt"])[1]
    )
    assert scatter["single"] == pytest.approx(np.eye(3))


def test_quality_is_evaluated_per_language_and_source(spark):
    phrase = "one two three four five six seven eight nine"
    baseline = [
        (generate_prose(seed, 30 + 7 * seed), "en", "web", True) for seed in range(70)
    ]
    baseline += [
        (make_table_row(seed), "en", "tables", True) for seed in range(100, 120)
    ]
    baseline += [
        (make_table_row(seed) + " end" * (seed % 7), "en", "tables", True)
        for seed in range(120, 200)
    ]
    baseline += [
        (generate_prose(seed, 30 + seed % 200), None, None, True)
        for seed in range(200, 500)
    ]
    cases = [
        *[(make_table_row(1), "en", "web", False)] * 150,
        (generate_prose(2).upper(), "en", "web", False),
        (generate_prose(3), "en", "tables", False),
        (generate_prose(4), "xx", "rare", True),
        (generate_prose(5).upper(), "xx", "rare", False),
        (generate_prose(6).upper(), None, None, False),
        (generate_prose(7, 20_000), "en", "web", True),
        (generate_prose(8, 20), "en", "web", True),
        (f"{phrase} {generate_prose(9, 42)} {phrase}", "en", "web", True),
    ]
    base_rule_failures = [
        None,
        "",
        generate_prose(8, 19),
        f"{phrase} {generate_prose(9, 41)} {phrase}",
    ]
    rows = [
        *baseline,
        *cases,
        *((text, "zz", "web", False) for text in base_rule_failures),
    ]
    results = collect_rows(
        evaluate_document_quality(
            make_documents_df(
                spark, ((doc_id, *row[:3]) for doc_id, row in enumerate(rows))
            )
        )
    )

    assert sorted((row["doc_id"], row["kept"]) for row in results) == [
        (doc_id, row[3]) for doc_id, row in enumerate(rows)
    ]
    assert {rows[row["doc_id"]][0] for row in results if row["base_failed"]} == set(
        base_rule_failures
    )
    assert all((row["distance"] is None) == row["base_failed"] for row in results)
