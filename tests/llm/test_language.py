"""Tests for language identification: cross-parsing against a brute-force reference, and edge-case predictions."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardvigil.llm import language
from cardvigil.llm.language import (
    BLOCK_BYTES,
    train_language_model,
    normalise_texts,
    phrase_counts,
)
from cardvigil.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import parse_greedy_phrases
from tests.llm.corpus import make_documents_df
from tests.support.results import collect_sorted_values

ENGLISH = "the weather is fine and the children are walking through the garden with their mother"
GERMAN = (
    "das wetter ist schön und die kinder gehen mit ihrer mutter durch den großen garten"
)
RUSSIAN = "погода хорошая и дети гуляют по саду со своей мамой"


@settings(deadline=None, database=None)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abcé. ", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_parse(sample, texts):
    texts = pa.array([*texts, texts[0] * 40])
    blocks_per_text = [
        [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        for text in normalise_texts(texts)
    ]
    expected = [
        sum(parse_greedy_phrases(block, sample.encode()) for block in blocks)
        for blocks in blocks_per_text
    ]
    assert (
        phrase_counts(texts, [SuffixAutomaton.of(sample.encode())])[:, 0].tolist()
        == expected
    )


def test_case_digits_and_punctuation_are_ignored():
    assert normalise_texts(pa.array(["skipped", "Ça, 12 VA!\x00", ""])[1:]) == [
        " ça va ".encode(),
        b" ",
    ]


def test_predicts_language_for_edge_case_texts(spark):
    training_examples = [(ENGLISH, "en")] * 50 + [
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (RUSSIAN, "be"),
        (GERMAN, None),
    ]
    training_examples += [(None, "xx"), ("123", "yy")]
    model = train_language_model(
        make_documents_df(spark, ((None, *example) for example in training_examples))
    )
    assert list(model.automata) == ["be", "de", "en", "ru"]

    expected = {
        None: "und",
        "": "und",
        "12 + 3 €": "und",
        "WITH THEIR CHILDREN": "en",
        "durch die Kinder": "de",
    }
    expected |= {"дети": "be", f"{ENGLISH} " * 100 + f"{GERMAN} " * 10_000: "de"}
    predictions = make_documents_df(spark, enumerate(expected)).select(
        "doc_id", model.predict("text").alias("best")
    )
    _, languages, scores = zip(
        *collect_sorted_values(predictions, "doc_id", "best.lang", "best.score")
    )
    assert list(languages) == list(expected.values())
    assert scores == pytest.approx([0, 0, 0, 1, 1, 0.5, 1], abs=0.05)


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, [(1, ENGLISH, None)])
    assert collect_sorted_values(
        docs, train_language_model(docs).predict("text")["lang"]
    ) == ["und"]


def test_enforces_sample_size_and_language_limits(spark, monkeypatch):
    docs = make_documents_df(
        spark, ((doc_id, f"{doc_id} {ENGLISH} " * 50) for doc_id in range(200))
    )
    assert (
        0
        < train_language_model(docs, max_passages=10).automata["en"].length
        <= 10 * 258
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 100)
    with pytest.raises(ValueError, match="too many"):
        train_language_model(
            docs.selectExpr("doc_id", "text", "string(doc_id) AS lang")
        )
