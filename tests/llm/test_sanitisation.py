"""Test redaction of PII and identifying terms. All addresses, names and numbers are synthetic."""

import random

import pytest

from cardvigil.llm.sanitisation import DisclosureConfig, sanitise
from tests.llm.brute_force import detected_spans
from tests.llm.corpus import make_documents_df, generate_prose, untouched
from tests.support.results import collect_rows

CARD = "4111 1111-1111 1111"
COMMON_WORDS = "Write to or call with at from and said the Marble mail example org"
REDACTION_CASES = {
    None: None,
    "": "",
    "Write to 256.1.1.1 or +1 234 with 4111111111111112": "Write to 256.1.1.1 or +1 234 with 4111111111111112",
    "\U0001f600 to a@b.org﻿ or 10.0.0.001": "\U0001f600 to [EMAIL]﻿ or [IP]",
    f"call +33 (0) 1.23-45 67 with {CARD}.": "call [PHONE] with [CARD].",
    "to a@10.0.0.1 and": "to [EMAIL] and",
    "call +12345678 9.b@c.org": "call [PHONE][EMAIL]",
    "Write to Xyzzyq at x@mail.org": "Write to [REMOVED] at [EMAIL]",
    "Marzipanowski at m@mail.org said MARZIPANOWSKI": "mar* at [EMAIL] said mar*",
    "Write to Quuxley, with no address": "Write to Quuxley, with no address",
}
# The naive reference regexes would take quadratic time on most of these inputs.
LONG_TEXT_CASES = {
    "a" * 300_000 + " b@c.de": [("email", 300_001, 300_007)],
    "7" * 300_000: [],
    "1." * 40_000: [("ip", start, start + 7) for start in range(0, 80_000, 8)],
    "x@y.zz to "
    * 5000: [("email", start, start + 6) for start in range(0, 50_000, 10)],
}


def generate_fuzz_texts():
    rng = random.Random(1)
    fragments = [
        *"0123456789..  --@+()aé\U0001f4b3\n_",
        "255",
        "256",
        "1.2.3.",
        "b.c",
        "+49 30",
        CARD,
    ]
    return ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]


@pytest.fixture(scope="module")
def sanitised(spark):
    background = [f"{generate_prose(seed)} {COMMON_WORDS}" for seed in range(60)] + [
        "to " * 200_000
    ]
    texts = [
        *REDACTION_CASES,
        *REDACTION_CASES,
        *LONG_TEXT_CASES,
        *generate_fuzz_texts(),
        *background,
    ]
    docs_df = make_documents_df(spark, ((None, text, None, text) for text in texts))
    return collect_rows(sanitise(docs_df)), texts


def test_detected_spans_match_reference_regexes(sanitised):
    rows, texts = sanitised
    assert sorted(map(str, texts)) == sorted(str(row["source"]) for row in rows)
    kinds = set()
    for row in rows:
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] != "term"
        ]
        assert actual == (
            LONG_TEXT_CASES[row["source"]]
            if row["source"] in LONG_TEXT_CASES
            else detected_spans(row["source"])
        )
        assert untouched(row, "spans")
        kinds |= {kind for kind, _, _ in actual}
    assert kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize("text", REDACTION_CASES)
def test_redacts_only_pii_and_identifying_terms(sanitised, text):
    assert [row["text"] for row in sanitised[0] if row["source"] == text] == [
        REDACTION_CASES[text]
    ] * 2


def test_preserves_text_outside_spans(sanitised):
    for row in sanitised[0]:
        segments, cursor = [], 0
        for span in sorted(
            row["spans"], key=lambda span: (span["start"], -span["end"])
        ):
            if span["end"] > cursor:
                segments += row["source"][cursor : span["start"]], span["replacement"]
                cursor = span["end"]
        assert row["text"] == (
            row["source"] and "".join(segments) + row["source"][cursor:]
        )


def test_term_redaction_depends_on_occurrences_across_corpus(strained):
    texts = [f"{word} Okonkwo Smith o@mail.org" for word in ("ask", "tell", "see")] + [
        "Once Zed z@mail.org"
    ] * 40
    background = [f"{generate_prose(seed)} Smith ask tell see" for seed in range(50)]
    docs_df = make_documents_df(strained, enumerate(texts + background))
    rows = sorted(
        collect_rows(sanitise(docs_df, DisclosureConfig(min_texts=2), spans=None)),
        key=lambda row: row["doc_id"],
    )
    expected = [
        f"{word} [REMOVED] Smith [EMAIL]" for word in ("ask", "tell", "see")
    ] + ["Once Zed [EMAIL]"] * 40
    assert [row["text"] for row in rows] == expected + background
    assert all(map(untouched, rows))
