"""Tests for the PII patterns, the CRF and the tagger. All names, numbers and addresses are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from millrace.llm.crf import Crf, Sequences
from millrace.llm.pii import PiiTagger
from millrace.llm.pii_patterns import find_pattern_spans
from millrace.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.llm.test_chat import digest
from tests.support import assert_same_rows

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
TEXT_FRAGMENTS = [
    *"a@.+-_ (é1",
    "@b.c",
    "255.",
    "256.",
    "007.",
    "4111111111111111",
    "+1 (555) 010-9999",
    "0" * 7,
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def marked(seed):
    rng = random.Random(seed)
    name = re.sub("[.,]", "", generate_text(seed + 5000, 2)).title()
    context, value, kind = rng.choice(
        [
            ("Dr. ", name, "person"),
            ("", f"{rng.randint(200, 999)}-555-01{rng.randint(10, 99)}", "phone"),
            ("in ", name, None),
            ("", str(rng.randint(1, 9999)), None),
        ]
    )
    prefix = f"{generate_text(seed, rng.randint(0, 6))} {context}"
    text = f"{prefix}{value}{rng.choice(['', ','])} {generate_text(-seed - 9000, rng.randint(0, 6))}"
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", [("person", 0, 5)]),
        ("a b", [None, (None, 0, 1), ("person", None, 1)]),
    ]
    return PiiTagger.fit(
        spark.createDataFrame(
            [*map(marked, range(400)), marked(0), *edge_cases], SCHEMA
        )
    )


@trials(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "+1", "@", " @a.b", "(", "@a"])
def test_patterns_avoid_catastrophic_backtracking(unit):
    assert find_pattern_spans(unit * 300_000 + "\n1.1.1." + "9" * 5000) == []


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    sequences = Sequences(
        rng.integers(0, 6, (4, 2)), rng.integers(1, 4, lengths.sum()), lengths
    )
    crf = Crf(rng.normal(size=(6, 5, 3)) / 3, rng.normal(size=(4, 3)))
    emissions = crf.emissions(sequences, sequences.neighbors())
    best_tags = []
    marginals = []
    transition_counts = np.zeros((4, 3))
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(seq_emissions))))
        prev_tags = np.column_stack([np.full(len(paths), 3), paths[:, :-1]])
        weights = np.exp(
            (
                seq_emissions[np.arange(len(seq_emissions)), paths]
                + crf.transitions[prev_tags, paths]
            ).sum(axis=1)
        )
        best_tags += paths[weights.argmax()].tolist()
        marginals += [np.bincount(tags, weights / weights.sum()) for tags in paths.T]
        np.add.at(
            transition_counts, (prev_tags, paths), (weights / weights.sum())[:, None]
        )
    assert crf.decode(sequences).tolist() == best_tags
    actual_marginals, actual_transition_counts = crf.marginals(
        emissions, list(sequences.batches())
    )
    assert actual_marginals == pytest.approx(np.array(marginals))
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_tagger_is_accurate_on_held_out_texts(tagger):
    texts, expected = zip(*map(marked, range(1000, 1300)))
    assert (
        sum(predicted == spans for predicted, spans in zip(tagger.tag(texts), expected))
        >= 297
    )


def test_combines_model_spans_with_pattern_spans(spark, tagger):
    suffix = (
        "\n😀 ask Dr. Kela Bomu, at ke@example.com or 212-555-0142 or +1 212-555-0143"
    )
    docs = make_corpus_df(spark, [(1, generate_text(0, 30_000) + suffix, None)])
    row = tagger.find(docs).first()
    assert [
        (span.kind, row.text[span.start : span.end], span.by_pattern)
        for span in row.spans
    ] == [
        ("person", "Kela Bomu", False),
        ("email", "ke@example.com", True),
        ("phone", "212-555-0142", False),
        ("phone", "+1 212-555-0143", True),
    ]
    assert (
        tagger.redact(docs)
        .first()
        .text.endswith("\n😀 ask Dr. [PERSON], at [EMAIL] or [PHONE] or [PHONE]")
    )


def test_edge_case_rows_are_unchanged(tagger, odd_docs, no_docs):
    assert_same_rows(tagger.redact(odd_docs), odd_docs)
    assert [row.spans for row in tagger.find(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert [
        row.spans for row in tagger.find(odd_docs.where("doc_id < 0")).collect()
    ] == [[]] * 3
    assert tagger.find(no_docs).collect() == []


def test_report_uses_only_patterns_without_training_data(spark):
    docs = make_corpus_df(
        spark,
        [(1, "é 10.0.0.1@example.com 4111 1111 1111 1111", None), (2, None, None)],
    )
    spans = "email:2:22,ip:2:10,card:23:42"
    expected = [(1, 1, 1, 1, 0, digest(spans), spans), (2, 0, 0, 0, 0, digest(""), "")]
    assert_same_rows(
        personal_data_report(docs, spark.createDataFrame([], SCHEMA)), expected
    )
