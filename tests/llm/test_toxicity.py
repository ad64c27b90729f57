"""Tests that the toxicity filter flags misspelled insults but not quoted ones. The abusive texts are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.labels import bounded_sample, is_held_out, training_labels
from millrace.llm.levenshtein import TermTrie
from millrace.llm.lexicon import Lexicon
from millrace.llm.toxicity import ToxicityModel
from millrace.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_labels_df,
    generate_text,
)
from tests.support import assert_same_rows, executed_plan

INSULTS = ["nitwit", "dunce", "blockhead"]
LEXICON_MODEL = ToxicityModel(Lexicon.of(INSULTS, harmless=["dance", "ounce"]))


def edit_distance(left, right):
    dist = {(i, j): i + j for i in range(len(left) + 1) for j in range(len(right) + 1)}
    for i, a in enumerate(left, start=1):
        for j, b in enumerate(right, start=1):
            dist[i, j] = min(
                dist[i - 1, j] + 1, dist[i, j - 1] + 1, dist[i - 1, j - 1] + (a != b)
            )
            if i > 1 and j > 1 and a == right[j - 2] and b == left[i - 2]:
                dist[i, j] = min(dist[i, j], dist[i - 2, j - 2] + 1)
    return dist[len(left), len(right)]


@trials(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 2)),
    st.lists(st.text("abéz", max_size=9)),
    st.sampled_from(["", "q" * 23]),
)
def test_levenshtein_automata_match_reference_edit_distance(terms, words, prefix):
    terms, words = {prefix + term: max_edits for term, max_edits in terms.items()}, [
        prefix + word for word in words
    ]
    expected = [
        (i, term, edit_distance(word, term))
        for i, word in enumerate(words)
        for term, max_edits in terms.items()
        if edit_distance(word, term) <= max_edits
    ]
    assert sorted(TermTrie(terms).search(words)) == sorted(expected)


def test_scoring_accounts_for_context_and_misspellings(spark):
    cases = {
        "What a nitwit, a real dunce.": True,
        "😀 What a N1TW1T, a real bl0ckhaed!!": True,
        "Go away, you nitwitt": True,
        "d*nce/nitw!t": True,
        'key = "abc" nitwit and dunce, other = "def"': True,
        'The note said "you nitwit, you dunce, you blockhead" in red.': False,
        "“Nitwit and dunce” is the title.": False,
        "> you nitwit and dunce\nPlease keep it civil.": False,
        "They called the clerk a nitwit and a dunce.": False,
        "You dance with an ounce of grace, you dance well.": False,
        "The dunce cap is a thing of the past.": False,
    }
    scored_rows = LEXICON_MODEL.score(
        make_corpus_df(spark, [(0, text, None) for text in cases])
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored_rows} == cases
    obfuscated = next(row for row in scored_rows if "N1TW1T" in row.text)
    actual = [
        (obfuscated.text[match.start : match.end], match.term, match.edits)
        for match in obfuscated.matches
    ]
    assert actual == [("N1TW1T", "nitwit", 0), ("bl0ckhaed", "blockhead", 1)]


def test_detects_toxicity_at_end_of_long_text(spark):
    docs = make_corpus_df(
        spark, [(1, generate_text(0, 50_000) + " nitwit, dunce, blockhead", None)]
    )
    assert LEXICON_MODEL.remove_toxic(docs).count() == 0


def test_learned_lexicon_ignores_duplicates_and_detects_unseen_spellings(spark):
    rng = random.Random(0)
    clean = [generate_text(seed) + " dance" for seed in range(300)]
    toxic = [
        f"{generate_text(seed)} {' '.join(rng.sample(INSULTS, 2))}"
        for seed in range(300, 340)
    ]
    near_duplicates = [f"{toxic[0]} ornithopter {i}" for i in range(50)]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(clean + toxic + near_duplicates)
    ]
    labels = make_labels_df(
        spark,
        [(doc_id, int(doc_id >= 300)) for doc_id in range(len(rows))]
        + [(-3, 1), (9003, 0)],
    )
    model = ToxicityModel.fit(make_corpus_df(spark, rows + EDGE_CASE_ROWS), labels)
    assert {
        term for term, weight in model.lexicon.weights.items() if weight > 0.9
    } == set(INSULTS)
    unseen_rows = [
        (1, f"{generate_text(900)} nitwti blokhead dunse", None),
        (2, f"{generate_text(901)} dance dance dance", None),
    ]
    assert [
        row.doc_id
        for row in model.remove_toxic(make_corpus_df(spark, unseen_rows)).collect()
    ] == [2]


def test_preserves_edge_case_rows_and_scores_in_single_pass(odd_docs, no_docs):
    filtered_df = LEXICON_MODEL.remove_toxic(odd_docs)
    assert_same_rows(filtered_df, odd_docs)
    assert all(0 <= row.score < 0.5 for row in LEXICON_MODEL.score(odd_docs).collect())
    assert (
        LEXICON_MODEL.score(odd_docs.where("doc_id < 0"))
        .select("score")
        .distinct()
        .count()
        == 1
    )
    assert LEXICON_MODEL.score(no_docs).collect() == []
    plan = executed_plan(LEXICON_MODEL.score(odd_docs).where("score < 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "labels", [[], [(9003, 0), (9001, 0)], [(9003, 1)]], ids=["none", "clean", "toxic"]
)
def test_keeps_all_documents_when_a_class_is_missing(spark, odd_docs, labels):
    model = ToxicityModel.fit(odd_docs, make_labels_df(spark, labels))
    assert model.remove_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)


def test_training_labels_exclude_held_out_conflicting_and_invalid_rows(spark):
    ids_df = spark.range(200).withColumnRenamed("id", "doc_id")
    conflict_id, duplicate_id, null_label_id, *other_ids = (
        row.doc_id for row in ids_df.where(~is_held_out()).collect()
    )
    rows = [(i, 1) for i in range(200)] + [
        (conflict_id, 0),
        (duplicate_id, 1),
        (null_label_id, None),
        (None, 1),
        (999, 7),
    ]
    labels = training_labels(make_labels_df(spark, rows), "label")
    assert_same_rows(
        labels, [(doc_id, 1) for doc_id in (duplicate_id, null_label_id, *other_ids)]
    )
    assert 140 < len(other_ids) < 180
    assert_same_rows(
        bounded_sample(ids_df, "doc_id", 9),
        bounded_sample(ids_df.repartition(5), "doc_id", 9),
    )
    assert bounded_sample(ids_df, "doc_id", 9).count() == 9


def test_predictions_are_accurate_on_held_out_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        scored_df.where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rates[1] > 0.9
    assert flag_rates[0] < 0.01
