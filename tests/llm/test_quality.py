"""Tests for document statistics, learned quality rules and the quality classifier. Low-quality texts are synthetic."""

import random
import re
from collections import Counter
from unicodedata import category

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.quality_classifier import FEATURES, QualityClassifier
from millrace.llm.quality_rules import learn_rules
from millrace.llm.statistics import with_statistics
from millrace.sources.tables import read_table
from millrace.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_labels_df,
    generate_text,
)
from tests.support import assert_same_rows, executed_plan

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "", 60),
]


def base_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return statistics for 600 documents (every fourth corrupted) plus edge cases, and labels for the first 400."""
    texts = [
        TEXT_CORRUPTIONS[i % 3](generate_text(i)) if i % 4 == 0 else generate_text(i)
        for i in range(600)
    ]
    docs = make_corpus_df(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)] + EDGE_CASE_ROWS,
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    return materialize(with_statistics(docs).drop("text")), labels


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_statistics_match_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(-(2**40)))
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#😀\t", "\r"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 60)), None) for i in range(400)
    ] + EDGE_CASE_ROWS
    stats_df = with_statistics(make_corpus_df(spark, rows)).select(
        "doc_id", *BASE_STAT_COLUMNS
    )
    assert_same_rows(
        stats_df, [(doc_id, *base_statistics(text or "")) for doc_id, text, _ in rows]
    )


def test_counts_letters_and_capitals_across_unicode_scripts(spark):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices("aZéÉжЖ中ǅ𐐀𐐨\u0301\xa0 \t\n7#.", k=i)), None)
        for i in range(60)
    ]
    rows += EDGE_CASE_ROWS

    def count_chars(text, *categories):
        return sum(category(char).startswith(categories) for char in text or "")

    stats_df = with_statistics(make_corpus_df(spark, rows)).select(
        "doc_id", "n_letters", "n_capitals"
    )
    assert_same_rows(
        stats_df,
        [
            (doc_id, count_chars(text, "L", "M"), count_chars(text, "Lu"))
            for doc_id, text, _ in rows
        ],
    )


def test_rules_cover_each_corruption_and_generalize_to_unseen_documents(mixed):
    stats_df, labels = mixed
    rule_set = learn_rules(stats_df, labels)
    assert len(rule_set.rules) == 3
    assert sum(rule.junk for rule in rule_set.rules) == 100
    assert learn_rules(stats_df.repartition(7), labels) == rule_set
    predictions = rule_set.apply(stats_df).collect()
    assert len(predictions) == 600 + len(EDGE_CASE_ROWS)
    for row in predictions:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rejected_by is None)
        assert row.doc_id not in range(600) or row.kept == (row.doc_id % 4 > 0)


def test_learns_conjunction_and_prunes_overfit_conditions(spark):
    features = {
        "a": "doc_id % 10",
        "b": "doc_id div 10 % 10",
        "c": "doc_id div 100 % 10",
    }
    grid_df = spark.range(4000).selectExpr(
        "id AS doc_id", "50 AS n_words", "0 AS n_repeat_words"
    )
    # Mislabel part of the low-quality region as good, but only in the split used to grow rules.
    is_good = (
        "NOT ({a} > 5 AND {b} < 4) OR {c} = 9 AND xxhash64(doc_id) % 3 != 0".format(
            **features
        )
    )
    (rule,) = learn_rules(
        grid_df, grid_df.selectExpr("doc_id", f"int({is_good}) AS label"), features
    ).rules
    assert sorted(map(str, rule.thresholds)) == ["a > 5.5", "b <= 3.5"]


def test_statistics_and_rules_avoid_python_udfs_and_shuffles(mixed, odd_docs):
    plan = executed_plan(
        learn_rules(*mixed, max_rules=1).apply(with_statistics(odd_docs)).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_classifier_matches_reference_regularized_discriminant_analysis(mixed):
    stats_df, labels = mixed
    scored_df = QualityClassifier.fit(
        stats_df, labels, pooling=0.9, shrinkage=0.3
    ).score(stats_df)
    scored_pdf = scored_df.selectExpr("doc_id", "score", *FEATURES).toPandas()
    features = scored_pdf.to_numpy()[:, 2:]
    train_mask = scored_pdf.doc_id.between(0, 399)
    class_samples = [
        features[train_mask & ((scored_pdf.doc_id % 4 > 0) == label)]
        for label in (0, 1)
    ]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, ddof=0) for samples in class_samples) / 400
    )

    def log_density(samples):
        blended_cov = 0.1 * np.cov(samples.T, ddof=0) + 0.9 * pooled_cov
        covariance = 0.7 * blended_cov + np.diag(0.3 * blended_cov.diagonal() + 1e-6)
        centered = features - samples.mean(axis=0)
        distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    log_neg, log_pos = map(log_density, class_samples)
    assert scored_pdf.score.to_numpy() == pytest.approx(
        np.exp(log_pos - np.logaddexp(log_neg, log_pos)), abs=1e-6
    )
    held_out_pdf = scored_pdf[scored_pdf.doc_id.between(400, 599)]
    assert ((held_out_pdf.score > 0.5) == (held_out_pdf.doc_id % 4 > 0)).all()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_missing_class_yields_prior_score_and_no_rules(spark, mixed, labels, score):
    stats_df = mixed[0].where("doc_id < 600")
    labels = make_labels_df(spark, labels)
    scores = (
        QualityClassifier.fit(stats_df, labels)
        .score(stats_df)
        .select("score")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([score] * 603, abs=1e-6)
    assert learn_rules(stats_df, labels).rules == ()


def test_handles_empty_corpus(mixed, no_docs):
    stats_df = with_statistics(no_docs)
    labels = mixed[1]
    assert learn_rules(stats_df, labels).apply(stats_df).collect() == []
    assert QualityClassifier.fit(stats_df, labels).score(stats_df).collect() == []


@pytest.mark.parametrize(
    ("query", "verdict"),
    [(queries.quality_verdicts, "int(kept)"), (queries.quality_scores, "predicted")],
)
def test_predictions_are_accurate_on_held_out_documents(
    spark, large_dir, query, verdict
):
    predictions_df = query(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out_df = predictions_df.where("crc32(string(doc_id)) % 5 = 0")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.expr(verdict))).collect()
    )
    assert pass_rates[1] > 0.95
    assert pass_rates[0] < 0.06
