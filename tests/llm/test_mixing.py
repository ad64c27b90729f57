"""Tests that mixture targets match a reference water-filling implementation and that samples meet them."""

import random
from collections import Counter
from itertools import cycle

import pytest

from millrace.llm import queries
from millrace.llm.mixing import Mixture
from millrace.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df
from tests.support import assert_same_rows, settings


def water_fill(sizes, weights, total, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * level > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def assert_meets_targets(report, weights=None, budget=1.5):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    weights = weights or dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = water_fill(source_sizes, weights, budget * source_sizes.total(), 2)
    for row in report:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus where one source has half the rows and another has no words."""
    rng = random.Random(0)
    sources = ["hot"] * 7 + ["a", "B", "é", "￮", "😀", None, "a"]
    rows = [
        (doc_id, "word " * rng.randint(0, 40), rng.choice(sources))
        for doc_id in range(5000)
    ]
    return make_corpus_df(
        spark, [*rows, (-1, None, "void"), (-2, "a tiny source", "tiny")]
    )


def test_mixture_meets_targets_regardless_of_partitioning(spark, docs, monkeypatch):
    report = queries.plan_mix(docs).report().collect()
    assert_meets_targets(report)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixture = queries.plan_mix(docs.repartition(5))
        assert_same_rows(mixture.report(), report)
        sample_df = mixture.sample(docs)
        assert sample_df.columns == docs.columns
        copies_by_id = {row.doc_id: row.copies for row in report}
        assert_same_rows(
            sample_df,
            [row for row in docs.collect() for _ in range(copies_by_id[row.doc_id])],
        )


def test_different_seeds_sample_different_documents(docs):
    first, second = (
        Mixture.plan(docs, [1], 0.5, seed=seed).report().collect() for seed in (1, 2)
    )
    assert 1000 < len(set(first) - set(second)) < 4000


@pytest.mark.parametrize("budget", [0, 0.3, 10])
def test_accepts_weights_as_dataframe(spark, docs, budget):
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("B", None),
        ("é", -4.0),
        ("unused", 9.0),
    ]
    mixture = Mixture.plan(
        docs, spark.createDataFrame(weight_rows, "source string, weight double"), budget
    )
    report = mixture.report().collect()
    assert_meets_targets(
        report, {row.source: 0 for row in report} | {"a": 3, None: 1}, budget
    )


def test_handles_edge_case_rows_and_empty_corpus(odd_docs, no_docs):
    mixture = queries.plan_mix(odd_docs)
    report = mixture.report().collect()
    assert_meets_targets(report)
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in report], expected_sizes)
    assert mixture.sample(odd_docs).count() == sum(row.copies for row in report)
    assert queries.plan_mix(no_docs).sample(no_docs).collect() == []


def test_source_mix_query_meets_targets(spark, data_dir):
    assert_meets_targets(queries.source_mix(spark, data_dir).collect())
