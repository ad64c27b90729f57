"""Tests for exact-match benchmark decontamination. The benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from millrace.llm import decontamination, queries, sql
from millrace.llm.decontamination import Benchmark, WindowSet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, executed_plan

SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def overlap(text, items, window_words):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(len(item_words), window_words)
        windows = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if words[i : i + width] in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300], ids=["one_shard", "several"])
def test_overlap_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)

    def random_text(length):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [(i, random_text(i)) for i in (0, 3, 4, 5, 9, 10, 20)]
    items += [
        (None, "one"),
        (7, None),
        items[4],
        (10, generate_text(2)[:200]),
        (30, generate_text(4, 60_000)[-200:]),
    ]
    rows = [(i, random_text(i % 70), None) for i in range(200)] + EDGE_CASE_ROWS
    benchmark = Benchmark(
        spark.createDataFrame(items, SCHEMA), window_words=5, shard_bytes=shard_bytes
    )
    overlap_df = benchmark.overlap(make_corpus_df(spark, rows))
    expected = [(doc_id, *overlap(text, items, 5)) for doc_id, text, _ in rows]
    assert_same_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_removes_documents_or_spans_without_shuffle(spark):
    benchmark = Benchmark(spark.createDataFrame([(1, "What is two plus two?")], SCHEMA))
    at_threshold = "😀 " * 95 + "WHAT is two-plus-two."
    below_threshold = "😀 " * 96 + "what is two plus two."
    docs = make_corpus_df(
        spark, [(1, at_threshold, "a"), (2, below_threshold, "a"), (3, None, None)]
    )
    passthrough = ["own"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        benchmark.remove_documents(docs),
        [(2, below_threshold, "a", *passthrough), (3, None, None, *passthrough)],
    )
    expected = [
        (1, "😀 " * 95 + ".", "a", *passthrough),
        (2, "😀 " * 96 + ".", "a", *passthrough),
        (3, None, None, *passthrough),
    ]
    assert_same_rows(benchmark.remove_spans(docs), expected)
    assert "Exchange" not in executed_plan(benchmark.remove_documents(docs))


def test_hash_collision_is_not_a_match(monkeypatch):
    # With this multiplier, all windows that end in the same word collide.
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    windows = WindowSet.of([("1", "a b c"), ("2", "x y c")], 3)
    assert list(windows.find(b"q r c x y c".split())) == [(3, 3, "2")]


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_docs, no_docs):
    assert_same_rows(
        Benchmark(spark.createDataFrame([], SCHEMA)).remove_documents(odd_docs),
        odd_docs,
    )
    assert (
        Benchmark(spark.createDataFrame([(1, "a")], SCHEMA)).overlap(no_docs).collect()
        == []
    )


def test_benchmark_overlap_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), sql.BENCHMARK_OVERLAP, data_dir
    )
