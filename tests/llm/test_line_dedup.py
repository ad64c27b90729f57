"""Tests for line deduplication, which removes lines by distinct site count regardless of repeats within a site."""

import re

from pyspark.sql import functions as F

from millrace.llm import queries, sql
from millrace.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from millrace.operators import joins
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_corpus_df
from tests.support import assert_matches_sql, assert_same_rows, executed_plan, settings


def test_removes_lines_by_site_count_including_edge_cases(spark, monkeypatch):
    cases = [
        (
            (1, "Accept cookies\nfirst\n\nfooter\nAccept cookies", "a"),
            "first\n\nfooter",
            2,
        ),
        ((2, "footer\n  Accept cookies\r\n\ntwo sites", "a"), "footer\n\ntwo sites", 1),
        ((2, "footer\nsame id", "a"), "footer\nsame id", 0),
        ((3, "Accept cookies", "b"), "", 1),
        ((3, "Accept cookies", "b"), "", 1),
        ((None, "two sites\n\nAccept cookies", None), "two sites\n", 1),
        ((4, "Accept cookies\n" * 20_000 + "end", "a"), "end", 20_000),
        *((row, row[1], 0) for row in EDGE_CASE_ROWS),
    ]
    docs = make_corpus_df(spark, [row for row, *_ in cases])
    expected = [
        (row[0], text, row[2], *["own"] * len(CONFLICTING_COLUMNS), n_removed)
        for row, text, n_removed in cases
    ]
    assert_same_rows(remove_boilerplate(docs, min_sites=3), expected)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = remove_boilerplate(docs, min_sites=3)
        assert_same_rows(cleaned_df, expected)
        assert not re.search("Python|Arrow|Pandas|Broadcast", executed_plan(cleaned_df))


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [1, 20, *range(490, 510), 3000]
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.col("id").alias("source"),
        F.array_join(
            F.filter(F.lit(site_counts), lambda site_count: site_count > F.col("id")),
            "\n",
        ).alias("text"),
    )
    boilerplate = find_boilerplate_lines(
        extract_line_occurrences(docs), min_sites=500, sketch_bits=7
    ).collect()
    assert sorted(line.occurrences for line in boilerplate) == [*range(500, 510), 3000]
    assert all(line.is_exact == (line.occurrences < 3000) for line in boilerplate)
    assert all(line.sites == line.occurrences for line in boilerplate if line.is_exact)


def test_handles_empty_corpus(no_docs):
    assert remove_boilerplate(no_docs).collect() == []


def test_boilerplate_removal_query_matches_sql(spark, data_dir):
    cleaned_df = queries.texts_without_boilerplate(spark, data_dir)
    assert_matches_sql(cleaned_df, sql.TEXTS_WITHOUT_BOILERPLATE, data_dir)
