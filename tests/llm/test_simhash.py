"""Tests for SimHash fingerprints and their connected components against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import anchors, queries
from millrace.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from millrace.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
)
from tests.support import assert_same_rows


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    fingerprints = [simhash(row[1]) for row in rows]
    groups = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    for row, fingerprint in zip(rows, fingerprints):
        ids = (
            other[0]
            for other, bits in zip(rows, fingerprints)
            if bits in groups[fingerprint] and other[0] is not None
        )
        yield row[0], fingerprint, min(ids, default=None)


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_anchor_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(400):
        bits, flipped = rng.getrandbits(64), rng.sample(
            range(64), distance + rng.choice([0, 0, 1])
        )
        fingerprints |= {
            to_signed_int64(bits),
            to_signed_int64(bits ^ sum(1 << bit for bit in flipped)),
        }
    edges = anchors.find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), distance
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_each_fingerprint_half_has_one_home_anchor(spark):
    fingerprints_df = spark.range(300).select(F.xxhash64("id").alias("fingerprint"))
    counts_df = (
        anchors.assign_to_anchors(fingerprints_df, 4)
        .groupBy("fingerprint")
        .agg(F.count_if("is_home"), F.count("*"))
    )
    assert {tuple(row[1:]) for row in counts_df.collect()} <= {
        (2, 156 + 16),
        (2, 156 + 1),
    }


def test_splitting_skewed_group_into_cells_preserves_components(spark):
    rng = random.Random(0)
    fingerprints = {
        12345 + sum(1 << bit for bit in rng.sample(range(32, 62), 7))
        for _ in range(600)
    }
    fingerprints_df = make_fingerprint_df(spark, fingerprints)
    cell_sizes_df = anchors.cells(fingerprints_df, 4, 64, 128).groupBy("cell").count()
    assert cell_sizes_df.agg(F.max("count")).first()[0] < 300
    edges = anchors.find_near_duplicate_edges(
        fingerprints_df, 4, cell_homes=64, cell_visitors=128
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_edge_count_is_linear_in_group_size(spark):
    fingerprints = range(1 << 9)
    edges = anchors.find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), 4
    ).collect()
    assert (
        len(edges)
        <= 8 * len(fingerprints)
        < len(find_near_duplicate_pairs(fingerprints, 4)) / 30
    )


def test_groups_and_drops_near_duplicates_including_edge_cases(spark):
    original = generate_text(7, 2000)
    rows = [
        *EDGE_CASE_ROWS,
        *((i, f"{original} edit {i}", "web") for i in range(5)),
        (5, original.upper(), ""),
    ]
    docs = make_corpus_df(spark, rows)
    expected = list(expected_groups(rows))
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [
            (doc_id, to_signed_int64(bits), group_id)
            for doc_id, bits, group_id in expected
        ],
    )
    deduped_rows = [rows[i] for i in (0, 4, 5, 6, 7, 9, 10, 11, 12, 13, 18)]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, *["own"] * len(CONFLICTING_COLUMNS)) for row in deduped_rows],
    )


def test_handles_empty_corpus(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in expected_groups(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)
