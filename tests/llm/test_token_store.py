"""Tests that token files store the exact tokenizer output and that their ORC metadata enables data skipping."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.token_store import TokenStore
from millrace.llm.tokenization import Encoder
from millrace.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, settings

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\x00\x01aAJΣİ1.'ś̌中😀",
    "<|endoftext|>",
    "'re",
    "the",
]


def expected_checksums(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))

    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        )

    rows = sorted(rows, key=sort_key)
    encoded_docs = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    ]
    return [
        (row[0], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, start in zip(
            rows, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(WORD_BPE.read_text(encoding="utf-8"), 1), Tokenizer.from_file(
        str(WORD_BPE)
    )


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write a token store with one multi-stripe ORC file containing the even document IDs below 40,000."""
    docs = spark.range(20_000).select(
        (F.col("id") * 2).alias("doc_id"), F.md5(F.hex("id")).alias("text")
    )
    output_dir = tmp_path_factory.mktemp("tokens")
    return TokenStore.write(
        docs, str(output_dir), WORD_BPE, 1, shards=1, stripe_bytes=100_000
    )


@trials(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_by_distinct_words_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.by_word
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_special_tokens_can_be_encoded_as_literal_text():
    text = pa.array(["a <|endoftext|>"])
    tokenizer_json = WORD_BPE.read_text(encoding="utf-8")
    assert 49407 in Encoder(tokenizer_json, 1).encode(text)[0].as_py()
    assert (
        49407
        not in Encoder(tokenizer_json, 1, literal_special_tokens=True)
        .encode(text)[0]
        .as_py()
    )


@pytest.mark.parametrize("tokenizer_file", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def test_edge_case_rows_round_trip_in_doc_id_order(odd_docs, tokenizer_file, tmp_path):
    store = TokenStore.write(odd_docs, str(tmp_path), tokenizer_file, 1, shards=4)
    expected = expected_checksums(EDGE_CASE_ROWS, tokenizer_file)
    assert_same_rows(store.checksums(), expected)
    orc_table = pa.concat_tables(
        orc.read_table(path) for path in sorted(tmp_path.rglob("part-*.orc"))
    )
    assert orc_table["doc_id"].to_pylist() == [row[0] for row in expected]


def test_empty_corpus_overwrites_existing_store(odd_docs, no_docs, tmp_path):
    TokenStore.write(odd_docs.where("doc_id < 0"), str(tmp_path), WORD_BPE, 1)
    assert (
        TokenStore.write(no_docs, str(tmp_path), WORD_BPE, 1).checksums().collect()
        == []
    )


def test_token_checksums_query_matches_tokenizer(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.token_checksums(spark, data_dir), expected_checksums(rows, WORD_BPE)
    )


def test_duplicate_rows_are_balanced_across_shards(spark, tmp_path):
    duplicates_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    store = TokenStore.write(duplicates_df, str(tmp_path), WORD_BPE, 1, shards=4)
    assert max(shard.documents for shard in store.shards().collect()) <= 150
    assert sorted(row.start for row in store.read().collect()) == list(range(0, 800, 2))


def test_files_have_run_length_encoding_row_indexes_and_bloom_filters(spark, striped):
    (path,) = Path(striped.folder).rglob("part-*.orc")
    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    hadoop = spark._jvm.org.apache.hadoop
    options = orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_cls.createReader(hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumnsList()[-1].getKind().name() == "DIRECT_V2"


def test_stripes_of_single_file_are_read_in_parallel(spark, striped):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_counts = (
            striped.read().groupBy(F.spark_partition_id()).count().collect()
        )
    assert len(partition_counts) > 2
    assert sum(row["count"] for row in partition_counts) == 20_000


def test_doc_id_lookup_skips_non_matching_row_groups(striped):
    def count_scanned_rows(doc_ids):
        result_df = striped.read(doc_ids)
        assert [row.doc_id for row in result_df.collect()] == [
            doc_id for doc_id in doc_ids if doc_id % 2 == 0
        ]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with settings(striped.spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_rows([12_346]) == 1000
        # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows([12_345]) == 0
