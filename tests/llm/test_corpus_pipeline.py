"""End-to-end tests of the corpus pipeline, from documents to token files. Insults and benchmark items are synthetic."""

import json
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from millrace.llm.token_store import TokenStore
from millrace.sources.tables import read_table, table_path
from millrace.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_same_rows
from tests.test_lost_executors import losing_shuffle_output

TOXIC = range(200, 240)
COPIES = range(240, 250)
LEAKS = range(250, 253)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write 200 clean documents plus toxic, duplicate and contaminated ones. The last ten toxic ones are unlabeled."""
    benchmark_text = generate_text(999, 30)
    texts = [
        generate_text(10 + doc_id, 1500 if doc_id == 0 else 80) for doc_id in range(200)
    ]
    texts += [f"{generate_text(10 + doc_id)} nitwit and dunce" for doc_id in TOXIC]
    texts += [texts[0] + " again" * (doc_id % 2) for doc_id in COPIES]
    texts += [f"{generate_text(10 + doc_id)} {benchmark_text}" for doc_id in LEAKS]
    rows = [(doc_id, text, f"site {doc_id % 4}") for doc_id, text in enumerate(texts)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(230)]
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    make_corpus_df(spark, rows + EDGE_CASE_ROWS).write.parquet(
        table_path(input_dir, "documents")
    )
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        table_path(input_dir, "labels")
    )
    spark.createDataFrame([(1, benchmark_text)], ["item_id", "text"]).write.parquet(
        table_path(input_dir, "benchmark")
    )
    return input_dir


@pytest.fixture(scope="module")
def results(spark, tables):
    """Return the input documents followed by the output of each stage."""
    stage_dfs = [read_table(spark, tables, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables)))
    return stage_dfs


def test_each_stage_removes_only_expected_documents(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, encoded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in results
    )
    assert raw - non_toxic == Counter(TOXIC)
    assert non_toxic - deduplicated == Counter([*COPIES, -2, -1, None, 9003])
    assert deduplicated - decontaminated == Counter(LEAKS)
    assert decontaminated != mixed <= decontaminated + decontaminated
    assert encoded == mixed
    rows = results[-1].orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_output_is_unchanged_after_shuffle_output_loss(
    spark, tables, results, tmp_path, capsys
):
    with losing_shuffle_output(spark):
        corpus_pipeline.main([tables, str(tmp_path)])
    assert json.loads(capsys.readouterr().out)["documents"] == results[-1].count()
    assert_same_rows(TokenStore(spark, str(tmp_path)).checksums(), results[-1])


def test_all_stages_handle_invalid_utf8(spark, tables):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(x'6f6e6520ff2074776f') AS text", "'a' AS source"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert materialize(stage(spark, docs, tables)).count() > 0


def test_all_stages_handle_empty_corpus(spark, tables, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert materialize(stage(spark, no_docs, tables)).count() == 0
