from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from millrace.storage.commits import (
    CommitLog,
    publish_table,
    resolve_published_path,
    publishing,
)
from millrace.storage.scratch import (
    checkpoint_root,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from millrace.storage.table import StoredTable
from tests.support import assert_same_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value bigint")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, row_count = materialize_with_count(spark.range(5))
    assert row_count == 5
    assert all(
        checkpoint_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialize_with_count(spark.range(5).where("false"))[1] == 0


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_write_preserves_published_output(spark, tmp_path):
    def fail_before_commit():
        with pytest.raises(InterruptedError), publishing(spark, tmp_path) as output_dir:
            spark.range(9).write.parquet(output_dir)
            raise InterruptedError

    fail_before_commit()
    with pytest.raises(FileNotFoundError):
        resolve_published_path(spark, tmp_path)
    publish_table(spark.range(2), tmp_path)
    fail_before_commit()
    assert spark.read.parquet(resolve_published_path(spark, tmp_path)).count() == 2
    publish_table(spark.range(3), tmp_path)
    assert spark.read.parquet(resolve_published_path(spark, tmp_path)).count() == 3
    assert len(CommitLog(spark, tmp_path).unused_folders()) == 3


def test_commit_log_finds_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    for commit_number in range(10):
        parent = commit_log.latest()
        assert parent.number == commit_number
        commit_log.commit(parent)
    with pytest.raises(FileExistsError):
        commit_log.commit(parent)


def test_upserts_replace_all_rows_for_key_and_survive_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["key"], max_upserts=3)
    ledger_df = spark.createDataFrame([("a.log", "applied")], ["file_path", "status"])
    table.replace(make_key_value_df(spark, (1, 1), (1, 2), (2, 1), (3, 1), (3, 1)))
    snapshot_df = table.read()
    table.write(make_key_value_df(spark, (1, 5), (4, 5)), ledger_df, batch_id=0)
    table.write(make_key_value_df(spark, (4, 6), (4, None)))
    assert_same_rows(table.read(), [(1, 5), (2, 1), (3, 1), (3, 1), (4, 6), (4, None)])
    table.write(make_key_value_df(spark, (3, 7)))
    assert len(CommitLog(spark, tmp_path).latest().folders) == 1
    assert_same_rows(table.read(), [(1, 5), (2, 1), (3, 7), (4, 6), (4, None)])
    assert_same_rows(table.ledger(), ledger_df)
    assert (table.last_batch(), snapshot_df.count()) == (0, 5)


def test_fold_aggregates_new_rows_with_stored_values(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["key"])
    for rows in ([(1, 1), (2, 1), (3, 1)], [], [(1, 10), (3, 10), (4, 10)]):
        table.fold(make_key_value_df(spark, *rows), {"value": F.sum("value")})
    assert_same_rows(table.read(), [(1, 11), (2, 1), (3, 11), (4, 10)])
    with pytest.raises(ValueError, match="holds struct"):
        table.write(spark.range(1))
    with pytest.raises(Exception, match="key column key holds a null"):
        table.write(make_key_value_df(spark, (None, 1)))
    assert table.read().count() == 4


def test_compacts_small_upserts_without_rewriting_large_table(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["key"], max_upserts=2)
    table.replace(spark.range(50_000).selectExpr("int(id) AS key", "id AS value"))
    (base_dir,) = CommitLog(spark, tmp_path).latest().folders
    table.write(make_key_value_df(spark, (1, -1), (2, -1)))
    table.write(make_key_value_df(spark, (2, -2)))
    data_dirs = CommitLog(spark, tmp_path).latest().folders
    assert (data_dirs[0], len(data_dirs)) == (base_dir, 2)
    assert_same_rows(table.read().where("key < 3"), [(0, 0), (1, -1), (2, -2)])


def test_compacts_appends_and_ledgers(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by=["key"], max_upserts=2)
    for i in range(5):
        ledger_df = spark.createDataFrame([(str(i), "loaded")], ["file_path", "status"])
        table.write(make_key_value_df(spark, (1, i), (2, 0)), ledger_df)
        latest_commit = CommitLog(spark, tmp_path).latest()
        assert max(len(latest_commit.folders), len(latest_commit.ledgers)) <= 2
    assert_same_rows(table.read(), [(1, i) for i in range(5)] + [(2, 0)] * 5)
    assert table.ledger().count() == 5


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(unscoped_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert materialize(unscoped_df).count() == 3
