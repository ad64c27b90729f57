import math
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import cleaning, joins, split, udf
from millrace.operators.copies import number_duplicates
from millrace.operators.encoding import (
    MAX_INLINE_LENGTH,
    MAX_INLINE_VALUES,
    CategoryDictionary,
)
from millrace.operators.profile import null_profile
from millrace.operators.ranking import number_rows
from tests.support import assert_same_rows, executed_plan, settings


def test_outlier_bounds_and_expressions_agree_and_drop_missing_values(spark):
    df = spark.createDataFrame(
        [(0.0,), (1.0,), (500.0,), (None,), (math.nan,)], "fare double"
    )
    assert_same_rows(cleaning.filter_outliers(df, {"fare": (0, 500)}), [(1.0,)])
    assert_same_rows(cleaning.filter_outliers(df, "fare > 0 and fare < 500"), [(1.0,)])
    assert_same_rows(cleaning.filter_outliers(df, "fare > 0"), [(1.0,), (500.0,)])


def test_null_filling_and_profiling_accept_dotted_column_names(spark):
    df = spark.createDataFrame(
        [(None, math.nan, None)], "`id.p` bigint, `a b` float, d date"
    )
    assert_same_rows(cleaning.fill_numeric_nulls(df), [(-1, -1.0, None)])
    filled = cleaning.fill_constants(df, {"id.p": 7, "a b": 2, "d": date(1970, 1, 1)})
    assert filled.dtypes == df.dtypes
    assert_same_rows(filled, [(7, 2.0, date(1970, 1, 1))])
    assert_same_rows(null_profile(df), [(name, 1, 1) for name in df.columns])


def test_conform_schema_casts_strings_and_rejects_missing_or_duplicate_columns(spark):
    df = spark.createDataFrame(
        [("2016-01-01 00:00:00", "n/a", 2**40)], [" When", "FARE ", "n"]
    )
    target_schema = {"fare": "float", "n": "int", "time": "timestamp_ntz"}
    conformed = cleaning.conform_schema(df, target_schema, {"when": "time"})
    assert conformed.dtypes == list(target_schema.items())
    assert_same_rows(conformed, [(-1.0, -1, datetime(2016, 1, 1))])
    with pytest.raises(ValueError, match="lacks the columns \\['time'\\]"):
        cleaning.conform_schema(df, target_schema)
    with pytest.raises(ValueError, match="several columns"):
        cleaning.normalize_headers(df, {"when": "n"})


def test_table_is_broadcast_only_within_size_limit(spark):
    left, right = spark.range(100), spark.range(50)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in executed_plan(
            left.join(joins.broadcast_if_small(right), "id")
        )
        assert "Broadcast" not in executed_plan(
            left.join(joins.broadcast_if_small(right, 99), "id")
        )


def test_row_numbers_continue_across_range_partitions(spark):
    df = spark.range(1000).selectExpr(
        "IF(id % 10 = 0, 'a', 'b') AS side", "-id AS value"
    )
    expected = number_rows(df, "side", ["value"], "rank")
    assert_same_rows(
        number_rows(df, "side", ["value"], "rank", rows_per_task=90), expected
    )


def test_columns_too_large_to_inline_are_encoded_by_join(spark, tmp_path):
    count = MAX_INLINE_VALUES + 1
    long_value = "z" * (MAX_INLINE_LENGTH + 1)
    train_rows = [
        (f"{n:04d}", long_value if n else "y", "ba"[n % 2], None) for n in range(count)
    ]
    schema = "many string, long string, few string, none string"
    CategoryDictionary.fit(spark.createDataFrame(train_rows, schema)).save(tmp_path)
    test_df = spark.createDataFrame([train_rows[-1], ("new",) * 4, (None,) * 4], schema)
    encoded = CategoryDictionary.load(spark, tmp_path).encode(test_df)
    assert encoded.dtypes == [(name, "int") for name in test_df.columns]
    assert_same_rows(encoded, [(count - 1, 1, 1, -1), (-1,) * 4, (-1,) * 4])


def test_duplicate_rows_are_balanced_across_partitions(spark):
    df = spark.range(400_000).selectExpr("IF(id % 2 = 0, NULL, id) AS value")
    numbered, count = number_duplicates(df)
    assert count == numbered.distinct().count() == 400_000
    partition_sizes = [
        row[1] for row in numbered.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 4
    assert max(partition_sizes) < 1.5 * count / len(partition_sizes)


@hypothesis_settings(max_examples=6, deadline=None, database=None)
@given(st.integers(0, 30_000), st.integers(0, 100), st.integers(0, 2**40))
def test_exact_split_has_exact_size_and_ignores_partitioning(
    spark, size, percent, seed
):
    result = split.split_exact(spark.range(size), ["id"], percent / 100, seed)
    split_by_id = dict(result.rows.collect())
    assert len(split_by_id) == size == result.train_rows + result.test_rows
    assert (
        Counter(split_by_id.values())["train"]
        == result.train_rows
        == size * percent // 100
    )
    shuffled = split.split_exact(
        spark.range(size).repartition(3), ["id"], percent / 100, seed
    )
    assert dict(shuffled.rows.collect()) == split_by_id


def test_exact_split_converges_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(split, "_MAX_CANDIDATES", 1)
    df = split.split_exact(spark.range(3_000_001), ["id"]).rows
    assert split.get_training_rows(df).count() == 2_250_000


def test_exact_split_without_key_divides_duplicates_proportionally(spark):
    df = spark.range(8000).selectExpr("id % 2 AS value")
    train_counts = dict(
        split.get_training_rows(split.split_exact(df).rows)
        .groupBy("value")
        .count()
        .collect()
    )
    assert sum(train_counts.values()) == 6000
    assert abs(train_counts[0] - 3000) < 2.5 * math.sqrt(4000)
    with pytest.raises(ValueError, match="unique key"):
        split.split_exact(df, ["value"])


def test_bernoulli_split_is_stable_as_data_grows_and_depends_on_seed(spark):
    def assign_splits(size, seed):
        return dict(
            split.split_bernoulli(spark.range(size), ["id"], 0.7, seed).collect()
        )

    small = assign_splits(1000, 1)
    large = assign_splits(10_000, 1)
    assert small.items() <= large.items()
    assert abs(Counter(large.values())["train"] - 7000) < 250
    assert assign_splits(1000, 2) != small


def test_elementwise_and_row_udfs(spark):
    df = spark.createDataFrame(
        [(2**60 + 1, "a"), (None, "b")], "`n.1` bigint, s string"
    ).coalesce(1)
    for vectorized in (False, True):
        doubled = udf.apply_elementwise("n.1", lambda n: n * 2, "bigint", vectorized)
        assert_same_rows(df.select(doubled), [(2**61 + 2,), (None,)])

    def describe(number, text, mark):
        return {"known": number is not None, "marked": text + mark}

    output_schema = {"known": "boolean", "marked": "string"}
    result = udf.apply_rows(
        df, describe, {"number": "n.1", "text": "s"}, output_schema, {"mark": "!"}
    )
    assert_same_rows(result, [(2**60 + 1, "a", True, "a!"), (None, "b", False, "b!")])


def test_batch_udfs_can_mutate_input_and_return_empty_batches(spark):
    def update_and_filter(batch, min_id, *, value):
        batch.loc[batch["id"] == min_id, "x"] = value
        return batch[batch["id"] >= min_id]

    df = spark.range(0, 5, 1, 8).withColumn("x", F.lit(1.0))
    result = udf.map_batches(
        df, update_and_filter, {"x": "float", "id": "int"}, 3, value=0.5
    )
    assert_same_rows(result, [(0.5, 3), (1.0, 4)])
