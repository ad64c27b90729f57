"""Exactly-once streaming sinks.

Each sink stores its checkpoint inside the output folder, so the two stay together. By default a query
processes the available data and stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.storage.table import StoredTable


def append_to_folder(
    stream_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append Parquet files. ``spark.read.parquet(output_path)`` sees only committed micro-batches."""
    return _build_stream_writer(stream_df, output_path, interval).start(
        str(output_path), format="parquet"
    )


def append_to_table(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch after applying ``transform``, which may inspect the batch to choose a plan.

    The batch ID is committed with the rows, so a replayed batch is skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.write(transform(batch_df), batch_id=batch_id)

    return (
        _build_stream_writer(stream_df, table.path, interval)
        .foreachBatch(append_batch)
        .start()
    )


def upsert_into_table(
    agg_df: DataFrame,
    table: StoredTable,
    state_partitions: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a streaming aggregation in Spark's state store and upsert the updated rows.

    This suits low-cardinality keys. Replaying a batch is idempotent because it writes the same values.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.write(updates_df, batch_id=batch_id)

    writer = (
        _build_stream_writer(agg_df, table.path, interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with _temporary_conf(
        agg_df.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions)
    ):
        return writer.start()


def merge_into_table(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_exprs: Mapping[str, Column],
    table: StoredTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge it into the table, which holds all the state.

    This suits unbounded key sets whose state can never be evicted by a watermark. The batch ID
    is committed with the rows, so a replayed batch is skipped.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.fold(aggregate_batch(batch_df), merge_exprs, batch_id=batch_id)

    return (
        _build_stream_writer(stream_df, table.path, interval)
        .foreachBatch(merge_batch)
        .start()
    )


def _build_stream_writer(
    stream_df: DataFrame, output_path: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_path}/_checkpoint"
    ).trigger(**trigger)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Streams copy the config on start, so it is safe to restore afterwards."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
