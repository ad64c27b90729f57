"""ORC storage for a tokenized corpus, sorted by ascending document id.

Each shard is one file covering a range of document ids. ORC compresses token ids with integer run-length
encoding and splits the file into stripes, which Spark reads in parallel. Row indexes and Bloom filters on
``doc_id`` let document lookups skip files, stripes and row groups based on their metadata.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.batches import slice_by_bytes
from millrace.llm.columns import valid_utf8_text
from millrace.llm.tokenization import Encoder
from millrace.operators.joins import broadcast_if_small
from millrace.storage.commits import resolve_published_path, publishing

STRIPE_BYTES = 32 << 20
ROW_INDEX_STRIDE = 1000

_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
_ENCODE_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenStore:
    """The token files most recently published to ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        literal_special_tokens: bool = False,
        shards: int | None = None,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id`` and publish the files to ``folder``.

        If ``literal_special_tokens`` is set, special token strings are encoded as ordinary text.
        If ``shards`` is omitted, the session's shuffle settings determine the file sizes.

        A null or empty text encodes to just ``end_id``, and long texts are never truncated. Every row is
        written: null ids sort last, and rows with the same id are ordered by text hash. Other columns are
        ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, tokens_written = None, 0
            for batch in batches:
                encoder = encoder or Encoder(
                    definition.value, end_id, literal_special_tokens
                )
                for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                    ids = encoder.encode(batch["text"][row_slice])
                    # Arrow's pool would otherwise retain the freed word arrays, several times the text size.
                    pa.default_memory_pool().release_unused()
                    offsets = ids.offsets.to_numpy().astype(np.int64) + tokens_written
                    tokens_written = offsets[-1]
                    yield pa.record_batch(
                        [
                            batch["doc_id"][row_slice],
                            batch["shard"][row_slice],
                            offsets[:-1],
                            np.diff(offsets),
                            ids,
                        ],
                        names=["doc_id", "shard", "offset", "n_tokens", "ids"],
                    )

        tokens_df = _shard_and_sort(docs, shards).mapInArrow(encode, _SCHEMA)
        with publishing(spark, folder) as target:
            tokens_df.write.options(**_orc_options(stripe_bytes)).orc(
                f"{target}/tokens"
            )
            _build_manifest(
                spark.read.schema(_SCHEMA).orc(f"{target}/tokens")
            ).write.parquet(f"{target}/shards")
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        """Return one row per file with its id range, document and token counts, and global token offset."""
        return self.spark.read.parquet(
            f"{resolve_published_path(self.spark, self.folder)}/shards"
        )

    def read(self, doc_ids: Iterable[int] | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for all or selected documents."""
        df = self.spark.read.schema(_SCHEMA).orc(
            f"{resolve_published_path(self.spark, self.folder)}/tokens"
        )
        if doc_ids is not None:
            df = df.where(F.col("doc_id").isin(list(doc_ids)))
        return df.join(
            broadcast_if_small(self.shards().select("shard", "start")), "shard"
        ).select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def checksums(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for every document.

        Reads all token ids back and computes their CRC-32 as little-endian uint32 values.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        return self.read().drop("n_tokens").mapInArrow(_compute_checksums, schema)


def _shard_and_sort(docs: DataFrame, shards: int | None) -> DataFrame:
    sort_keys = F.asc_nulls_last("doc_id"), F.col("text_hash")
    # Using the input partition id as the last range key lets even identical rows be split across shards.
    return (
        docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*([shards] if shards else []), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )


def _orc_options(stripe_bytes: int) -> dict[str, object]:
    return {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    shards = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    # The unpartitioned window is cheap because there is only one row per file.
    return shards.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["ids"].offsets.to_numpy().astype(np.int64)
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], np.int64
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["start"], np.diff(offsets), checksums],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )
