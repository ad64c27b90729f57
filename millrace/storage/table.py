"""A Parquet table with exactly-once appends and upserts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.commits import Commit, CommitLog, new_folder_name
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, scratch_scope

LEDGER_SCHEMA = "file_path string, status string"
_SEGMENT_COLUMN = "stored_segment"
_KEY_RANGES = 64


class StoredTable:
    """A merge-on-read table. Each write adds one Parquet folder, so cost scales with the change, not the table.

    With a ``key``, rows from a later write supersede all earlier rows with the same key at read
    time; key values must not be null. Without a key, writes are appended. Once there are more than
    ``max_upserts`` folders, the small ones are compacted. With ``sort_by``, an integer key column, files
    are range-partitioned on that column so that key lookups can skip unrelated row groups.

    A write can record the input files, micro-batch ID or delivery that it covers. These are committed
    atomically with the rows, which lets a restarted job tell what has already been loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        max_upserts: int = 32,
    ):
        if sort_by and sort_by not in key:
            raise ValueError(f"{sort_by} is not part of the key")
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._partition_by = list(partition_by)
        self._sort_by = sort_by
        self._max_upserts = max_upserts
        self.path = self._log.root
        self.key = list(key)

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._log.latest().last_batch

    def last_delivery(self) -> str | None:
        """Return the delivery recorded by the latest write, if any."""
        return self._log.latest().last_delivery

    def ledger(self) -> DataFrame:
        """Return the ``file_path`` and ``status`` of every input file recorded by a write."""
        paths = [f"{self.path}/{folder}" for folder in self._log.latest().ledgers]
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        commit = self._log.latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._resolve(commit, commit.folders)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the given keys. Intended for tables with few rows per key."""
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(_commit_number().desc())
        )
        ranked_df = self._versions_of(keys_df).withColumn(_SEGMENT_COLUMN, version_rank)
        return ranked_df.where(F.col(_SEGMENT_COLUMN) == 1).drop(_SEGMENT_COLUMN)

    def known_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct keys from ``keys_df`` that exist in the table."""
        return self._versions_of(keys_df).select(self.key).distinct()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and clear its ledger of processed files."""
        parent = self._log.latest()
        folders = [self._write_rows(parent, rows)]
        schema = rows.schema.jsonValue()
        self._log.commit(
            parent, folders=folders, ledgers=[], schema=schema, last_delivery=None
        )

    def write(
        self,
        rows: DataFrame,
        files_df: DataFrame | None = None,
        batch_id: int | None = None,
        delivery: str | None = None,
    ) -> None:
        """Upsert ``rows`` by the table's key, or append them if it has none."""
        parent = self._log.latest()
        if parent.schema:
            expected_schema = StructType.fromJson(parent.schema).simpleString()
            if rows.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"{self.path} holds {expected_schema}, not {rows.schema.simpleString()}"
                )
        folders = [*parent.folders, self._write_rows(parent, rows)]
        ledgers = [] if files_df is None else [self._write_ledger(parent, files_df)]
        self._log.commit(
            parent,
            folders=folders,
            ledgers=parent.ledgers + ledgers,
            schema=rows.schema.jsonValue(),
            last_batch=parent.last_batch if batch_id is None else batch_id,
            last_delivery=delivery,
        )
        if len(folders) > self._max_upserts:
            self.compact()

    def fold(
        self,
        partial_df: DataFrame,
        merge_exprs: Mapping[str, Column],
        files_df: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Merge partial aggregates (one row per key) with the stored aggregates and upsert the result.

        ``merge_exprs`` maps each non-key column to the aggregate expression that merges it.
        """
        with scratch_scope(self._spark):
            self.write(
                self._folded(partial_df, merge_exprs) if self.exists() else partial_df,
                files_df,
                batch_id,
            )

    def compact(self) -> None:
        """Merge the latest folders into one, including an older folder once newer ones total a quarter of its size."""
        parent = self._log.latest()
        root = Folder(self._spark, self.path)
        sizes = list(map(root.size_of, parent.folders))
        start_index = 0
        while (
            start_index < len(sizes) - 2
            and sum(sizes[start_index + 1 :]) < sizes[start_index] / 4
        ):
            start_index += 1
        with scratch_scope(self._spark):
            compacted_folder = self._write_rows(
                parent, self._resolve(parent, parent.folders[start_index:])
            )
        ledgers = [self._write_ledger(parent, self.ledger())] if parent.ledgers else []
        self._log.commit(
            parent,
            folders=[*parent.folders[:start_index], compacted_folder],
            ledgers=ledgers,
        )

    def _folded(
        self, partial_df: DataFrame, merge_exprs: Mapping[str, Column]
    ) -> DataFrame:
        partial_df = materialize(partial_df)
        return (
            self.rows_of(partial_df)
            .unionByName(partial_df)
            .groupBy(*self.key)
            .agg(*(expr.alias(name) for name, expr in merge_exprs.items()))
            .select(partial_df.columns)
        )

    def _versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return current and superseded rows for the given keys. A small key set avoids shuffling the table."""
        commit = self._log.latest()
        stored_df = self._scan(commit, commit.folders)
        if self._sort_by:
            stored_df = stored_df.where(_key_range_filter(keys_df, self._sort_by))
        return size_aware_lookup_join(
            stored_df, keys_df.select(self.key), self.key, "left_semi"
        )

    def _resolve(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, dropping rows that are superseded by a later folder in the list."""
        base_folder, *upsert_folders = folders
        if not (self.key and upsert_folders):
            return self._scan(commit, folders).drop(_SEGMENT_COLUMN)
        updates_df = self._scan(commit, upsert_folders)
        latest_df = updates_df.groupBy(*self.key).agg(
            F.max(_commit_number()).alias("_commit")
        )
        unchanged_df = size_aware_lookup_join(
            self._scan(commit, [base_folder]), latest_df, self.key, "left_anti"
        )
        if len(upsert_folders) > 1:
            versioned_df = updates_df.withColumn("_commit", _commit_number())
            updates_df = size_aware_lookup_join(
                versioned_df, latest_df, latest_df.columns, "left_semi"
            ).drop("_commit")
        return unchanged_df.unionByName(updates_df).select(
            StructType.fromJson(commit.schema).names
        )

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(_SEGMENT_COLUMN, "string")
        reader = self._spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _write_rows(self, parent: Commit, rows: DataFrame) -> str:
        folder = f"data/{_SEGMENT_COLUMN}={new_folder_name(parent)}"
        for key_col in self.key:
            rows = rows.where(
                F.col(key_col).isNotNull()
                | F.raise_error(f"the key column {key_col} holds a null")
            )
        if self._sort_by:
            sort_cols = dict.fromkeys([*self._partition_by, self._sort_by, *self.key])
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=self._partition_by or None
        )
        return folder

    def _write_ledger(self, parent: Commit, files_df: DataFrame) -> str:
        folder = f"ledger/{new_folder_name(parent)}"
        files_df.select("file_path", "status").write.parquet(f"{self.path}/{folder}")
        return folder


def _commit_number() -> Column:
    return F.substring_index(_SEGMENT_COLUMN, "-", 1).cast("bigint")


def _key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a filter covering all values of an integer key, using several ranges so an outlier cannot widen the rest."""
    bounds = F.min(key_col), F.max(key_col)
    min_key, max_key = keys_df.agg(*bounds).first()
    if min_key is None:
        return F.lit(False)
    bucket_width = (max_key - min_key) // _KEY_RANGES + 1
    ranges = (
        keys_df.groupBy(F.floor(F.col(key_col) / bucket_width)).agg(*bounds).collect()
    )
    return reduce(
        or_,
        (F.col(key_col).between(lower, upper) for _, lower, upper in sorted(ranges)),
    )
