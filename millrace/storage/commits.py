"""Atomic writes: Spark writes to a new folder, and a small commit file makes it the current version.

Nothing is overwritten or deleted. A job that fails partway leaves the previous output readable,
and a retry writes to another new folder.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from millrace.storage.folder import Folder


@dataclass(frozen=True)
class Commit:
    """A full snapshot of an output's state. Folder paths are relative to the output root."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    ledgers: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_batch: int = -1
    last_delivery: str | None = None


class CommitLog:
    """A log of consecutively numbered commits for one output. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._log = Folder(spark, f"{self.root}/_commits")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        # A stream can accumulate years of commits, so use binary search instead of listing the log.
        low, high = 0, 1
        while self._log.has(_commit_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._log.has(_commit_file_name(mid)):
                low = mid
            else:
                high = mid
        if not low:
            return Commit()
        return Commit(**json.loads(self._log.read_text(_commit_file_name(low))))

    def commit(self, parent: Commit, **changes) -> None:
        """Write the next commit after ``parent``. Raise ``FileExistsError`` if it already exists."""
        next_commit = replace(parent, number=parent.number + 1, **changes)
        self._log.create_text(
            _commit_file_name(next_commit.number), json.dumps(asdict(next_commit))
        )

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes. They are safe to delete while no job uses the output."""
        latest = self.latest()
        referenced = {*latest.folders, *latest.ledgers}
        return [
            f"{self.root}/{subfolder}/{name}"
            for subfolder in ("data", "ledger")
            for name in Folder(self._spark, f"{self.root}/{subfolder}").names()
            if f"{subfolder}/{name}" not in referenced
        ]


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def new_folder_name(parent: Commit) -> str:
    """Generate a folder name that is unique per write attempt and sorts in commit order."""
    return f"{parent.number + 1:010d}-{uuid.uuid4().hex[:12]}"


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new folder path and commit it as the current output at ``root`` if the block succeeds."""
    commit_log = CommitLog(spark, root)
    parent = commit_log.latest()
    folder = f"data/{new_folder_name(parent)}"
    yield f"{commit_log.root}/{folder}"
    commit_log.commit(parent, folders=[folder])


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
    with publishing(df.sparkSession, root) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish_tables(root: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several tables in one commit, each in a subfolder named after it, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, root) as folder:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def resolve_published_path(spark: SparkSession, root: str) -> str:
    """Return the latest folder published at ``root``, or ``root`` itself if another tool wrote it."""
    commit_log = CommitLog(spark, root)
    if folders := commit_log.latest().folders:
        return f"{commit_log.root}/{folders[0]}"
    if commit_log.unused_folders():
        raise FileNotFoundError(f"no write to {root} has been completed")
    return commit_log.root
