"""Incrementally loaded archive of conformed trips, partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.trips.features import PICKUP
from millrace.sources.text import Source, TextFiles, open_files
from millrace.sources.trips import read_conformed_trips
from millrace.storage.table import StoredTable


class TripArchive:
    """Trip table that commits its rows and file ledger atomically.

    An interrupted load never loses or duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path, partition_by=["pickup_month"])

    def load(self, source: Source, max_files: int | None = None) -> None:
        """Load unprocessed files, limited to the first ``max_files`` if given.

        Trips are partitioned by pickup month, regardless of the source file name. Each task writes
        the rows it reads without a shuffle, so a large month is spread across many tasks.
        """
        files = open_files(self._spark, source)
        for batch in files.new_batches(self._table.ledger(), max_files):
            self._store(batch)
        if not self._table.exists():
            self._store(files.where(F.lit(False)))

    def read(self) -> DataFrame:
        """Return the trips with their ``file_path``. Filtering on ``pickup_month`` prunes partitions."""
        return self._table.read()

    def files(self) -> DataFrame:
        """Return every processed file with its ``status``, either ``loaded`` or ``rejected``."""
        return self._table.ledger()

    def contents(self) -> DataFrame:
        """Return the trip count and pickup time range per source file and month."""
        return (
            self.read()
            .groupBy("file_path", "pickup_month")
            .agg(
                F.count("*").alias("trip_count"),
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
            )
        )

    def _store(self, batch: TextFiles) -> None:
        trips = read_conformed_trips(batch, keep=["file_path"])
        month = F.coalesce(
            F.col(PICKUP).cast("date").cast("string").substr(1, 7), F.lit("unknown")
        )
        loaded_files = trips.accepted.withColumn("status", F.lit("loaded"))
        file_statuses = batch.paths.join(loaded_files, "file_path", "left").fillna(
            "rejected"
        )
        self._table.write(trips.rows.withColumn("pickup_month", month), file_statuses)
