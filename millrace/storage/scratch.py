"""Intermediate tables stored in the shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.storage.folder import Folder

_scratch_by_application: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike :func:`materialize`, this preserves partitioning and row order."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def report_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default path for a report. It is not deleted on application exit."""
    return f"{checkpoint_root(spark)}/reports/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate across iterations."""
    with Folder(spark, _scratch_folder(spark)).workspace() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet, and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. It also enables downstream column pruning and gives the
    planner the table's actual size when it chooses a join strategy. To retain a table after
    a :func:`scratch_scope` exits, pass a ``scratch_path`` obtained before entering the scope.
    """
    path = path or scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


def _scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        root = Folder(spark, checkpoint_root(spark))
        _scratch_by_application[app_id] = root.create_temporary("millrace")
    return _scope.get() or _scratch_by_application[app_id]
