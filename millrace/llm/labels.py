"""Document label utilities: the holdout split and labelled training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.operators.joins import size_aware_lookup_join

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the held-out test fold (one of five). False for a null ID."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ``doc_id`` and ``label`` (from ``label_col``) per document that is not held out.

    Null IDs and labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    is_eligible = (
        F.col("doc_id").isNotNull() & column(label_col).isin(0, 1) & ~is_held_out()
    )
    mean_labels = (
        labels.where(is_eligible)
        .groupBy("doc_id")
        .agg(F.avg(column(label_col)).alias("label"))
    )
    return mean_labels.where(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join with the output of :func:`training_labels` on ``doc_id``, replacing any existing ``label``."""
    return size_aware_lookup_join(
        df.drop("label"), labels.select("doc_id", "label"), ["doc_id"], "inner"
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by the smallest hashes of the unique ``key_col``."""
    scaled_hash = F.shiftrightunsigned(F.xxhash64(column(key_col)), 11) / float(2**53)
    # Without the filter, every partition would send max_rows rows to the final sort.
    return (
        df.where(scaled_hash < (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(scaled_hash)
        .limit(max_rows)
    )
