"""Training rows for tree models, and what a job does when there are none."""

import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.names import column
from millrace.functions.numbers import is_finite
from millrace.ml.features import feature_array
from millrace.operators.cleaning import require_columns
from millrace.operators.copies import ROW_KEY, checkpoint_with_row_key

log = logging.getLogger(__name__)

VECTOR_COLUMN = "_feature_vector"

Query = Callable[[SparkSession, str], DataFrame]


class NoTrainingRows(ValueError):
    """No row has a label to learn from, so there is no model."""


def to_labelled_arrays(
    rows: DataFrame, label: str, features: Sequence[str], key: Sequence[str] | None
) -> DataFrame:
    """``row_key``, ``label`` and the ``features`` array of the rows that have a label.

    Rows that come from ``arrange`` are used as they lie. Others are arranged first, by ``key`` if given.
    """
    require_columns(rows, [label, *features])
    if label in features:
        raise ValueError(f"the label {label} cannot also be a feature")
    labelled = rows.where(is_finite(label))
    if ROW_KEY not in rows.columns:
        needed = dict.fromkeys([*(key or ()), label, *features])
        labelled, _ = checkpoint_with_row_key(
            labelled.select(*map(column, needed)), key
        )
    return labelled.select(
        ROW_KEY, column(label).cast("double").alias("label"), feature_array(features)
    )


def to_labelled_vectors(
    rows: DataFrame, label: str, features: Sequence[str], key: Sequence[str] | None
) -> DataFrame:
    """:func:`labelled_arrays` with the features as a vector, for Spark ML."""
    examples = to_labelled_arrays(rows, label, features, key)
    return examples.select(
        ROW_KEY, "label", array_to_vector(column("features")).alias(VECTOR_COLUMN)
    )


def empty_if_no_training_rows(schema: str) -> Callable[[Query], Query]:
    """Let a query that reports on a model return no rows, with these columns, if nothing trains."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRows as error:
                log.warning("%s has no rows: %s", query.__name__, error)
                return spark.createDataFrame([], schema)

        return run

    return decorate
