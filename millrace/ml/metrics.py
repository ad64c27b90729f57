"""Evaluation metrics as aggregate expressions, so one pass computes several metrics for any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column


def squared_error(
    label: ColumnOrName, prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the per-row squared error."""
    return F.pow(column(prediction).cast("double") - column(label), 2)


def rmse(label: ColumnOrName, prediction: ColumnOrName = "prediction") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def r2_score(label: ColumnOrName, prediction: ColumnOrName = "prediction") -> Column:
    """Return R-squared (1 - MSE / population variance of the labels), or null if all labels are equal."""
    scored_label = F.when(column(prediction).isNotNull(), column(label))
    unexplained_fraction = F.try_divide(
        F.avg(squared_error(label, prediction)), F.var_pop(scored_label)
    )
    return F.when(F.min(scored_label) < F.max(scored_label), 1 - unexplained_fraction)


def error_count(label: ColumnOrName, prediction: ColumnOrName = "prediction") -> Column:
    """Return the number of misclassified rows."""
    return F.count_if(column(prediction) != column(label))


def error_rate(label: ColumnOrName, prediction: ColumnOrName = "prediction") -> Column:
    """Return the fraction of misclassified rows, or null if there are no rows."""
    return F.try_divide(error_count(label, prediction), F.count("*"))
