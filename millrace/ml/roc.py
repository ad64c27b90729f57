"""Exact ROC curves that use every distinct probability as a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.scratch import materialize

_NUM_BUCKETS = 1024


def with_roc(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prob_col: str
) -> DataFrame:
    """Add per-group ROC metrics, using each row's probability as an inclusive classification threshold.

    Adds ``true_positive_rate``, ``false_positive_rate``, ``precision_rate`` and the group's ``auc``: the
    probability that a positive outscores a negative, with ties counting half. A zero denominator gives null.

    Rows are first counted per threshold. Cumulative sums are then computed within and across narrow
    probability buckets, so no window partition holds an entire group. ``df`` is read twice, and the input
    columns must not contain nulls.
    """
    thresholds_df = materialize(
        df.groupBy(*group_cols, prob_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("band", F.floor(F.col(prob_col) * _NUM_BUCKETS))
    )
    group_window = Window.partitionBy(*group_cols)
    count_cols = ("positives", "negatives")
    buckets_df = (
        thresholds_df.groupBy(*group_cols, "band")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group_cols,
            "band",
            *(
                _exclusive_cumsum_desc(name, group_window, "band").alias(
                    f"higher_{name}"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"all_{name}")
                for name in count_cols
            ),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "band")
    tp, fp = (
        F.col(f"higher_{name}")
        + _exclusive_cumsum_desc(name, bucket_window, prob_col)
        + F.col(name)
        for name in count_cols
    )
    curve_df = materialize(
        size_aware_lookup_join(thresholds_df, buckets_df, [*group_cols, "band"]).select(
            *group_cols,
            prob_col,
            F.try_divide(tp, "all_positives").alias("true_positive_rate"),
            F.try_divide(fp, "all_negatives").alias("false_positive_rate"),
            (tp / (tp + fp)).alias("precision_rate"),
            (
                F.col("negatives").cast("decimal(18)") * (2 * tp - F.col("positives"))
            ).alias("half_wins"),
            (F.col("all_negatives").cast("double") * F.col("all_positives")).alias(
                "pairs"
            ),
        )
    )
    auc = F.try_divide(F.sum("half_wins").cast("double"), 2 * F.max("pairs"))
    metrics_df = size_aware_lookup_join(
        curve_df.drop("half_wins", "pairs"),
        curve_df.groupBy(*group_cols).agg(auc.alias("auc")),
        group_cols,
    )
    metric_cols = [
        name for name in metrics_df.columns if name not in (*group_cols, prob_col)
    ]
    return size_aware_lookup_join(df, metrics_df, [*group_cols, prob_col]).select(
        *df.columns, *metric_cols
    )


def _exclusive_cumsum_desc(
    value_col: str, window: WindowSpec, order_col: str
) -> Column:
    return F.sum(value_col).over(window.orderBy(F.desc(order_col))) - F.col(value_col)
