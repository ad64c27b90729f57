"""Boosted tree classifier that predicts the probability of a positive twelve-month label."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.ml.trees import BoostedClassification, TreeModel
from millrace.operators.copies import checkpoint_with_row_key
from millrace.operators.encoding import CategoryDictionary
from millrace.operators.split import split_bernoulli, get_training_rows
from millrace.plans.loans.delinquency import LOAN_ID_COL
from millrace.plans.loans.training import LABEL_COL, build_training_table
from millrace.storage.commits import resolve_published_path, publishing


@dataclass(frozen=True)
class DefaultModel:
    """A fitted tree ensemble and the dictionary used to encode its categorical features."""

    trees: TreeModel
    dictionary: CategoryDictionary

    def score(
        self,
        performance_df: DataFrame,
        acquisition_df: DataFrame,
        seller_names_df: DataFrame,
    ) -> DataFrame:
        """Encode new records with the training dictionary and add their predicted ``probability``."""
        table = build_training_table(
            performance_df, acquisition_df, seller_names_df, True, self.dictionary
        )
        return self.trees.predict(table.rows)

    def save(self, spark: SparkSession, path: str) -> None:
        with publishing(spark, path) as model_dir:
            self.trees.save(spark, f"{model_dir}/trees")
            self.dictionary.save(f"{model_dir}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        model_dir = resolve_published_path(spark, path)
        trees = TreeModel.load(spark, f"{model_dir}/trees")
        return cls(trees, CategoryDictionary.load(spark, f"{model_dir}/dictionary"))


def train_default_model(
    performance_df: DataFrame,
    acquisition_df: DataFrame,
    seller_names_df: DataFrame,
    estimator: BoostedClassification = BoostedClassification(),
    train_fraction: float = 0.75,
) -> tuple[DefaultModel, DataFrame]:
    """Fit the model and return it along with the encoded records and their ``split`` column.

    The split is by loan ID because records for the same loan share an outcome, which would
    otherwise leak into the test set.
    """
    table = build_training_table(
        performance_df, acquisition_df, seller_names_df, keep_seller=True
    )
    examples_df, _ = checkpoint_with_row_key(
        split_bernoulli(table.rows, [LOAN_ID_COL], train_fraction)
    )
    trees = estimator.fit(get_training_rows(examples_df), LABEL_COL, table.features)
    return DefaultModel(trees, table.dictionary), examples_df


def compute_loss_curve(model: DefaultModel, examples_df: DataFrame) -> DataFrame:
    """Compute ``error_rate`` and the ``rmse`` of the probabilities per split and boosting round."""
    return (
        model.trees.staged_predict(examples_df)
        .groupBy("round_no", "split")
        .agg(
            F.count("*").alias("row_count"),
            metrics.error_rate(LABEL_COL).alias("error_rate"),
            metrics.rmse(LABEL_COL, "probability").alias("rmse"),
        )
    )
