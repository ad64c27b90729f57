"""Random forests and Spark ML boosted classifiers that train and predict on named columns."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.ml.features import feature_array
from millrace.ml.forest import RandomForest
from millrace.ml.training import VECTOR_COLUMN, NoTrainingRows, to_labelled_vectors
from millrace.operators.cleaning import require_columns
from millrace.operators.split import DEFAULT_SEED
from millrace.storage.commits import resolve_published_path, publishing
from millrace.storage.folder import Folder

__all__ = ["BoostedClassification", "RandomForest", "TreeLearner", "TreeModel"]

# Forests saved in Spark ML's format remain supported for loading and prediction.
_MODEL_TYPES = {
    cls.__name__: cls for cls in (GBTClassificationModel, RandomForestRegressionModel)
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its ordered feature columns."""

    features: Sequence[str]
    ensemble: Model
    train_rows: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame.

        Classifiers also add the ``probability`` of class 1.
        """
        scored_df = self.ensemble.transform(self._with_vector(df)).drop(
            VECTOR_COLUMN, "rawPrediction"
        )
        if isinstance(self.ensemble, GBTClassificationModel):
            return scored_df.withColumn(
                "probability", vector_to_array(F.col("probability"))[1]
            )
        return scored_df

    def staged_predict(self, df: DataFrame) -> DataFrame:
        """Return a classifier's :meth:`predict` output after each boosting round (``round_no``)."""
        if isinstance(self.ensemble, RandomForestRegressionModel):
            raise TypeError("only boosted trees have stages")
        scored_df = self._with_vector(df)
        total = F.lit(0.0)
        stages = []
        for index, (tree, weight) in enumerate(
            zip(self.ensemble.trees, self.ensemble.treeWeights)
        ):
            stage = f"_stage_{index}"
            scored_df = tree.transform(
                scored_df, {tree.featuresCol: VECTOR_COLUMN, tree.predictionCol: stage}
            )
            scored_df = scored_df.withColumn(stage, total + weight * F.col(stage))
            total = F.col(stage)
            stages.append(
                F.struct(F.lit(index + 1).alias("round_no"), total.alias("prediction"))
            )
        staged_df = scored_df.select(
            *map(column, df.columns), F.inline(F.array(*stages))
        )
        margin = F.col("prediction")
        return staged_df.withColumns(
            {
                "probability": 1 / (1 + F.exp(-2 * margin)),
                "prediction": (margin > 0).cast("double"),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "type": type(self.ensemble).__name__,
            "features": list(self.features),
            "train_rows": self.train_rows,
        }
        with publishing(spark, path) as folder:
            self.ensemble.save(f"{folder}/ensemble")
            Folder(spark, folder).create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        folder = resolve_published_path(spark, path)
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        ensemble = _MODEL_TYPES[metadata["type"]].load(f"{folder}/ensemble")
        return cls(metadata["features"], ensemble, metadata["train_rows"])

    def _with_vector(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        return df.withColumn(
            VECTOR_COLUMN, array_to_vector(feature_array(self.features))
        )


class TreeLearner:
    """Base class for tree learners. Fitted models do not depend on row order or file layout."""

    def fit(
        self,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        key_cols: Sequence[str] | None = None,
    ) -> TreeModel:
        """Fit a model on the labelled rows, or raise ``NoTrainingRows`` if there are none.

        Missing features are treated as -1. Pass a unique key as ``key_cols`` to skip counting duplicates.
        """
        train_df = to_labelled_vectors(df, label, features, key_cols)
        if not (count := train_df.count()):
            raise NoTrainingRows(f"no row has a finite {label}")
        return TreeModel(
            list(features),
            self._estimator().setFeaturesCol(VECTOR_COLUMN).fit(train_df),
            count,
        )

    def _estimator(self) -> Estimator:
        raise NotImplementedError


@dataclass(frozen=True)
class BoostedClassification(TreeLearner):
    """Gradient boosting with logistic loss for binary (0/1) labels."""

    rounds: int = 10
    depth: int = 4
    learning_rate: float = 0.1
    min_leaf_share: float = 0.002
    bins: int = 32
    seed: int = DEFAULT_SEED

    def _estimator(self) -> Estimator:
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.min_leaf_share,
            maxBins=self.bins,
            seed=self.seed,
        )
