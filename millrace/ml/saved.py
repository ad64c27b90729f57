"""Load a saved tree model, detecting its type from the stored metadata."""

import json

from pyspark.sql import SparkSession

from millrace.ml.boosting import BoostedTrees
from millrace.ml.forest import Forest
from millrace.ml.trees import TreeModel
from millrace.storage.commits import resolve_published_path
from millrace.storage.folder import Folder

_CUSTOM_MODEL_TYPES = {
    model_cls.__name__: model_cls for model_cls in (BoostedTrees, Forest)
}


def load_model(spark: SparkSession, path: str) -> BoostedTrees | Forest | TreeModel:
    model_type = json.loads(
        Folder(spark, resolve_published_path(spark, path)).read_text("model.json")
    )["type"]
    return _CUSTOM_MODEL_TYPES.get(model_type, TreeModel).load(spark, path)
