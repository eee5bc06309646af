"""Save and load models. `snapshots` manages each model directory, whose pointer records the slot's artifact type."""

from dataclasses import asdict
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillcast.models.forest import BroadcastForest, forest_from_table
from tillcast.models.linear import LinearModel
from tillcast.models.seasonal import SeasonalModel
from tillcast.schemas import TREE
from tillcast.sources import files
from tillcast.sources.snapshots import (
    commit_pointer,
    read_current_pointer,
    get_next_pointer,
)
from tillcast.sources.tables import read_table, write_table

_PIPELINE_DIR = "pipeline"
_TREES_DIR = "trees"
_JSON_MODEL_TYPES = {"linear.json": LinearModel, "seasonal.json": SeasonalModel}


class Model(Protocol):
    """Interface for models that add a `prediction` column to a DataFrame with event_date and the twelve features."""

    def transform(self, df: DataFrame, /) -> DataFrame: ...


def save_model(
    spark: SparkSession, model: Model, model_dir: str, model_name: str
) -> None:
    """Save a model to `model_dir`, replacing the previous version, which stays loadable until the write commits."""
    pointer = get_next_pointer(spark, model_dir)
    slot_dir = f"{model_dir}/{pointer['slot']}"
    artifact = _write_model_artifact(spark, model, slot_dir)
    commit_pointer(
        spark,
        model_dir,
        pointer
        | {
            "model_type": model_name,
            "path": f"{slot_dir}/{artifact}",
            "content": artifact,
        },
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`, an externally saved Spark ML pipeline, or a standalone tree table."""
    if pointer := read_current_pointer(spark, path):
        artifact = pointer["content"]
        path = f"{path}/{pointer['slot']}/{artifact}"
    elif files.exists(spark, path) and not files.exists(
        spark, f"{path}/{get_next_pointer(spark, path)['slot']}"
    ):
        artifact = (
            _PIPELINE_DIR if files.exists(spark, f"{path}/stages") else _TREES_DIR
        )
    else:
        raise FileNotFoundError(f"No model at {path}")
    if artifact == _PIPELINE_DIR:
        return PipelineModel.load(path)
    if artifact == _TREES_DIR:
        return forest_from_table(read_table(spark, path, TREE))
    return _JSON_MODEL_TYPES[artifact](**files.read_json(spark, path))


def _write_model_artifact(spark: SparkSession, model: Model, slot_dir: str) -> str:
    if isinstance(model, PipelineModel):
        model.write().overwrite().save(f"{slot_dir}/{_PIPELINE_DIR}")
        return _PIPELINE_DIR
    for filename, model_type in _JSON_MODEL_TYPES.items():
        if isinstance(model, model_type):
            files.write_json(spark, f"{slot_dir}/{filename}", asdict(model))
            return filename
    if isinstance(model, BroadcastForest):
        write_table(model.trees, f"{slot_dir}/{_TREES_DIR}")
        return _TREES_DIR
    raise TypeError(f"Cannot save a {type(model).__name__}")
