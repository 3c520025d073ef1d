"""Persistence of fitted model parameters, with one numbered JSON file per version."""

import json
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import SparkSession

from hypsomap.runtime.storage import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, path: str, model: object) -> None:
    """Save a model dataclass as the next version under ``path``."""
    folder = Folder(spark, path)
    next_version = (
        int(max(_list_versions(folder), default="0.json").removesuffix(".json")) + 1
    )
    folder.publish(
        f"{next_version:06d}.json", json.dumps(asdict(model), indent=2).encode()
    )


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load the latest model version saved under ``path``."""
    folder = Folder(spark, path)
    if not (versions := _list_versions(folder)):
        raise FileNotFoundError(f"no model has been saved at {path}")
    return model_class(**json.loads(folder.read(max(versions))))


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.endswith(".json")]
