"""Versioned model storage. Each save writes a new folder and is published only once complete."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from creditweir.sources.folders import Folder

_POINTER_GLOB = "_saved-*"


class ModelStore:
    """Stores the versions of a single model under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._home = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any model version has been saved."""
        return bool(self._home.names(_POINTER_GLOB))

    def save(self, model: PipelineModel) -> None:
        """Save the model and publish it as the latest version."""
        version_dir = f"model-{uuid.uuid4().hex[:12]}"
        model.save(f"{self._home.path}/{version_dir}")
        self._home.publish_text(
            f"_saved-{len(self._home.names(_POINTER_GLOB)) + 1:06d}", version_dir
        )

    def load(self) -> PipelineModel:
        """Load the latest model version."""
        pointers = self._home.names(_POINTER_GLOB)
        if not pointers:
            raise FileNotFoundError(f"no model was saved in {self._home.path}")
        return PipelineModel.load(
            f"{self._home.path}/{self._home.read_text(pointers[-1])}"
        )
