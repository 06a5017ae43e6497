"""A file-based registry of versioned state models. The latest version is the active model."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gaugeline.ml.evaluation import accuracy
from gaugeline.ml.state_model import train
from gaugeline.model import ConfigError
from gaugeline.sources.folders import Folder


class SavedModel(NamedTuple):
    """A model loaded from the registry, with its version."""

    version: int
    pipeline: PipelineModel


class PromotionResult(NamedTuple):
    """The accuracy of the candidate and previously active models, and the resulting active ``version``."""

    new_accuracy: float
    old_accuracy: float | None
    version: int


class ModelShelf:
    """Stores models versioned from 1, committed by atomic rename so running jobs never load a partial model.

    A folder that is itself a saved pipeline is treated as version 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._loaded: SavedModel | None = None

    def version(self) -> int | None:
        """Return the active model version, or None if the registry is empty."""
        names = self._folder.children()
        versions = [
            int(name.removeprefix("version-"))
            for name in names
            if name.startswith("version-")
        ]
        return max(versions, default=0 if "metadata" in names else None)

    def current(self) -> SavedModel:
        """Return the active model, cached until a newer version is available."""
        version = self.version()
        if version is None:
            raise ConfigError(f"there is no saved model in {self._folder.path}")
        if self._loaded is None or self._loaded.version != version:
            path = self._folder / f"version-{version}" if version else self._folder.path
            self._loaded = SavedModel(version, PipelineModel.load(path))
        return self._loaded

    def add(self, model: PipelineModel) -> int:
        """Save a model, make it active and return its version."""
        staging_dir = self._folder.new_draft()
        version = (self.version() or 0) + 1
        model.save(self._folder / staging_dir)
        self._folder.commit(staging_dir, f"version-{version}")
        return version

    def retrain(self, train_df: DataFrame, holdout_df: DataFrame) -> PromotionResult:
        """Train a model and promote it if it is the first or more accurate than the active one on ``holdout_df``."""
        model, version = train(train_df), self.version()
        new_accuracy = accuracy(model, holdout_df)
        old_accuracy = (
            None if version is None else accuracy(self.current().pipeline, holdout_df)
        )
        if old_accuracy is None or new_accuracy > old_accuracy:
            version = self.add(model)
        return PromotionResult(new_accuracy, old_accuracy, version)
