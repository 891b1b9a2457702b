"""Scoring and persistence for linear text classifiers, independent of the training algorithm.

A model folder is a Parquet table of ``feature`` and ``weights`` plus a ``_model.json`` file with
the labels and featurizer settings. It is self-contained for scoring. An incrementally trained
version in a store instead holds only delta counts and references the earlier versions they add to.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tonemill.functions.labels import (
    LABELS,
    PROBABILITY_COLUMNS,
    argmax_label,
    probabilities,
)
from tonemill.models.features import Featurizer
from tonemill.models.weights import TableSize, WeightTable
from tonemill.operators.posts import filter_nonempty_text
from tonemill.sources.files import Location, publishing
from tonemill.sources.scratch import materialize
from tonemill.sources.versions import VersionStore, is_version_dir

_SETTINGS_FILE = "_model.json"
_DATA_FILE_PREFIX = "part-"
_FORMAT_VERSION = 1


class ModelFolderError(ValueError):
    """Raised when a folder does not contain a complete model of the expected type."""


@dataclass(frozen=True)
class ScoreRule:
    """Per-class scoring parameters: a ``bias``, and a ``per_term`` offset added for every term.

    A class with no training examples has a bias of ``None`` and is never predicted.
    """

    bias: Sequence[float | Column | None]
    per_term: Sequence[float | Column] = (0.0, 0.0, 0.0)

    @property
    def labels(self) -> list[int]:
        return [label for label in LABELS if self.bias[label] is not None]

    def scores(self, weight_sums: Sequence[Column], n_terms: Column) -> list[Column]:
        """Compute a text's class scores from its per-class weight sums."""
        return [
            total + n_terms * per_term + lit(bias)
            for total, per_term, bias in zip(
                weight_sums, self.per_term, self.bias, strict=True
            )
        ]


class Classifier:
    """Linear classifier that predicts a text's polarity and class probabilities."""

    def __init__(
        self, featurizer: Featurizer, table: DataFrame, size: TableSize, rule: ScoreRule
    ):
        self.featurizer = featurizer
        self.table = table
        self.rule = rule
        self.weights = WeightTable(table, len(LABELS), size, featurizer.buckets)

    def score(
        self, df: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows with non-empty text, adding ``prediction`` and the three probabilities.

        A text with no in-vocabulary terms gets the priors. A model without classes returns no rows.
        Use ``keep`` to select only the columns you need, because a large model materializes them.
        """
        features = self.featurizer.features(col(text_col))
        scored = self.predict(filter_nonempty_text(df, text_col), features, keep)
        return scored if self.rule.labels else scored.filter(lit(False))

    def predict(
        self,
        df: DataFrame,
        features: Column,
        keep: Sequence[str] | None = None,
        key: str | None = None,
    ) -> DataFrame:
        """Like ``score``, but use precomputed features and keep all rows.

        Results are null if the model has no classes. See ``WeightTable.sum_over`` for ``key``.
        """
        summed = self.weights.sum_over(df, features, "_scores", keep, key)
        weight_sums, n_terms = self.weights.unpack("_scores")
        scored = summed.withColumn(
            "_scores", array(*self.rule.scores(weight_sums, n_terms))
        )
        scores = [col("_scores")[label] for label in LABELS]
        output_cols = {
            "prediction": argmax_label(scores),
            **dict(zip(PROBABILITY_COLUMNS, probabilities(scores))),
        }
        return scored.withColumns(output_cols).drop("_scores")

    def save(self, path: str) -> None:
        """Save the model to a new folder atomically."""
        with publishing(Location(self.table.sparkSession, path)) as staging_folder:
            self.write(staging_folder)

    def write(self, folder: Location) -> None:
        """Write the model to a staging folder that the caller publishes."""
        self.table.write.mode("append").parquet(folder.path)
        self.write_settings(folder)

    def write_settings(self, folder: Location) -> None:
        """Write the settings file to a folder that already contains this model's table."""
        settings = {
            "labels": self.rule.labels,
            "rule": asdict(self.rule),
            "size": asdict(self.weights.size),
            "schema": ", ".join(map(" ".join, self.table.dtypes)),
        }
        save_settings(folder, self.featurizer, settings | self._details())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from its folder, or the latest version from a version store.

        A version is copied to the scratch folder, so the model stays usable if the store deletes it.
        """
        folder = _resolve_model_folder(spark, path)
        with saved_settings(folder, cls) as settings:
            featurizer = Featurizer(**settings["featurizer"])
            if "adds_to" in settings:
                # Import locally to avoid a circular import.
                from tonemill.models.naive_bayes import NaiveBayes, add_counts

                version_folders = [
                    *(folder.parent / name for name in settings["adds_to"]),
                    folder,
                ]
                counts = add_counts(
                    *(_read_model_table(version, cls) for version in version_folders)
                )
                return NaiveBayes.from_counts(
                    counts, featurizer, settings["totals"]["smoothing"]
                )
            table = spark.read.schema(settings["schema"]).parquet(folder.path)
            size = TableSize(**settings["size"])
            params = cls._restore(settings)
            return cls(
                featurizer,
                materialize(table) if is_version_dir(folder) else table,
                size,
                params,
            )

    def _details(self) -> dict[str, Any]:
        """Return subclass-specific settings to save in addition to those needed for scoring."""
        return {}

    @staticmethod
    def _restore(settings: dict[str, Any]):
        """Deserialize the constructor's last argument from the saved settings."""
        return ScoreRule(**settings["rule"])


def save_settings(
    folder: Location, featurizer: Featurizer, settings: dict[str, Any]
) -> None:
    """Write the settings file to a folder that already contains weights or counts."""
    validation_metadata = {
        "format": _FORMAT_VERSION,
        "data_files": len(folder.names(_DATA_FILE_PREFIX)),
    }
    (folder / _SETTINGS_FILE).write_json(
        validation_metadata | settings | {"featurizer": asdict(featurizer)}
    )


@contextmanager
def saved_settings(folder: Location, kind: type) -> Iterator[dict[str, Any]]:
    """Validate a model folder and yield its settings.

    Missing or invalid settings raise ``ModelFolderError``, including inside the ``with`` block.
    """
    try:
        if not is_model_folder(folder):
            raise ValueError(f"it has no {_SETTINGS_FILE}")
        settings = (folder / _SETTINGS_FILE).read_json()
        if settings["format"] != _FORMAT_VERSION:
            raise ValueError(f"format {settings['format']} is not supported")
        if len(folder.names(_DATA_FILE_PREFIX)) != settings["data_files"]:
            raise ValueError(
                f"it should have {settings['data_files']} files of weights"
            )
        yield settings
    except (KeyError, TypeError, ValueError) as error:
        raise ModelFolderError(
            f"{folder.path} is not a complete {kind.__name__} model: {error!r}"
        ) from error


def _read_model_table(folder: Location, kind: type) -> DataFrame:
    with saved_settings(folder, kind):
        return folder.spark.read.parquet(folder.path)


def is_model_folder(folder: Location) -> bool:
    """Return whether the folder directly contains a saved model."""
    return (folder / _SETTINGS_FILE).exists()


def _resolve_model_folder(spark: SparkSession, path: str) -> Location:
    folder = Location(spark, path)
    if is_model_folder(folder):
        return folder
    store = VersionStore(spark, path)
    latest = store.folder(store.latest().number)
    if is_model_folder(latest):
        return latest
    reason = f"has no {_SETTINGS_FILE}" if folder.exists() else "does not exist"
    raise ModelFolderError(f"No model was found: {path} {reason}")
