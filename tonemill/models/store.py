"""Versioned storage for models that are retrained while other jobs use them for scoring."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.classifier import (
    Classifier,
    ModelFolderError,
    is_model_folder,
    save_settings,
    saved_settings,
)
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import (
    DEFAULT_SMOOTHING,
    NaiveBayes,
    add_counts,
    count_features,
)
from tonemill.sources.scratch import ScratchDirectory
from tonemill.sources.versions import UpdateId, VersionStore


class ModelStore:
    """Numbered model versions. Earlier ones remain loadable; see ``VersionStore`` for ``keep``."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self._spark = spark
        self._versions = VersionStore(spark, root, keep)
        if is_model_folder(self._versions.root):
            raise ModelFolderError(
                f"{root} is a single model; publish it to a folder of versions"
            )
        self._loaded: tuple[int, Classifier] | None = None
        self._workspace: ScratchDirectory | None = None

    def path(self, version: int) -> str:
        """Return the model directory for a version."""
        return (self._versions.folder(version) if version else self._versions.root).path

    def latest(self) -> tuple[int, Classifier]:
        """Return the latest version number and model, reloading only when the version changes.

        The model remains valid until a later call returns a different one.
        """
        version = self._versions.latest().number
        if self._loaded is None or self._loaded[0] != version:
            scratch_dir = ScratchDirectory(self._spark)
            with scratch_dir.active():
                self._loaded = version, Classifier.load(self._spark, self.path(version))
            if self._workspace:
                self._workspace.close()
            self._workspace = scratch_dir
        return self._loaded

    def publish(self, model: Classifier, update_id: UpdateId) -> None:
        """Publish a model as the next version, unless ``update_id`` was already applied."""
        latest = self._versions.latest()
        if not latest.contains(update_id):
            with self._versions.publishing(latest, update_id) as staging_dir:
                model.write(staging_dir)

    def publish_saved(self, path: str, update_id: UpdateId) -> None:
        """Load and ``publish`` a saved model. Naive Bayes models remain incrementally trainable."""
        try:
            model = NaiveBayes.load(self._spark, path)
        except ModelFolderError:
            model = Classifier.load(self._spark, path)
        self.publish(model, update_id)

    def learn(
        self, examples: DataFrame, update_id: UpdateId, start: Featurizer | None = None
    ) -> None:
        """Update the latest naive Bayes model with new examples and publish the result.

        An already applied ``update_id`` is skipped. The new version stores only the delta counts,
        which are added to earlier counts on load and periodically compacted. If the store is empty,
        ``start`` is used as the initial featurizer.
        """
        latest = self._versions.latest()
        if latest.contains(update_id):
            return
        featurizer, smoothing = start, DEFAULT_SMOOTHING
        if latest.number:
            with saved_settings(
                self._versions.folder(latest.number), NaiveBayes
            ) as settings:
                featurizer = Featurizer(**settings["featurizer"])
                smoothing = settings["totals"]["smoothing"]
        if featurizer is None:
            raise ModelFolderError(f"No model was found in {self._versions.root.path}")
        counts_df = count_features(featurizer.apply(examples))
        base_dirs = [
            self._versions.folder(n).name
            for n in latest.part_numbers[: latest.n_settled]
        ]
        with self._versions.appending(
            latest, update_id, counts_df, add_counts
        ) as staging_dir:
            details = {"adds_to": base_dirs, "totals": {"smoothing": smoothing}}
            save_settings(staging_dir, featurizer, details)
