"""Shared inputs for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.operators.captures import Captures
from tonemill.operators.context_lemmas import ContextLemmatizer
from tonemill.operators.examples import examples
from tonemill.operators.lemmas import Lemmatizer
from tonemill.operators.posts import filter_by_language
from tonemill.operators.topics import Topics
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import TableReader
from tonemill.streaming.runs import StreamConfig


class Inputs(TableReader):
    """Provides a folder's tables, the lookups and model derived from them, and output paths."""

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder)
        self._output = output

    def featurizer(self, **settings) -> Featurizer:
        """Build a featurizer that removes the folder's stop words (default: unigrams and bigrams)."""
        return Featurizer(self.stop_words, **settings)

    @cached_property
    def topics(self) -> Topics:
        return Topics(self.read("tracked_keywords"))

    @cached_property
    def lemmatizer(self) -> Lemmatizer:
        return Lemmatizer(self.read("lemma_forms"), self.stop_words)

    @cached_property
    def context_lemmatizer(self) -> ContextLemmatizer:
        """The context-aware lemmatizer, trained on the archive."""
        archive = self.texts("scored_archive")
        lemma_forms = self.read("lemma_forms")
        return ContextLemmatizer.learn(archive, lemma_forms, self.stop_words)

    @cached_property
    def captures(self) -> Captures:
        return Captures(self.read("author_captures"))

    @cached_property
    def train_examples(self) -> DataFrame:
        return examples(self.texts("train_posts"))

    @cached_property
    def test_examples(self) -> DataFrame:
        return examples(self.texts("test_posts"))

    @cached_property
    def english_posts(self) -> DataFrame:
        return filter_by_language(self.texts("posts"))

    @cached_property
    def archive_words(self) -> DataFrame:
        """The archive with a lemmatized ``words`` column for phrase extraction."""
        return self.lemmatizer.with_words(self.texts("scored_archive"))

    @cached_property
    def model(self) -> NaiveBayes:
        """The Naive Bayes model fitted on the training posts with unigram and bigram features."""
        return NaiveBayes.fit(self.train_examples, self.featurizer())

    def saved_model(self, **settings) -> str:
        """Fit and save a new model and return its path. ``settings`` are passed to ``featurizer``."""
        path = self.output("model")
        NaiveBayes.fit(self.train_examples, self.featurizer(**settings)).save(path)
        return path

    def output(self, name: str) -> str:
        """Return a path in the output folder, or a new scratch path if no output folder is set."""
        return (
            f"{self._output}/{name}"
            if self._output
            else new_scratch_path(self.spark, name)
        )

    def run_to_end(self) -> StreamConfig:
        """Return the config for a new stream that stops after processing all available input."""
        return StreamConfig(self.output("checkpoint"), every=None)
