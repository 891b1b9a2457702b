"""Streaming query for incremental model training."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonemill.models.features import Featurizer
from tonemill.models.store import ModelStore
from tonemill.operators.examples import examples, rejected_examples
from tonemill.sources.versions import UpdateId
from tonemill.streaming.runs import RETAINED_VERSIONS, StreamConfig, make_parquet_sink


def learn_from_stream(
    labeled: DataFrame,
    featurizer: Featurizer,
    models_path: str,
    rejected_path: str,
    run: StreamConfig,
) -> StreamingQuery:
    """Publish a new model version after each micro-batch of labelled posts.

    The model always equals one fitted on all examples so far. Rows with an unknown label or missing
    text are written to ``rejected_path``. ``featurizer`` is used only if the model store is empty.
    """
    model_store = ModelStore(labeled.sparkSession, models_path, RETAINED_VERSIONS)
    rejected_sink = make_parquet_sink(rejected_path, rejected_examples)

    def train_on_batch(batch_df: DataFrame, update_id: UpdateId) -> None:
        rejected_sink(batch_df, update_id)
        model_store.learn(examples(batch_df), update_id, start=featurizer)

    return run.start(labeled, train_on_batch)
