"""Running a stream batch by batch.

Spark repeats a batch that was interrupted. Every batch therefore comes with a ``Change`` that is
the same on each attempt, and every output skips a change that it already has. That makes delivery
exactly-once, also to several outputs.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.sources.archive import append_records
from tonemill.sources.files import (
    Location,
    append_batch,
    publishing,
    require_output_paths,
)
from tonemill.sources.scratch import scratch_scope
from tonemill.sources.versions import UpdateId

DEFAULT_INTERVAL = "30 seconds"
# Number of its own table versions that a running stream retains for slow readers.
RETAINED_VERSIONS = 20

BatchSink = Callable[[DataFrame, UpdateId], None]


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    With ``every=None``, the query processes all available input and then stops.
    """

    checkpoint: str
    every: str | None = DEFAULT_INTERVAL

    def __post_init__(self):
        require_output_paths(checkpoint=self.checkpoint)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger_options)

    def start(
        self, stream_df: DataFrame, sink: BatchSink, mode: str = "append"
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch to ``sink``."""
        writer_id = self._sender(stream_df.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                sink(batch_df, UpdateId(writer_id, batch_id))

        return (
            self.writer(stream_df).outputMode(mode).foreachBatch(process_batch).start()
        )

    def _sender(self, spark: SparkSession) -> str:
        """Get or create this checkpoint's writer ID. A new checkpoint restarts batch IDs at 0."""
        writer_id_dir = Location(spark, self.checkpoint) / "sender"
        if not writer_id_dir.exists():
            with publishing(writer_id_dir) as staging_dir:
                (staging_dir / "name.json").write_json(
                    f"stream-{uuid.uuid4().hex[:16]}"
                )
        return (writer_id_dir / "name.json").read_json()


def make_parquet_sink(
    path: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> BatchSink:
    """Create a sink that appends ``transform(batch_df)`` to a Parquet table."""
    require_output_paths(output=path)
    return lambda batch_df, update_id: append_batch(
        transform(batch_df), path, update_id.name
    )


def make_archive_sink(
    path: str, transform: Callable[[DataFrame], DataFrame]
) -> BatchSink:
    """Create a sink that appends the records from ``transform(batch_df)`` to an archive."""
    require_output_paths(archive=path)
    return lambda batch_df, update_id: append_records(
        transform(batch_df), path, update_id.name
    )


def make_fan_out_sink(sinks: Sequence[BatchSink]) -> BatchSink:
    """Create a sink that computes each batch once and passes it to all ``sinks``."""
    if len(sinks) == 1:
        return sinks[0]

    def write_to_sinks(batch_df: DataFrame, update_id: UpdateId) -> None:
        batch_df.persist()
        try:
            for sink in sinks:
                sink(batch_df, update_id)
        finally:
            batch_df.unpersist()

    return write_to_sinks


def make_transform_sink(
    transform: Callable[[DataFrame], DataFrame], *sinks: BatchSink
) -> BatchSink:
    """Create a sink that applies ``transform`` to each batch and fans out the result."""
    fan_out_sink = make_fan_out_sink(sinks)
    return lambda batch_df, update_id: fan_out_sink(transform(batch_df), update_id)
