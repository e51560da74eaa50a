"""Base class for streaming jobs: storage location, checkpointing and idempotent batch handling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from growth_metrics.sources.scratch import discarding_scratch


class StreamingJob(ABC):
    """Incrementally updates the tables in the ``store`` directory from a stream.

    On restart, Spark replays the last micro-batch with the same batch ID and rows. Each table
    commits a batch ID only once, so no input is lost or double-counted. The checkpoint is kept in
    ``store`` because it is only valid together with those tables.

    No job uses a watermark to drop rows, so results don't depend on order, batching or restarts.
    """

    output_mode = "append"

    def __init__(self, store: str) -> None:
        self.store = store

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current state of the job's main output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes
        all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .foreachBatch(discarding_scratch()(self.apply_batch))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then return the stored result."""
        self.start(stream).awaitTermination()
        return self.read()
