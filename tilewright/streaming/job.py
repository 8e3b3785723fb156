"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilewright.sinks.tables import StoredTable


class StreamJob(ABC):
    """Writes a stream to tables, which are stored alongside its checkpoint under ``output``.

    Replaying a batch after a restart has no effect, because each table either records its last
    committed batch or uses an idempotent merge.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, str(output)
        self.checkpoint = f"{output}/checkpoint"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "5 minutes", or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(stream, interval).awaitTermination()
        self._finish()
        return self.result()

    def _table(self, name: str, schema: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", schema)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def _finish(self) -> None:
        """Write out any data held only in the state store after the query terminates."""

    @abstractmethod
    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""
