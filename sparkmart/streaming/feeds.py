"""Read a landing directory as a streaming file source."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# A foreachBatch callback that takes a micro-batch and its batch ID. After a failure the batch is
# retried with the same ID, so a sink must be idempotent.
Sink = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class FileFeed:
    """A stream of Parquet files with a declared schema that arrive in `inbox`.

    Processed files are tracked only in the checkpoint location `progress`, so another application
    can resume the feed. `batch_bytes` limits the size of a micro-batch.
    """

    spark: SparkSession
    inbox: str
    schema: StructType | str
    progress: str
    batch_bytes: int = 256 * 2**30

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the inbox, simulating the upstream system."""
        df.write.mode("append").parquet(self.inbox)

    def drain(self, sink: Sink) -> None:
        """Stream all files that have arrived since the last run to the sink, then stop."""
        self._writer(sink).trigger(availableNow=True).start().awaitTermination()

    def follow(self, sink: Sink, interval: str = "1 minute") -> StreamingQuery:
        """Stream new files to the sink every `interval` until the returned query is stopped."""
        return self._writer(sink).trigger(processingTime=interval).start()

    def _writer(self, sink: Sink) -> DataStreamWriter:
        reader = self.spark.readStream.schema(self.schema)
        stream = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.inbox
        )
        return stream.writeStream.foreachBatch(sink).option(
            "checkpointLocation", self.progress
        )
