"""Shared source and checkpoint handling for streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vatloom.session import override_conf
from vatloom.sources.scratch import scratch_scope

# Spark skips newly discovered files older than `maxFileAge`, which defaults to one week.
UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a landing folder using the given schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)


class StreamingTable(ABC):
    """A table maintained by one streaming query, with its data and checkpoint under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        With a `trigger_interval` such as "1 minute", the query runs indefinitely; otherwise it
        processes all available data and stops. `partitions` sets the number of shuffle and state
        partitions. It defaults to the session setting and cannot change after the first run.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).trigger(**trigger)
        # The query copies the session configuration at startup.
        shuffle_conf = {_SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}
        with override_conf(stream_df.sparkSession, shuffle_conf):
            return writer.start(checkpointLocation=f"{self._path}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for this table. Batch writes must be idempotent."""


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap `foreachBatch` to clean up scratch tables after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)
