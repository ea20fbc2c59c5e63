"""Base class for streaming jobs: a checkpointed query that writes micro-batches to tables.

Signups can reach the export weeks late and must not be dropped, so no job sets a watermark. Spark
replays an interrupted batch with the same id, and table writes are idempotent per batch. A job
can therefore be stopped at any point and restarted from the same folder.
"""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from musterbook.scratch import checkpoint
from musterbook.session import STREAMING_SETTINGS, lent_settings

_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using an explicit schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class StreamingJob(ABC):
    """A streaming job with its checkpoint and tables in one folder."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations. Aggregations here emit only the groups that changed."""
        return stream

    def refine(self, df: DataFrame) -> DataFrame:
        """Apply steps that need a whole micro-batch, such as a join with many venue rules."""
        return df

    @abstractmethod
    def apply(self, df: DataFrame, batch: int) -> None:
        """Update the tables with one micro-batch. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        # A query copies the session configuration at startup.
        with _START_LOCK, lent_settings(streams[0].sparkSession, STREAMING_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, and stop."""
        self.start(*streams).awaitTermination()

    def _take_batch(self, df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only when the whole batch is read. That must happen even
        # in a replay, where the tables already have the batch and would skip it.
        self.apply(checkpoint(self.refine(df)), batch_id + 1)
