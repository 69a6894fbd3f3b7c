"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.session import temporary_settings
from reelwise.storage.database import Database


class StreamJob(ABC):
    """A streaming job that writes micro-batches to database tables.

    The checkpoint is stored alongside the job's tables. On restart, Spark replays the unfinished
    batch with the same ID and rows, so `apply` must be idempotent.
    """

    name: str
    output_mode = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, database: Database, stream_df: DataFrame):
        self.database = database
        self._stream = stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._stream.writeStream.queryName(f"{self.database.name}_{self.name}")
            .option(
                "checkpointLocation", f"{self.database.location}/_streams/{self.name}"
            )
            .outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with temporary_settings(self.database.spark, self.settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self.start().awaitTermination()
        return self.result()
