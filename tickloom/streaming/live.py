"""Base class and helpers for maintaining tables from streaming micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import HOUR, second_of_day, trading_date
from tickloom.sources.datasets import PartitionSpec

BatchHandler = Callable[[DataFrame, int], None]

HOURLY_PARTITION_COLUMNS = ("trading_date", "hour")
HOURLY_SCHEMA = "trading_date date, hour int"


def with_hourly_partitions(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Derive `HOURLY_PARTITION_COLUMNS` from `timestamp_col` in the exchange's time zone."""
    hour = (second_of_day(timestamp_col) / HOUR).cast("int")
    return df.withColumns({"trading_date": trading_date(timestamp_col), "hour": hour})


def get_partition_dates(partitions: Sequence[PartitionSpec]) -> list[date]:
    """Return the `trading_date` of each partition as a date."""
    return [date.fromisoformat(partition["trading_date"]) for partition in partitions]


def build_checkpointed_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from its checkpoint.

    It triggers every `interval`, such as "10 seconds". Without an interval, it processes all
    available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**trigger)


def process_batches(
    stream: DataFrame, handler: BatchHandler, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Call `handler` on each micro-batch.

    After a restart, the last batch may be replayed with the same batch ID.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    return (
        build_checkpointed_writer(stream, folder, interval)
        .foreachBatch(process_cached_batch)
        .start()
    )


class IncrementalTable(ABC):
    """A table stored under `folder` and updated incrementally by each micro-batch."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations, which Spark pushes down into the streaming scan."""
        return df

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch. Batch IDs increase, and updates must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def follow(
        self, stream: DataFrame, interval: str | None = "10 seconds"
    ) -> StreamingQuery:
        """Start a streaming query that keeps the table up to date."""
        return process_batches(self.prepare(stream), self.update, self.folder, interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self.follow(stream, interval=None).awaitTermination()
        return self.read()
