"""Base class for streaming jobs: storage layout, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidlens.sources.partitions import Partitioning
from bidlens.sources.scratch import materialize, scratch_scope
from bidlens.sources.store import Table
from bidlens.streaming.memory import StreamClock


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output tables under ``root``.

    Restarting with the same ``root`` resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.clock = StreamClock(spark, f"{root}/state/_clock")

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Partitioning,
    ) -> Table:
        """Return an output table stored under the job's root."""
        return Table(self.spark, f"{self.root}/{name}", schema, key, partitioning)

    def state(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partitioning: Partitioning,
    ) -> Table:
        """Return a table that persists state between micro-batches."""
        return self.table(f"state/{name}", schema, key, partitioning)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data the job needs. Computed once per batch."""
        return batch_df

    @abstractmethod
    def absorb(self, reduced_df: DataFrame) -> None:
        """Merge a reduced batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the sink's current rows."""

    def process(self, batch_df: DataFrame) -> None:
        """Reduce one micro-batch and merge it into the stored tables."""
        with scratch_scope(self.spark):
            self.absorb(materialize(self.reduce(batch_df), self.spark))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: self.process(batch_df)
            )
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, await termination and return the result."""
        self.start(stream_df, interval).awaitTermination()
        return self.result()
