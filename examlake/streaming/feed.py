"""Shared file source and trigger configuration for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from examlake.sources.store import SingleWriterStore


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a directory of Parquet files.

    With a trigger `interval` such as `"1 minute"`, a query runs until it is stopped. Without one, it
    processes the available files in micro-batches of at most `files_per_batch` and terminates.
    """

    inbox: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, ddl: str) -> DataFrame:
        """Read the input directory as a stream with the given DDL schema."""
        # By default Spark silently skips files over a week older than the newest one it has seen.
        reader = spark.readStream.schema(ddl).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox)

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start a query, checkpointing under `output_dir` so it can resume after a restart."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger_options)
            .start()
        )

    def keep_reduced(
        self,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        output_dir: str,
        table_name: str,
    ) -> StreamingQuery:
        """Union each micro-batch with the stored table, apply `aggregate` and publish the result.

        `aggregate` must return the same columns as its input. The stored table is the query's only
        state, so late rows are never dropped and a small aggregate doesn't need a state file per
        shuffle partition. A batch replayed after a failure is skipped if it was already published.
        """
        store = SingleWriterStore(stream_df.sparkSession, output_dir)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if version := store.current():
                if store.manifest(version)["batch"] == batch_id:
                    return
                batch_df = batch_df.unionByName(store.read()[table_name])
            store.replace({table_name: aggregate(batch_df)}, batch_id)

        return self.start(stream_df.writeStream.foreachBatch(merge_batch), output_dir)
