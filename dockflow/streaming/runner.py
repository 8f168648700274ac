"""Run streaming queries and apply each micro-batch to the output tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dockflow.runtime import resolve_output_folder
from dockflow.sources.store import Store
from dockflow.sources.tables import DataSource, load_stream

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. With ``every`` set, e.g. to ``"1 minute"``, the stream runs until stopped."""

    files_per_batch: int = 1000
    every: str | None = None

    def follow(self, spark: SparkSession, data: DataSource, table: str) -> DataFrame:
        return load_stream(spark, data, table, self.files_per_batch)

    def run(self, folder: str, **writers: DataStreamWriter) -> None:
        """Start each writer with a checkpoint under its name, and block until all queries finish or one fails."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{folder}/checkpoints/{name}"
                    )
                )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()


AVAILABLE_NOW = Pace()


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    output: str | None,
    trigger: Pace,
) -> Store:
    """Call ``process_batch`` on each micro-batch of ``stream_df`` and commit its changes with the batch ID.

    Spark may replay the last batch after a restart. Batches that the store has already committed are skipped.
    """
    folder = f"{resolve_output_folder(stream_df.sparkSession, output)}/{name}"
    store = Store(stream_df.sparkSession, folder)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_applied(name, str(batch_id)):
            with store.update(name, str(batch_id)):
                process_batch(store, batch_df)

    trigger.run(folder, updates=stream_df.writeStream.foreachBatch(process_batch_once))
    return store
