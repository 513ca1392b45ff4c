"""Run streaming queries that write to versioned tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans.stages import cached
from tillwise.sources.stores import FolderStore
from tillwise.sources.versioned import TransactionId

BatchStep = Callable[[DataFrame, TransactionId], None]


class StreamRunner:
    """Runs streaming queries, keeping both their tables and checkpoints in `store`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Each table tracks the IDs it has
    committed, so the replay writes only to tables that are missing the batch. By default, a run ends after
    processing the files available at startup; with `poll_seconds` it keeps polling for new files.
    """

    def __init__(self, store: FolderStore, poll_seconds: int | None = None):
        self.store = store
        if poll_seconds is None:
            self._trigger = {"availableNow": True}
        else:
            self._trigger = {"processingTime": f"{poll_seconds} seconds"}

    def run(
        self,
        name: str,
        stream: DataFrame,
        process_batch: BatchStep,
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` with each micro-batch of `stream` and the transaction ID to use for its writes."""
        checkpoint = self.store.folder / "_checkpoints" / name
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(
                lambda batch, batch_id: process_batch(
                    batch, TransactionId(name, batch_id)
                )
            )
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not (checkpoint / "commits").names():
            # No batch has been committed yet. Process an empty one to create the tables for downstream readers.
            process_batch(
                stream.sparkSession.createDataFrame([], stream.schema).limit(0),
                TransactionId(f"{name}_setup"),
            )

    def run_stateful(
        self, name: str, stream: DataFrame, process_batch: BatchStep, output_mode: str
    ) -> None:
        """Run a stateful query, evaluating each batch fully and only once, as the state store requires."""

        def materialize_and_process(batch: DataFrame, txn_id: TransactionId) -> None:
            with cached(batch):
                batch.count()
                process_batch(batch, txn_id)

        self.run(name, stream, materialize_and_process, output_mode)
