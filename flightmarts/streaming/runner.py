"""Run a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> int:
    """Call ``write_batch`` with each new micro-batch and its ID, and return the batch count.

    Without ``trigger_interval`` the call returns once all available data is processed. With an
    interval such as ``"15 seconds"`` it runs until the query is stopped.

    Spark commits a batch to ``checkpoint_path`` only after ``write_batch`` has returned.
    A failed batch is replayed, so ``write_batch`` must be idempotent.
    """
    batch_count = 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal batch_count
        write_batch(batch_df, batch_id)
        batch_count += 1

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return batch_count
