"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from flightmarts.operators.conform import create_empty_df
from flightmarts.storage.files import Folder
from flightmarts.streaming.runner import run_batches


class StreamJob(ABC):
    """Merges micro-batches into state tables under ``path``, which also holds the checkpoint.

    Reports can arrive days late and must still be counted, so a watermark could never evict rows
    from a state store. State is therefore persisted in tables: each batch is first reduced on its
    own, which also mitigates key skew, and then accesses only the files that it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream; these steps are pushed down to the source scan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame) -> None:
        """Merge a prepared micro-batch into the state. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Process new data since the last run, or keep running with trigger interval ``every``."""
        prepared_df = self.prepare(stream_df)
        batch_count = run_batches(
            prepared_df,
            f"{self.path}/progress",
            lambda batch_df, _batch_id: self.store(batch_df),
            every,
        )
        if batch_count == 0 and Folder(self.spark, self.path).names() == ["progress"]:
            self.store(create_empty_df(self.spark, prepared_df.schema))
        return self.result()
