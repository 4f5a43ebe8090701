"""Incremental loads from Bronze into Silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmarts.functions.times import to_timestamp_column
from flightmarts.operators.conform import create_empty_df
from flightmarts.session import map_concurrently, run_concurrently
from flightmarts.silver.dataset import Dataset
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.files import utc_now
from flightmarts.storage.table import Table, Zone
from flightmarts.streaming.runner import run_batches


class SilverStore:
    """The Silver layer of the lake at ``path``: tables, quarantine and streaming checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.tables = Zone(spark, f"{path}/silver")

    def quarantine(self, name: str) -> AppendLog:
        """Return the log of a dataset's rejected rows."""
        return AppendLog(self._spark, f"{self._path}/quarantine/{name}")

    def load_new(self, bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
        """Upsert the Bronze rows added since the last checkpoint and return the Silver table."""
        return self.load_new_together(bronze_df, dataset.name, [dataset])[dataset.name]

    def load_new_together(
        self, bronze_df: DataFrame, checkpoint_name: str, datasets: Sequence[Dataset]
    ) -> dict[str, DataFrame]:
        """Load several tables from one stream using a shared checkpoint.

        The checkpoint advances only after all writes succeed, and batch replays are idempotent.
        """
        by_name = {dataset.name: dataset for dataset in datasets}

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            map_concurrently(
                self._spark, by_name, lambda name: self._merge(batch_df, by_name[name])
            )

        run_batches(
            bronze_df, f"{self._path}/progress/silver/{checkpoint_name}", upsert_batch
        )
        for dataset in datasets:
            if dataset.name not in self.tables:
                empty_df = create_empty_df(self._spark, bronze_df.schema)
                self._table(dataset).replace(dataset.current(empty_df))
        return {name: self.tables[name] for name in by_name}

    def reprocess(self, bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
        """Rebuild a table from a full batch read of Bronze, e.g. after its rules change."""
        self.reject(bronze_df, dataset)
        return self._table(dataset).replace(dataset.current(bronze_df))

    def reject(self, raw_df: DataFrame, dataset: Dataset) -> None:
        """Quarantine invalid rows with a reason and timestamp, skipping duplicates."""
        if dataset.quarantine_reason:
            rejected_df = dataset.rejected(raw_df).withColumn(
                "quarantined_at", to_timestamp_column(utc_now())
            )
            self.quarantine(dataset.name).add(rejected_df)

    def _merge(self, raw_df: DataFrame, dataset: Dataset) -> None:
        table = self._table(dataset)
        run_concurrently(
            self._spark,
            lambda: self.reject(raw_df, dataset),
            lambda: table.merge(
                dataset.current(raw_df), dataset.keys, dataset.prefer()
            ),
        )

    def _table(self, dataset: Dataset) -> Table:
        return self.tables.table(dataset.name, cluster_by=dataset.cluster_by)
