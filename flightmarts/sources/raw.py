"""Batch and streaming readers for the raw zone."""

import re
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmarts.functions.times import to_timestamp_column
from flightmarts.operators.conform import create_empty_df, union_all
from flightmarts.sources.code_lists import CodeLists
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.files import Folder

FILES_PER_BATCH_SETTING = "spark.flightmarts.maxFilesPerBatch"


class RawZone:
    """A directory with one ``<table>.parquet`` file or subdirectory per raw table.

    A table that has not been delivered yet reads as empty; a missing root directory is an error.
    """

    def __init__(self, spark: SparkSession, path: str, until: datetime | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._until = until
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no raw folder at {path}")

    def as_of(self, cutoff: datetime | None) -> Self:
        """Return a point-in-time view of the rows collected at or before ``cutoff``."""
        return type(self)(self.spark, self._folder.path, cutoff)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._folder.exists(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch, using its declared schema."""
        if not self.has(name):
            return create_empty_df(self.spark, RAW_TABLE_SCHEMAS[name])
        reader = self.spark.read.schema(RAW_TABLE_SCHEMAS[name])
        return self._visible(reader.parquet(f"{self._folder.path}/{name}.parquet"))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        # A file stream needs a directory or a glob; the braces turn a single file into a glob.
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._folder.path)
        df = stream_files(
            self.spark, f"{escaped_path}/{{{name}.parquet}}", RAW_TABLE_SCHEMAS[name]
        )
        return self._visible(df)

    def clock(self, *table_names: str) -> Column:
        """Return the latest ``collected_at`` across the given tables as a scalar subquery."""
        return self._latest_stamp(table_names).scalar()

    def now(self, *table_names: str) -> datetime | None:
        """Return the latest ``collected_at`` across the given tables, or None if all are empty."""
        return self._latest_stamp(table_names).first()[0]

    @cached_property
    def code_lists(self) -> CodeLists:
        """Reference data for the classification rules."""
        return CodeLists.load(self.table("code_lists"))

    def _latest_stamp(self, table_names: tuple[str, ...]) -> DataFrame:
        timestamps_df = union_all(
            self.table(name).select("collected_at") for name in table_names
        )
        return timestamps_df.agg(F.max("collected_at").alias("now"))

    def _visible(self, df: DataFrame) -> DataFrame:
        if self._until is None or "collected_at" not in df.columns:
            return df
        return df.where(F.col("collected_at") <= to_timestamp_column(self._until))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files under ``path`` as a stream.

    Set ``spark.flightmarts.maxFilesPerBatch`` to split a backlog across micro-batches.
    """
    # By default, Spark skips late-arriving files more than a week older than the newest file.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    files_per_batch = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
