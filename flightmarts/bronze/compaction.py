"""Compact small Bronze files into larger files with a uniform schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmarts.functions.times import to_utc_date
from flightmarts.sources.drifting import read_with_schema_drift
from flightmarts.storage.files import Folder
from flightmarts.storage.table import Table


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str,
    days: Sequence[date] = (),
) -> DataFrame:
    """Compact ``source`` into a table at ``target``, partitioned by ``ingestion_day``.

    Source files may have drifted from the declared schema, which must include ``collected_at``.
    They are not modified. Each date partition is fully overwritten, so reruns are idempotent, and
    partitions for dates since removed from the source are preserved.

    If ``days`` is given, only those dates are compacted. The source must then have one folder per
    day whose name ends in the date; other folders are not listed or read.
    """
    folders = None
    if days:
        date_suffixes = tuple(map(str, days))
        folders = [
            name
            for name in Folder(spark, source).names()
            if name.endswith(date_suffixes)
        ]
    df = read_with_schema_drift(spark, source, schema, folders)
    df = df.withColumn("ingestion_day", to_utc_date("collected_at"))
    if days:
        df = df.where(F.col("ingestion_day").isin(list(days)))
    return Table(spark, target, partition_by="ingestion_day").overwrite_dates(df)
