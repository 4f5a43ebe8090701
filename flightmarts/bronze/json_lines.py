"""Ingest collected JSON Lines files into Bronze as Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.session import map_concurrently
from flightmarts.sources.bus import record_fields, with_record
from flightmarts.sources.raw import stream_files
from flightmarts.sources.schemas import BUS_RECORD_SCHEMAS
from flightmarts.storage.table import COMPRESSION


def persist_json_lines(
    spark: SparkSession, source_path: str, bronze_path: str, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    """Ingest new files matching ``<source_path>/<dataset>/<YYYY-MM-DD>/*.{jsonl,ndjson}``.

    Lines that are not JSON objects are skipped; records are not validated or deduplicated. Spark
    checkpoints the processed files, so each is committed exactly once. Returns each dataset as
    stored under ``<bronze_path>/<dataset>``.
    """

    def ingest_dataset(dataset: str) -> DataFrame:
        path_glob = f"{source_path}/{dataset}/*/*.{{jsonl,ndjson}}"
        records = parse_lines(
            stream_files(spark, path_glob, "value string", "text"), dataset
        )
        query = (
            records.writeStream.option(
                "checkpointLocation", f"{bronze_path}/_progress/{dataset}"
            )
            .option("compression", COMPRESSION)
            .trigger(availableNow=True)
            .start(f"{bronze_path}/{dataset}", format="parquet")
        )
        query.awaitTermination()
        return spark.read.schema(records.schema).parquet(f"{bronze_path}/{dataset}")

    return map_concurrently(spark, datasets, ingest_dataset)


def parse_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse JSON lines into typed records, defaulting ``ingestion_date`` to the folder's date."""
    schema = BUS_RECORD_SCHEMAS[dataset]
    payloads = lines.selectExpr(
        "value AS payload", "_metadata.file_path AS source_file"
    )
    folder_date = F.regexp_extract("source_file", r"([^/]*)/[^/]*\z", 1)
    return (
        with_record(payloads, schema, also=["ingestion_date"])
        .where("record IS NOT NULL")
        .select(*record_fields(schema), "source_file", "record")
        .withColumn("ingestion_date", F.coalesce("record.ingestion_date", folder_date))
        .drop("record")
    )
