"""Read Parquet files with schema drift."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmarts.operators.conform import conform_to_schema, create_empty_df, union_all


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    subdirs: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``path``, or only its ``subdirs``, and conform the files to ``schema`` by column name.

    ``mergeSchema`` handles missing and extra columns but fails on conflicting types. Files are
    therefore grouped by schema, and each group is scanned once and then conformed.
    """
    roots = [path] if subdirs is None else [f"{path}/{name}" for name in subdirs]
    conformed_dfs = [
        conform_to_schema(spark.read.option("basePath", path).parquet(*files), schema)
        for files in (_group_files_by_schema(spark, roots) if roots else ())
    ]
    return union_all(conformed_dfs or [create_empty_df(spark, schema)])


def _group_files_by_schema(spark: SparkSession, roots: list[str]) -> list[list[str]]:
    """Group files by schema. Executors read the footers; only paths and hashes are collected."""

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for uri in batch["path"].to_pylist():
                if uri.startswith("file:"):
                    filesystem = fs.LocalFileSystem()
                    path = uri.removeprefix("file:")
                else:
                    filesystem, path = fs.FileSystem.from_uri(
                        uri.replace("s3a://", "s3://", 1)
                    )
                fields = parquet.read_schema(path, filesystem=filesystem)
                schemas.append(
                    ",".join(sorted(f"{field.name}:{field.type}" for field in fields))
                )
            yield batch.append_column("layout", pa.array(schemas, pa.string()))

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(roots)
    )
    schemas_df = files_df.select("path").mapInArrow(
        read_schemas, "path string, layout string"
    )
    files_by_schema = defaultdict(list)
    for file_path, schema_hash in schemas_df.selectExpr(
        "path", "xxhash64(layout)"
    ).collect():
        files_by_schema[schema_hash].append(file_path)
    return list(files_by_schema.values())
