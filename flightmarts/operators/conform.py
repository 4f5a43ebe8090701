"""Helpers for conforming DataFrames to a declared schema."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FractionalType, StructField, StructType, TimestampNTZType

from flightmarts.functions.numbers import parse_plain_decimal
from flightmarts.functions.times import parse_utc


def to_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return an existing ``StructType`` unchanged."""
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match the schema exactly.

    Extra columns are dropped, missing ones are added as typed nulls, and values that cannot be
    cast to their declared type become null.
    """
    schema, source_types = to_schema(schema), dict(df.dtypes)
    casts = {
        field.name: _cast_to_field(field, source_types.get(field.name))
        for field in schema
        if source_types.get(field.name) != field.dataType.simpleString()
    }
    return (df.withColumns(casts) if casts else df).select(*schema.names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.withColumns(
        {name: F.trim(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report with one row per table."""
    schema = to_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return conform_to_schema(spark.range(1).limit(0), schema)


@cache
def _parse_ddl(text: str) -> StructType:
    return StructType.fromDDL(text)


def _cast_to_field(field: StructField, source_type: str | None) -> Column:
    value = F.lit(None) if source_type is None else F.col(field.name)
    if source_type == "string" and isinstance(field.dataType, FractionalType):
        value = parse_plain_decimal(value)
    elif source_type == "string" and isinstance(field.dataType, TimestampNTZType):
        value = parse_utc(value)
    return value.try_cast(field.dataType.simpleString())
