"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
import os
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flightmarts.operators.conform import create_small_df, to_schema
from flightmarts.operators.ordered import MAX_GROUP_ROWS_SETTING
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.files import Folder

START = datetime(2025, 3, 29)

# Force even small test groups to be split across several partitions.
SMALL_PARTITION_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_sample_dir(name: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def raw_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema.

    Omitted fields are null, except ``seq``, ``payload_id`` and ``collected_at``, which
    auto-increment.
    """
    records_with_metadata = [
        {"seq": index, "payload_id": index, "collected_at": at(seconds=index), **record}
        for index, record in enumerate(records)
    ]
    return pa.Table.from_pylist(
        records_with_metadata, to_arrow_schema(to_schema(RAW_TABLE_SCHEMAS[name]))
    )


def make_raw_df(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return the result of ``raw_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        raw_table(name, records), to_schema(RAW_TABLE_SCHEMAS[name])
    )


def write_raw_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to a raw table, simulating a collector."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(file_path)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input, supplied in a column named ``value``."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    records = (table.select(columns) if columns else table).to_pylist()
    return sorted((tuple(record.values()) for record in records), key=_sort_key)


def write_raw_in_batches(
    data_dir: Path, name: str, table: pa.Table, parts: int
) -> Iterator[None]:
    """Write a raw table in batches, yielding after each batch."""
    batch_size = math.ceil(table.num_rows / parts)
    for offset in range(0, table.num_rows, batch_size):
        write_raw_file(data_dir, name, table.slice(offset, batch_size))
        yield


@contextmanager
def crashing(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure into calls matching ``when`` and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def fail_before_commit(table_name: str) -> AbstractContextManager[None]:
    """Inject a failure after the table's data files are written, just before the commit."""
    return crashing(
        Folder,
        "write_text",
        lambda folder, *_: f"/{table_name}/versions" in folder.path,
    )


def rollback_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit from a streaming checkpoint so that its batch is replayed."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for file in (checkpoint_dir / "commits").iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def wait_for_file(file: Path, timeout_seconds: float = 120) -> None:
    """Wait until a file exists, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not file.exists():
        assert time.monotonic() < deadline, f"{file} did not appear"
        time.sleep(0.05)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(df: DataFrame, column: str) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan that includes ``column``."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", get_physical_plan(df), re.MULTILINE
    )
    shuffle_columns = (set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges)
    return [columns for columns in shuffle_columns if column in columns]


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written within the block."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_write)
        yield written_dfs


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the data files under a directory."""
    return {file for file in directory.rglob("part-*") if file.is_file()}


def run_sql(sql: str, data_dir: str, as_of: datetime | None = None) -> pa.Table:
    """Run a DuckDB query on the raw tables in ``data_dir``, optionally as of an earlier time."""
    with duckdb.connect() as connection:
        for name, schema in RAW_TABLE_SCHEMAS.items():
            path = Path(data_dir) / f"{name}.parquet"
            table = pq.read_table(path) if path.exists() else raw_table(name, [])
            relation = connection.from_arrow(table)
            if as_of and "collected_at" in schema:
                relation = relation.filter(f"collected_at <= '{as_of}'")
            relation.create(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of a DuckDB query."""
    assert_same_table(actual, run_sql(sql, data_dir))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names, (
        table.column_names,
        expected.column_names,
    )
    for field, expected_field in zip(table.schema, expected.schema, strict=True):
        assert field.type.id == expected_field.type.id, (field, expected_field)
    assert table.num_rows == expected.num_rows, (table.num_rows, expected.num_rows)
    for row, expected_row in zip(
        collect_sorted_tuples(table), collect_sorted_tuples(expected), strict=True
    ):
        assert all(map(_is_close, row, expected_row)), (row, expected_row)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""

    def to_comparable(value: Any) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1,)
        return 2, str(value) if isinstance(value, list | dict) else value

    exact_keys = [
        to_comparable(None if isinstance(value, float) else value) for value in row
    ]
    return [*exact_keys, *map(to_comparable, row)]


def _is_close(value: Any, expected: Any) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
