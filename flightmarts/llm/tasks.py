"""Helpers to run numpy in Spark tasks with bounded memory and materialize intermediate tables."""

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flightmarts.functions.columns import ColumnOrName
from flightmarts.operators.conform import to_schema
from flightmarts.storage.files import Folder
from flightmarts.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

# Bytes of text processed at a time. Intermediate arrays need tens of times as much memory.
SLICE_BYTES = 2 << 20

# Just under four slices. Spark's default Arrow batch size is about eight times as large.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7680k"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = WeakSet()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared scratch storage as Parquet and read them back.

    The table survives executor loss, so cleanup of the upstream shuffle files is enabled.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields arrays keyed by column name."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(to_schema(schema))
    return rows.mapInArrow(
        lambda batches: _as_batches(func(batches), arrow_schema), schema
    )


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of rows containing about ``SLICE_BYTES`` of ``text``."""
    return map_partitions(
        rows, lambda batches: map(func, split_text_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame, key: str, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group the rows by ``key`` and stream each group through ``func``."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(to_schema(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batches(func(batches), arrow_schema)

    return rows.groupBy(key).applyInArrow(process_group, schema)


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF with return type ``kind``."""
    _prepare_session(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        slices = [
            texts[bounds] for bounds in _iter_slice_bounds(texts, SLICE_BYTES)
        ] or [texts]
        results = pa.concat_arrays([func(text_slice) for text_slice in slices])
        release_memory()
        return results

    return F.arrow_udf(run, kind)(text)


def split_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text``; an oversized row gets its own batch."""
    for batch in batches:
        for bounds in _iter_slice_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def chunk_by_bytes[Item](items: Iterable[Item], max_bytes: int) -> Iterator[list[Item]]:
    """Group consecutive arrays or batches into lists, yielding each on reaching ``max_bytes``."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += item.nbytes
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, mapping nulls to empty strings and invalid bytes to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast("large_binary").to_pylist()
    ]


def release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _iter_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def _as_batches(results: Iterable[Columns], layout: pa.Schema) -> Batches:
    yield from (pa.RecordBatch.from_pydict(columns, layout) for columns in results)
    release_memory()


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already submitted as an archive."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if context in _contexts_with_library or not package.is_dir():
        return
    archive = BytesIO()
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    with ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark))
    folder.write_bytes(name, archive.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(context)
