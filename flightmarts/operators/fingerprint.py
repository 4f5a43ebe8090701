"""Table fingerprints for detecting changes without a row-by-row comparison."""

import hashlib
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import MICROSECOND_TIMESTAMP_FORMAT

_FULL_PRECISION_JSON_OPTIONS = {
    "timestampFormat": f"{MICROSECOND_TIMESTAMP_FORMAT}XXX",
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


class Fingerprint(NamedTuple):
    """A table's row count and a digest of its schema and content."""

    rows: int
    digest: str


def fingerprint(df: DataFrame) -> Fingerprint:
    """Compute a table's fingerprint in one pass, independent of row order and file layout."""
    return _build_fingerprint(df, *df.agg(*_fingerprint_aggregates()).first())


def _fingerprint_aggregates() -> list[Column]:
    """Return the row count and hash sum aggregates. Summing ensures duplicates affect the result.

    Rows are hashed as JSON because Spark's hash functions skip nulls, so ``(null, 'a')`` would
    collide with ``('a', null)``.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*"), _FULL_PRECISION_JSON_OPTIONS))
    return [F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))]


def _build_fingerprint(
    df: DataFrame, row_count: int, hash_sum: Decimal | None
) -> Fingerprint:
    content = f"{df.schema.simpleString()}|{row_count}|{hash_sum}"
    return Fingerprint(row_count, hashlib.sha256(content.encode()).hexdigest())
