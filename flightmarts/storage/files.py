"""Small-file utilities for any file system Spark is configured for. Files are never deleted."""

import json
import re
import uuid
from bisect import bisect_left
from datetime import UTC, date, datetime
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entries visible to Spark, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(""))
        )
        return sorted(
            name for name in entries if not re.fullmatch(r"\..*|_[^=]*", name)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file with the same guarantees as ``write_bytes``."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class Journal:
    """A directory of JSON documents versioned consecutively from 1. The latest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the journal is empty.

        Uses exponential search because a directory listing slows down as the journal grows.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_file_name(version))

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the document at the given version."""
        return json.loads(self._folder.read_text(_file_name(version)))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest document, or None if the journal is empty."""
        version = self.last_number()
        return self.read(version) if version else None

    def append(self, document: dict[str, Any], after: int | None = None) -> None:
        """Append a document. With ``after``, write version ``after + 1`` or fail if it exists."""
        version = (self.last_number() if after is None else after) + 1
        self._folder.write_text(_file_name(version), to_json(document))


def to_json(document: Any) -> str:
    """Serialize to compact JSON, with dates and timestamps in ISO 8601 format."""

    def encode(value: Any) -> str:
        if isinstance(value, date):
            return value.isoformat()
        raise TypeError(f"{type(value).__name__} has no JSON form")

    return json.dumps(document, default=encode, separators=(",", ":"))


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
