"""A versioned Parquet table that supports overwrites and merges with concurrent readers.

Spark cannot overwrite files that it is reading, and a failed overwrite would lose them. Every
write therefore goes to new directories and then commits a small manifest listing the directories
that make up the table. Readers use the latest manifest, so they see a consistent snapshot, and a
failed write leaves the table unchanged. Concurrent writers are not supported.

    <path>/data/write=<id>/[<day or bucket>/]part-*.parquet
    <path>/versions/<number>.json
    <path>/index/    maps each key to the date partitions it was written to, where needed
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmarts.functions.times import to_utc_date
from flightmarts.operators.conform import conform_to_schema, create_empty_df
from flightmarts.operators.dealing import DayPartitioner
from flightmarts.operators.dedup import keep_first
from flightmarts.operators.joins import (
    collect_distinct_values,
    null_safe_semi_join,
    null_safe_anti_join,
)
from flightmarts.storage.files import Folder, Journal, new_run_id
from flightmarts.storage.layout import PartitionSpec, part_of
from flightmarts.storage.scratch import truncate_lineage, new_scratch_path

COMPRESSION = "zstd"

BUCKET_BYTES_SETTING = "spark.flightmarts.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024 * 1024

# A partition fragmented across this many directories is compacted by the next merge.
MAX_FOLDERS_PER_PART = 8

_DROP_MARKER = {"dropped": True}
_DATA_FOLDER_PATTERN = r".*/data/(write=.*)/"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds writer-defined metadata, such as a progress marker."""

    number: int
    schema: StructType
    layout: PartitionSpec
    paths: list[str]
    notes: dict[str, Any] = field(default_factory=dict)
    indexed_keys: list[str] = field(default_factory=list)

    @property
    def parts(self) -> dict[str, list[str]]:
        """The paths of each partition, which change if and only if it is written to."""
        paths_by_partition = defaultdict(list)
        for path in self.paths:
            paths_by_partition[part_of(path)].append(path)
        return dict(paths_by_partition)


class TableChanges(NamedTuple):
    """The changed partitions, their rows, and the ``state`` for the next incremental read."""

    rows: DataFrame
    parts: list[str]
    state: dict[str, list[str]]


class Table:
    """A versioned Parquet table stored at ``path``.

    Set ``partition_by`` (a date column) or ``cluster_by`` (a timestamp column) to partition by
    date. Otherwise the table is bucketed by its merge keys, and the bucket count increases as it
    grows. A merge scans only the partitions that may contain its keys, and rewrites only the
    directories that do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._data = f"{path}/data"
        self._versions = Journal(spark, f"{path}/versions")
        date_column = partition_by or cluster_by
        self._layout = (
            PartitionSpec(partition_by or "_day", date_column)
            if date_column
            else PartitionSpec()
        )

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table was never written or was dropped."""
        number = self._versions.last_number()
        return self._load(number) if number else None

    def read(self, schema_if_missing: StructType | str | None = None) -> DataFrame:
        """Read the current version. A missing table reads as empty if a schema is given."""
        version = self.version()
        if version:
            return self._rows(version, version.paths)
        if schema_if_missing is None:
            raise FileNotFoundError(f"no table has been written to {self._data}")
        return create_empty_df(self._spark, schema_if_missing)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given dates from a date-partitioned table."""
        days = list(days)
        partitions = set(map(str, days))
        return self._read_dated(partitions.__contains__, lambda day: day.isin(days))

    def read_since(self, first: date | None) -> DataFrame:
        """Read a date-partitioned table from ``first`` onward. Return no rows if it is None."""
        return self._read_dated(
            lambda partition: partition >= str(first), lambda day: day >= F.lit(first)
        )

    def read_keys(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        schema_if_missing: StructType | None = None,
    ) -> DataFrame:
        """Read the rows whose key appears in ``keys_df``, using null-safe equality."""
        version = self.version()
        if version is None:
            return self.read(schema_if_missing)
        keys_df = conform_to_schema(
            keys_df, StructType([version.schema[key] for key in keys])
        )
        candidate_paths = self._folders_near(version, keys_df, keys)
        return null_safe_semi_join(self._rows(version, candidate_paths), keys_df, keys)

    def read_changes(self, state: Mapping[str, list[str]]) -> TableChanges:
        """Return the partitions changed since ``state``, detected from metadata alone."""
        version = self.version()
        current = version.parts
        changed = sorted(
            part for part in {*current, *state} if current.get(part) != state.get(part)
        )
        paths = [path for part in changed for path in current.get(part, ())]
        return TableChanges(self._rows(version, paths), changed, current)

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
        *,
        by_day: bool = False,
    ) -> DataFrame:
        """Overwrite the table. Like all write methods, this returns the committed table.

        Set ``by_day`` to skip the shuffle if ``DayPartitioner`` has already partitioned the rows.
        """
        new_version = self._written(
            self._versions.last_number(), rows, self._layout, by_day
        )
        return self._commit(new_version, notes)

    def overwrite_dates(
        self,
        rows: DataFrame,
        also: Iterable[date | str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the date partitions in ``rows``, clear those in ``also``, and keep the rest."""
        if self._layout.day_of is None:
            raise ValueError(
                "only a table that is kept by day can be overwritten by date"
            )
        version = self.version()
        if version is None:
            return self.replace(rows, notes)
        version = self._fitted(version, rows.schema, self._layout)
        new_paths = self._write(rows, version.layout)
        replaced_partitions = {*map(part_of, new_paths), *map(str, also)}
        retained_paths = [
            path for path in version.paths if part_of(path) not in replaced_partitions
        ]
        return self._commit(replace(version, paths=retained_paths + new_paths), notes)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        prefer: Sequence[Column],
        *,
        by_day: bool = False,
    ) -> DataFrame:
        """Merge rows with unique keys, keeping the first row per key when ordered by ``prefer``.

        Set ``by_day`` if the keys determine the date and ``DayPartitioner`` has partitioned the
        rows. Deduplication against existing rows then uses the same kind of partitioning, and the
        result is written without another shuffle.
        """

        def keep_preferred(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            union_df = existing_df.unionByName(new_df)
            dedup_fn = partial(keep_first, prefer=prefer)
            if by_day:
                return DayPartitioner.of(
                    union_df, self._layout.day_of, keys
                ).deduplicate(union_df, dedup_fn)
            return dedup_fn(union_df, keys)

        return self._rewrite(rows, keys, keep_preferred, by_day=by_day)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        withdrawn: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Insert rows, replacing existing rows with the same keys (using null-safe equality).

        Existing rows whose key is in ``withdrawn`` are deleted even if they have no replacement.
        """

        def replace_matches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return null_safe_anti_join(
                existing_df, _get_distinct_keys(keys, new_df, withdrawn), keys
            ).unionByName(new_df)

        return self._rewrite(rows, keys, replace_matches, withdrawn, notes)

    def add_unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert distinct rows not already present, comparing all columns; bucket by ``keys``."""
        version, rows = self.version(), rows.distinct()
        if version is None:
            return self.replace(rows)
        rows = truncate_lineage(rows)
        version = self._fitted(version, rows.schema, self._layout_for(version, keys))
        existing_df = self._rows(version, self._folders_near(version, rows, keys))
        paths_to_compact = _get_paths_to_compact(version)
        output_df = self._rows(version, paths_to_compact).unionByName(
            null_safe_anti_join(rows, existing_df, rows.columns)
        )
        return self._commit(self._exchanged(version, paths_to_compact, output_df), None)

    def compact(self) -> DataFrame:
        """Compact the whole table into a few large files, as merges do for fragmented partitions."""
        version = self.version()
        rows = self._rows(version, version.paths)
        return self._commit(
            self._exchanged(version, version.paths, rows), version.notes
        )

    def drop(self) -> None:
        """Mark the table as dropped. Its files are retained, like those of any earlier version."""
        self._versions.append(_DROP_MARKER)

    def expired_files(self, versions_to_keep: int = 2) -> list[str]:
        """List files from old versions and failed writes for the retention policy to delete.

        Files written since the oldest retained version are excluded, as a commit may be pending.
        """
        version_numbers = range(self._versions.last_number(), 0, -1)[
            : max(versions_to_keep, 1)
        ]
        retained_versions = list(filter(None, map(self._load, version_numbers)))
        if not retained_versions:
            return []
        referenced_paths = {
            path for version in retained_versions for path in version.paths
        }
        cutoff = max(retained_versions[-1].paths, default="")
        expired = []
        files_df = self._spark.read.load(
            self._data, "binaryFile", recursiveFileLookup=True
        )
        for uri in sorted(files_df.inputFiles()):
            folder, name = re.fullmatch(f"{_DATA_FOLDER_PATTERN}(.*)", uri).groups()
            if folder < cutoff and referenced_paths.isdisjoint(
                [folder, f"{folder}/{name}"]
            ):
                expired.append(f"{self._data}/{folder}/{name}")
        return expired + self._index.expired_files(versions_to_keep)

    @property
    def _index(self) -> Self:
        return type(self)(self._spark, f"{self._path}/index")

    def _rewrite(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        withdrawn: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
        by_day: bool = False,
    ) -> DataFrame:
        """Merge rows, rewriting only directories that contain their keys or need compaction."""
        version = self.version()
        if version is None:
            return self.replace(rows, notes, by_day=by_day)
        rows = truncate_lineage(rows)
        changed_keys_df = _get_distinct_keys(keys, rows, withdrawn)
        if notes is None and changed_keys_df.isEmpty():
            return self._rows(version, version.paths)
        version = self._fitted(version, rows.schema, self._layout_for(version, keys))
        affected_paths = sorted(
            {
                *self._folders_holding(version, changed_keys_df, keys),
                *_get_paths_to_compact(version),
            }
        )
        merged_df = merge_fn(self._rows(version, affected_paths), rows)
        new_version = self._exchanged(version, affected_paths, merged_df, by_day)
        if version.layout.follows_from(keys):
            return self._commit(replace(new_version, indexed_keys=[]), notes)
        # Update the index before committing: a stale entry only costs an extra partition scan.
        if version.indexed_keys == list(keys):
            self._index.add_unseen(
                _build_index_entries(rows, keys, version.layout), ["key"]
            )
        else:
            all_rows_df = self._rows(version, version.paths).unionByName(rows)
            self._index.replace(
                _build_index_entries(all_rows_df, keys, version.layout).hint(
                    "rebalance"
                )
            )
        return self._commit(replace(new_version, indexed_keys=list(keys)), notes)

    def _folders_near(
        self, version: TableVersion, keys_df: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Prune partitions, returning the paths that may contain a key from ``keys_df``."""
        if version.layout.is_split and version.layout.follows_from(keys):
            partitions = collect_distinct_values(keys_df, version.layout.label())
        elif version.indexed_keys == list(keys):
            hashes_df = keys_df.select(F.xxhash64(*keys).alias("key"))
            partitions = collect_distinct_values(
                self._index.read_keys(hashes_df, ["key"]), F.col("part")
            )
        else:
            return version.paths
        return [path for path in version.paths if part_of(path) in partitions]

    def _folders_holding(
        self, version: TableVersion, keys_df: DataFrame, keys: Sequence[str]
    ) -> set:
        candidate_paths = self._folders_near(version, keys_df, keys)
        if not candidate_paths:
            return set()
        existing_df = self._scan(version, candidate_paths).select(
            *keys, "_metadata.file_path"
        )
        folder = F.regexp_extract("file_path", _DATA_FOLDER_PATTERN, 1)
        return collect_distinct_values(
            null_safe_semi_join(existing_df, keys_df, keys)
            .select("file_path")
            .distinct(),
            folder,
        )

    def _layout_for(self, version: TableVersion, keys: Sequence[str]) -> PartitionSpec:
        """Choose the partition spec for a merge, adding buckets if they exceed the size limit.

        Buckets are roughly equal in size, so only one is measured.
        """
        layout = version.layout
        if self._layout.day_of or layout.name != self._layout.name:
            return self._layout
        max_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        sample_bucket_paths = next(iter(version.parts.values()), [])
        size = sum(map(Folder(self._spark, self._data).size, sample_bucket_paths))
        num_buckets = layout.buckets * (
            math.ceil(2 * size / max_bytes) if size > max_bytes else 1
        )
        return (
            PartitionSpec(keys=list(keys), buckets=num_buckets)
            if num_buckets > 1
            else layout
        )

    def _fitted(
        self, version: TableVersion, schema: StructType, layout: PartitionSpec
    ) -> TableVersion:
        """Return the version, or a migrated copy if its schema or partition spec differs."""
        if (version.schema.simpleString(), version.layout) == (
            schema.simpleString(),
            layout,
        ):
            return version
        rows = conform_to_schema(self._rows(version, version.paths), schema)
        return self._written(version.number, rows, layout)

    def _written(
        self, number: int, rows: DataFrame, layout: PartitionSpec, by_day: bool = False
    ) -> TableVersion:
        return TableVersion(
            number, rows.schema, layout, self._write(rows, layout, by_day)
        )

    def _exchanged(
        self,
        version: TableVersion,
        replaced_paths: Sequence[str],
        rows: DataFrame,
        by_day: bool = False,
    ) -> TableVersion:
        retained_paths = sorted(set(version.paths) - set(replaced_paths))
        output_df = rows if version.layout.is_split else rows.hint("rebalance")
        return replace(
            version,
            paths=retained_paths + self._write(output_df, version.layout, by_day),
        )

    def _write(
        self, rows: DataFrame, layout: PartitionSpec, by_day: bool = False
    ) -> list[str]:
        folder = f"write={new_run_id()}"
        target = f"{self._data}/{folder}"
        if not layout.is_split:
            rows.write.parquet(target, compression=COMPRESSION)
            return [folder]
        with_partition_df = rows.withColumn(layout.name, layout.part())
        output_df = (
            with_partition_df
            if by_day
            else with_partition_df.hint("rebalance", layout.name)
        )
        output_df.write.parquet(
            target, partitionBy=layout.name, compression=COMPRESSION
        )
        return [f"{folder}/{name}" for name in Folder(self._spark, target).names()]

    def _commit(
        self, version: TableVersion, notes: Mapping[str, Any] | None
    ) -> DataFrame:
        """Commit a modified version as the successor of its base version."""
        manifest = {
            "schema": version.schema.jsonValue(),
            "layout": asdict(version.layout),
            "paths": version.paths,
            "notes": dict(notes or {}),
            "indexed_keys": version.indexed_keys,
        }
        self._versions.append(manifest, after=version.number)
        return self._rows(version, version.paths)

    def _load(self, number: int) -> TableVersion | None:
        manifest = self._versions.read(number)
        if manifest == _DROP_MARKER:
            return None
        # Legacy manifests have no layout. The default matches no spec, so the next merge migrates.
        layout = PartitionSpec(**manifest.pop("layout", {"name": ""}))
        return TableVersion(
            number, StructType.fromJson(manifest.pop("schema")), layout, **manifest
        )

    def _read_dated(
        self,
        partition_filter: Callable[[str], bool],
        condition: Callable[[Column], Column],
    ) -> DataFrame:
        version = self.version()
        can_prune = version.layout == self._layout
        paths = [
            path
            for path in version.paths
            if not can_prune or partition_filter(part_of(path))
        ]
        return self._rows(version, paths).where(
            condition(to_utc_date(self._layout.day_of))
        )

    def _scan(self, version: TableVersion, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(version.schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{path}" for path in paths))

    def _rows(self, version: TableVersion, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, version.schema)
        return self._scan(version, paths).select(*version.schema.names)


class Zone(Mapping[str, DataFrame]):
    """A directory of tables, exposed as a mapping from table name to current DataFrame."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(
        self,
        name: str,
        *,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        path = f"{self.path}/{name}"
        return Table(self.spark, path, partition_by=partition_by, cluster_by=cluster_by)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.table(name).read()
        except FileNotFoundError:
            raise KeyError(name) from None

    def __contains__(self, name: object) -> bool:
        return self.table(str(name)).version() is not None

    def __iter__(self) -> Iterator[str]:
        return (name for name in Folder(self.spark, self.path).names() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def versions(self) -> dict[str, TableVersion]:
        """Return the current version of every table."""
        return {name: self.table(name).version() for name in self}


def create_scratch_zone(spark: SparkSession) -> Zone:
    """Create an empty zone in the cluster's shared scratch directory."""
    return Zone(spark, new_scratch_path(spark))


def _get_distinct_keys(
    keys: Sequence[str], rows: DataFrame, other_df: DataFrame | None
) -> DataFrame:
    keys_df = rows.select(*keys)
    return (
        keys_df if other_df is None else keys_df.unionByName(other_df.select(*keys))
    ).distinct()


def _build_index_entries(
    rows: DataFrame, keys: Sequence[str], layout: PartitionSpec
) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("key"), layout.label().alias("part"))


def _get_paths_to_compact(version: TableVersion) -> list[str]:
    partition_paths = version.parts.values()
    return [
        path
        for paths in partition_paths
        if len(paths) >= MAX_FOLDERS_PER_PART
        for path in paths
    ]
