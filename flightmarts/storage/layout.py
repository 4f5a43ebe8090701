"""Table partitioning that limits a small change to a few partitions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.times import to_utc_date

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by the date of the ``day_of`` column or, if unset, by hash bucket of ``keys``.

    Partition directories are named ``<name>=<value>``. A single-bucket table is unpartitioned.
    """

    name: str = "_bucket"
    day_of: str | None = None
    keys: list[str] = field(default_factory=list)
    buckets: int = 1

    @property
    def is_split(self) -> bool:
        """Whether the table can have more than one partition."""
        return self.day_of is not None or self.buckets > 1

    def part(self) -> Column:
        """Return the partition expression: a row's date or hash bucket."""
        if self.day_of:
            return to_utc_date(self.day_of)
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def follows_from(self, keys: Sequence[str]) -> bool:
        """Return whether the given columns determine a row's partition."""
        return self.day_of in keys if self.day_of else set(self.keys) <= set(keys)

    def label(self) -> Column:
        """Return a row's partition value as it appears in directory names."""
        if not self.is_split:
            return F.lit("")
        return F.coalesce(self.part().cast("string"), F.lit(NULL_PARTITION))


def part_of(folder: str) -> str:
    """Extract the partition value from ``write=<id>/<name>=<value>``; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
