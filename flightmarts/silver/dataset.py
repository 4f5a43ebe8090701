"""Base class for transforming one type of raw record into a Silver table."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.operators.dedup import keep_first, latest_first_order


class Dataset(ABC):
    """Rules for a Silver table, defined by subclasses and applied by ``current`` and ``rejected``.

    Rows with the same key are ranked by a total order over the Silver columns. Deduplication is
    therefore associative: the result is the same however the input is split into batches.
    """

    name: str
    keys: tuple[str, ...]
    quarantine_reason: str | None = None
    cluster_by: str | None = None

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Add the helper columns that ``is_valid`` and ``clean`` share."""
        return raw_df

    def is_valid(self) -> Column:
        """Return the validation predicate for parsed rows. Null is treated as invalid."""
        return F.lit(True)

    @abstractmethod
    def clean(self, valid_df: DataFrame) -> DataFrame:
        """Transform valid rows to the Silver schema."""

    def prefer(self) -> list[Column]:
        """Return the sort order for deduplication; the first row per key is kept."""
        return latest_first_order()

    def complete(self, deduped_df: DataFrame) -> DataFrame:
        """Apply transformations that are too expensive to run before deduplication."""
        return deduped_df

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Validate, clean and deduplicate raw rows into Silver rows."""
        cleaned_df = self.clean(self.parse(raw_df).where(self.is_valid()))
        return self.complete(keep_first(cleaned_df, self.keys, self.prefer()))

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows with all raw columns and their ``quarantine_reason``."""
        invalid_df = self.parse(raw_df).where(~self.is_valid().eqNullSafe(True))
        reason = F.lit(self.quarantine_reason).cast("string")
        return invalid_df.select(*raw_df.columns, reason.alias("quarantine_reason"))
