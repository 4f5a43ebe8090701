"""Serving tables for dashboards, with change detection to minimize writes."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from flightmarts.functions.times import (
    to_epoch_millis,
    session_tz_to_utc,
    to_timestamp_column,
    format_iso_timestamp,
)
from flightmarts.operators.fingerprint import fingerprint
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table, Zone

# Minimum refresh interval, in seconds, for large or slowly changing tables.
MIN_REFRESH_SECONDS = {
    "dim_airport": 86_400,
    "dim_route": 86_400,
    "dim_fuel": 86_400,
    "dim_date": 86_400,
    "gold_official_traffic": 86_400,
    "gold_fuel_price_series": 21_600,
    "gold_route_performance": 3_600,
    "gold_sector_analysis": 3_600,
}


class PublishResult(NamedTuple):
    """The outcome of publishing one table: ``published``, ``unchanged`` or ``deferred``."""

    table_name: str
    action: str
    rows_written: int
    rows_served: int


class ServingCopy(Zone):
    """A zone that fully refreshes small tables on change and syncs growing ones incrementally.

    A table's fingerprint or watermark is committed atomically with its data, so a failure can
    never leave the two out of sync.
    """

    def publish(
        self, name: str, df: DataFrame, now: datetime, floor_seconds: int = 0
    ) -> PublishResult:
        """Overwrite the table if its content changed, at most once every ``floor_seconds``."""
        table = self.table(name)
        checksum = fingerprint(df)
        version = table.version()
        if version:
            metadata = version.notes
            if metadata["digest"] == checksum.digest:
                return PublishResult(name, "unchanged", 0, metadata["rows"])
            age = now - datetime.fromisoformat(metadata["published_at"])
            if floor_seconds and age < timedelta(seconds=floor_seconds):
                return PublishResult(name, "deferred", 0, metadata["rows"])
        table.replace(df, notes={**checksum._asdict(), "published_at": now.isoformat()})
        return PublishResult(name, "published", checksum.rows, checksum.rows)

    def sync(
        self, name: str, df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> int:
        """Upsert rows newer than the watermark, cast to plain types, and return the row count.

        ``max_rows`` defers the newest rows to the next sync. Rows with the same timestamp always
        stay in one batch, because the watermark would otherwise skip the remainder. Use
        ``sync_days`` for late-arriving rows at or before the watermark.
        """
        state = self._progress(name, df)
        ts_col = F.col("collected_at")
        batch_df = df
        if state.get("mark"):
            batch_df = batch_df.where(
                ts_col > to_timestamp_column(datetime.fromisoformat(state["mark"]))
            )
        if max_rows is not None:
            cutoff = (
                batch_df.select(ts_col)
                .orderBy(ts_col)
                .limit(max_rows)
                .agg(F.max(ts_col))
                .first()[0]
            )
            batch_df = batch_df.where(ts_col <= to_timestamp_column(cutoff))
        batch_df = truncate_lineage(batch_df)
        row_count, watermark = batch_df.agg(F.count("*"), F.max(ts_col)).first()
        if row_count or not state:
            self._send(
                name,
                batch_df,
                keys,
                {"mark": watermark and watermark.isoformat()},
                afresh=not state,
            )
        return row_count

    def sync_days(self, name: str, source: Table, keys: Sequence[str]) -> int:
        """Like ``sync``, but upsert each daily source partition that changed since the last sync.

        Unlike a watermark, this never misses late-arriving rows. Unchanged partitions are not read.
        """
        state = self._progress(name, source.read())
        changes = source.read_changes(state.get("days", {}))
        if not changes.parts and state:
            return 0
        partition_col = source.version().layout.day_of or "collected_at"
        self._send(
            name, changes.rows, keys, {"days": changes.state}, not state, partition_col
        )
        return changes.rows.count()

    def _progress(self, name: str, df: DataFrame) -> dict[str, Any]:
        """Return the saved sync state, or ``{}`` if the table is missing or its schema changed."""
        version = self.table(name).version()
        schema_matches = (
            version
            and version.schema.simpleString()
            == _prepare_for_export(df).schema.simpleString()
        )
        return version.notes if schema_matches else {}

    def _send(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        metadata: dict[str, Any],
        afresh: bool,
        partition_col: str = "collected_at",
    ) -> None:
        table = self.table(name, cluster_by=partition_col)
        if afresh:
            table.replace(_prepare_for_export(df), metadata)
        else:
            table.upsert(_prepare_for_export(df), keys, notes=metadata)


def to_plain_types(df: DataFrame) -> DataFrame:
    """Cast columns to types that any data store supports: strings, integers and doubles."""
    return df.select(
        *(_cast_to_plain_type(field).alias(field.name) for field in df.schema)
    )


def _prepare_for_export(df: DataFrame) -> DataFrame:
    return to_plain_types(
        df.withColumn("collected_ms", to_epoch_millis("collected_at"))
    )


def _cast_to_plain_type(field: StructField) -> Column:
    column = F.col(field.name)
    match field.dataType.typeName():
        case "boolean":
            return column.cast("int")
        case "decimal":
            return column.cast("double")
        case "date":
            return column.cast("string")
        case "timestamp_ntz":
            return format_iso_timestamp(column)
        case "timestamp":
            return format_iso_timestamp(session_tz_to_utc(column))
        case "array" | "map" | "struct":
            return F.to_json(column)
    return column
