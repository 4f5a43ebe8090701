"""Publish the dashboard's serving tables to multiple mirrored targets."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from flightmarts.analytics.insights import insight_stories
from flightmarts.marts.gold import MARTS, VIEW_PREFIX
from flightmarts.operators.conform import create_small_df
from flightmarts.serving.copy import MIN_REFRESH_SECONDS, ServingCopy
from flightmarts.serving.summary import compute_headline_metrics, to_summary_rows
from flightmarts.session import map_concurrently, run_concurrently
from flightmarts.storage.files import to_json
from flightmarts.storage.lake import Lake
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.warehouse.star import TABLES

log = logging.getLogger(__name__)

# Incrementally synced tables and their upsert keys. All other tables are fully refreshed.
INCREMENTAL_TABLES = {
    "fact_flights": ("flight_id",),
    "weather": ("station_icao", "observed_at"),
}

FULL_REFRESH_TABLES = (
    *(name for name, table in TABLES.items() if table.key),
    "fact_emissions",
)
SERVED_MARTS = tuple(VIEW_PREFIX + name for name in MARTS)
STORIES = "site_stories"
OPERATIONS = "site_ops"
SUMMARY = "site_summary"
SERVING_TABLES = (
    *INCREMENTAL_TABLES,
    *FULL_REFRESH_TABLES,
    *SERVED_MARTS,
    STORIES,
    OPERATIONS,
    SUMMARY,
)


class PublishingError(RuntimeError):
    """Raised when publishing fails for every target."""


@dataclass(frozen=True)
class Target:
    """A serving copy and its assigned tables. ``strict`` blocks publishing after a failed check."""

    name: str
    path: str
    tables: Collection[str] = SERVING_TABLES
    strict: bool = False

    def __post_init__(self):
        if unknown := sorted(set(self.tables) - set(SERVING_TABLES)):
            raise ValueError(
                f"target {self.name} is assigned unknown tables: {unknown}"
            )


def operations(lake: Lake) -> DataFrame:
    """Return one row with the lake's latest run report and quality report as JSON."""
    reports = [
        to_json(report_log.latest())
        for report_log in (lake.run_reports, lake.quality_reports)
    ]
    return create_small_df(
        lake.spark, [reports], "run_report string, quality_report string"
    )


def publish_lake(
    lake: Lake,
    live_aircraft_df: DataFrame,
    targets: Sequence[Target],
    now: datetime,
    checks_failed: bool = False,
    status_agg_df: DataFrame | None = None,
) -> dict[str, dict[str, Any]]:
    """Publish to each target and return its ``status`` and per-table results.

    Each target keeps its own sync state, so new targets are backfilled automatically. A failed
    target does not block the others and catches up on the next run; an error is raised only if
    all fail. Pass ``status_agg_df`` (flight aggregates by status) to build the summary and the
    stories without scanning the flight fact table.
    """
    warehouse = dict(lake.warehouse)
    marts = dict(lake.gold)
    # Exclude the live weather story, which would go stale within minutes of being stored.
    stories_df = insight_stories(
        warehouse, marts, live_aircraft_df, status_agg_df
    ).where("story != 'live-weather'")
    stories_df, summary_df = run_concurrently(
        lake.spark,
        lambda: truncate_lineage(stories_df),
        lambda: truncate_lineage(
            to_summary_rows(compute_headline_metrics(warehouse, status_agg_df))
        ),
    )
    snapshots = {name: warehouse[name] for name in FULL_REFRESH_TABLES}
    snapshots |= {VIEW_PREFIX + name: marts[name] for name in MARTS}
    snapshots |= {STORIES: stories_df, OPERATIONS: operations(lake)}
    targets_by_name = {target.name: target for target in targets}

    def publish_target(name: str) -> dict[str, Any]:
        if checks_failed and targets_by_name[name].strict:
            return {"status": "blocked"}
        try:
            return {
                "status": "published",
                **_sync_target(targets_by_name[name], lake, snapshots, summary_df, now),
            }
        except Exception as error:
            log.exception("target %s could not be published", name)
            return {"status": "failed", "error": f"{type(error).__name__}: {error}"}

    results = map_concurrently(lake.spark, targets_by_name, publish_target)
    if {result["status"] for result in results.values()} == {"failed"}:
        raise PublishingError(to_json(results))
    return results


def _sync_target(
    target: Target,
    lake: Lake,
    snapshots: Mapping[str, DataFrame],
    summary_df: DataFrame,
    now: datetime,
) -> dict[str, Any]:
    serving = ServingCopy(lake.spark, target.path)

    def refresh_table(name: str) -> str:
        return serving.publish(
            name, snapshots[name], now, MIN_REFRESH_SECONDS.get(name, 0)
        ).action

    def sync_table(name: str) -> int:
        return serving.sync_days(
            name, lake.warehouse.table(name), INCREMENTAL_TABLES[name]
        )

    actions, rows_sent = run_concurrently(
        lake.spark,
        lambda: map_concurrently(
            lake.spark, sorted(snapshots.keys() & target.tables), refresh_table
        ),
        lambda: map_concurrently(
            lake.spark, sorted(INCREMENTAL_TABLES.keys() & target.tables), sync_table
        ),
    )
    for name in set(SERVING_TABLES).intersection(serving) - {*target.tables, SUMMARY}:
        serving.table(name).drop()
        actions[name] = "dropped"
    # Write the summary last, because readers use its timestamp as the whole copy's as-of time.
    actions[SUMMARY] = serving.publish(SUMMARY, summary_df, now).action
    return {"actions": actions, "rows_sent": rows_sent}
