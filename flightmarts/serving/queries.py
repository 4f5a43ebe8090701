"""Serving jobs that read a raw data directory and write to a new workspace."""

from collections import ChainMap
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.marts.gold import build_gold, register_marts
from flightmarts.operators.conform import create_small_df, union_all
from flightmarts.plans.steps import run_steps
from flightmarts.plans.views import Views
from flightmarts.quality.queries import quality_report
from flightmarts.serving.bundle import (
    BUNDLED_MARTS,
    build_dashboard_datasets,
    export_bundle,
)
from flightmarts.serving.copy import MIN_REFRESH_SECONDS, PublishResult, ServingCopy
from flightmarts.serving.explorer import catalog, register_lake_views
from flightmarts.serving.mirrors import SERVED_MARTS, SUMMARY, Target, publish_lake
from flightmarts.serving.summary import store_site_summary, summary_time
from flightmarts.serving.workbench import LEADERBOARDS, query_leaderboards
from flightmarts.session import map_concurrently
from flightmarts.sources.raw import RawZone
from flightmarts.storage.exports import write_csv
from flightmarts.storage.files import utc_now
from flightmarts.storage.lake import Lake
from flightmarts.storage.scratch import truncate_lineage, new_scratch_path
from flightmarts.storage.table import create_scratch_zone
from flightmarts.warehouse.star import build_warehouse, build_table_inventory

# How far the first of two runs is backdated, to show the incremental work done by the second.
SYNC_INTERVAL = timedelta(hours=24)
PUBLISH_INTERVAL = timedelta(hours=2)


def serving_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync ``fact_flights`` as of a day ago and as of now, and show which run wrote each row."""
    raw = RawZone(spark, data_dir)
    serving = ServingCopy(spark, new_scratch_path(spark))
    now = raw.now("flight_reports") or utc_now()
    for run, as_of in enumerate((now - SYNC_INTERVAL, now), start=1):
        flights_df = Views(raw.as_of(as_of)).warehouse["fact_flights"]
        serving.sync(
            "fact_flights", flights_df.withColumn("sync_run", F.lit(run)), ["flight_id"]
        )
    return serving["fact_flights"].select(
        "flight_id",
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        "actual_arrival",
        "status",
        "delay_minutes",
        "cancelled",
        "collected_ms",
        "sync_run",
    )


def serving_static_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five tables as of two hours ago and as of now; return the second run's results."""
    raw = RawZone(spark, data_dir)
    serving = ServingCopy(spark, new_scratch_path(spark))
    now = raw.now("flight_reports", "airport_records", "bus_messages") or utc_now()

    def publish_as_of(as_of: datetime) -> list[PublishResult]:
        views = Views(raw.as_of(as_of))
        tables = {
            "silver_airports": (views.silver["airports"], "dim_airport"),
            "fuel_price_series": (
                views.marts["fuel_price_series"],
                "gold_fuel_price_series",
            ),
            "sector_analysis": (views.marts["sector_analysis"], "gold_sector_analysis"),
            "dim_airline": (views.warehouse["dim_airline"], "dim_airline"),
            "delay_analysis": (views.marts["delay_analysis"], "gold_delay_analysis"),
        }

        def publish_table(name: str) -> PublishResult:
            df, serving_name = tables[name]
            min_refresh_seconds = MIN_REFRESH_SECONDS.get(serving_name, 0)
            return serving.publish(
                name, truncate_lineage(df), as_of, min_refresh_seconds
            )

        return list(map_concurrently(spark, tables, publish_table).values())

    publish_as_of(now - PUBLISH_INTERVAL)
    schema = "table_name string, action string, rows_written bigint, rows_served bigint"
    return create_small_df(spark, publish_as_of(now), schema)


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the headline metrics and the latest data timestamp."""
    warehouse = Views.over(spark, data_dir).warehouse
    return store_site_summary(
        warehouse, create_scratch_zone(spark).table("site_summary")
    )


def mart_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard top-N queries against the mart views and export the result as CSV."""
    views = Views.over(spark, data_dir)
    views.warehouse.compute("fact_flights")
    register_marts(
        {spec.mart: views.marts[spec.mart] for spec in LEADERBOARDS.values()}
    )
    leaderboards_df = truncate_lineage(query_leaderboards(spark))
    write_csv(leaderboards_df.coalesce(1), f"{new_scratch_path(spark)}/leaderboards")
    return leaderboards_df


def web_bundle_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the dashboard's static JSON files, and list them by dataset."""
    views = Views.over(spark, data_dir)
    views.warehouse.compute(
        "fact_flights", "fact_positions", "weather", "dim_airport", "dim_route"
    )
    views.warehouse.compute("real_flights", "dim_airline")
    views.marts.compute(*BUNDLED_MARTS)
    forecasts_df = views.silver["weather_forecast"]
    now = views.raw.clock("notice_reports")
    datasets = build_dashboard_datasets(
        views.warehouse, views.marts, views.live_aircraft, forecasts_df, now
    )
    return export_bundle(spark, datasets, path or new_scratch_path(spark))


def serving_mirror_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all serving tables to one target and the marts to another; list their tables."""
    views = Views.over(spark, data_dir)
    lake = _build_lake(views)
    quality_report(spark, data_dir, lake.quality_path)
    targets = [
        Target("primary", new_scratch_path(spark)),
        Target("mirror", new_scratch_path(spark), SERVED_MARTS),
    ]
    publish_lake(lake, views.live_aircraft, targets, utc_now())

    def build_target_inventory(target: Target) -> DataFrame:
        serving = ServingCopy(spark, target.path)
        as_of = summary_time(serving[SUMMARY]).alias("as_of")
        target_name = F.lit(target.name).alias("target")
        return truncate_lineage(build_table_inventory(serving)).select(
            target_name, "table_name", "row_count", as_of
        )

    return union_all(map(build_target_inventory, targets))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON catalog of stored tables and marts, and list their columns and row counts."""
    lake = _build_lake(Views.over(spark, data_dir))
    catalog_df = truncate_lineage(catalog(register_lake_views(lake)))
    export_bundle(spark, {"catalog": catalog_df}, f"{lake.path}/explorer")
    return catalog_df.select("table_name", "layer", "row_count", F.inline("columns"))


def _build_lake(views: Views) -> Lake:
    """Create a new lake and build its warehouse and marts from the raw tables."""
    lake = Lake(views.raw.spark, new_scratch_path(views.raw.spark))
    now = views.raw.clock("flight_reports")
    inputs = ChainMap(lake.warehouse, views.silver)
    steps = {
        "warehouse": lambda: sorted(
            build_warehouse(views.warehouse_sources, lake.warehouse, now)
        ),
        "gold": lambda: sorted(build_gold(inputs, lake.gold)),
    }
    run_steps(steps, lake.run_reports)
    return lake
