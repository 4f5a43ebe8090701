"""Warehouse loads from a raw directory into a new scratch location. Each returns what it wrote."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.functions.times import to_utc_date, to_timestamp_column
from flightmarts.plans.views import Views
from flightmarts.session import run_concurrently
from flightmarts.silver.airports import Airports
from flightmarts.silver.published import Routes
from flightmarts.silver.store import SilverStore
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path
from flightmarts.storage.table import Zone, create_scratch_zone
from flightmarts.warehouse.dimensions import classify_upsert_actions
from flightmarts.warehouse.star import (
    build_warehouse,
    build_table_inventory,
    load_table,
    plan_table,
)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole star schema and list its tables with their row counts."""
    views = Views.over(spark, data_dir)
    now = views.raw.clock("flight_reports")
    return build_table_inventory(
        build_warehouse(views.warehouse_sources, create_scratch_zone(spark), now)
    )


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight fact table."""
    return _load(spark, data_dir, "fact_flights")


def fact_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot of aircraft positions."""
    return _load(spark, data_dir, "fact_positions")


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airlines with their latest names."""
    return _load(spark, data_dir, "dim_airline")


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published routes with their distances, and quarantine the invalid ones."""
    views = Views.over(spark, data_dir)
    lake_path = new_scratch_path(spark)
    warehouse = Zone(spark, f"{lake_path}/warehouse")
    routes_df, _ = run_concurrently(
        spark,
        lambda: load_table(warehouse, "dim_route", views.warehouse["dim_route"]),
        lambda: SilverStore(spark, lake_path).reject(
            views.raw.table("route_records"), Routes()
        ),
    )
    return routes_df


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension through the date of the latest flight report."""
    return _load(spark, data_dir, "dim_date")


def dim_airport_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest daily airport snapshot and return each airport with its load action."""
    raw = RawZone(spark, data_dir)
    warehouse = create_scratch_zone(spark)
    records_df = raw.table("airport_records")
    is_latest_date = to_utc_date("collected_at") == to_utc_date(
        to_timestamp_column(raw.now("airport_records"))
    )

    def build_dimension(batch_df: DataFrame) -> DataFrame:
        return plan_table(
            spark, "dim_airport", {Airports.name: Airports().current(batch_df)}, None
        )

    before_df = load_table(
        warehouse, "dim_airport", build_dimension(records_df.where(~is_latest_date))
    )
    snapshot_df = build_dimension(records_df.where(is_latest_date))
    after_df = load_table(warehouse, "dim_airport", snapshot_df)
    # Exclude these from change detection so that a re-fetched airport is not marked as updated.
    ignored_cols = ("scheduled_service", "collected_at", "seq")
    actions_df = classify_upsert_actions(
        before_df, snapshot_df.drop(*ignored_cols), "airport_icao"
    )
    return after_df.drop(*ignored_cols).join(actions_df, "airport_icao")


def _load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return load_table(
        create_scratch_zone(spark),
        table_name,
        Views.over(spark, data_dir).warehouse[table_name],
    )
