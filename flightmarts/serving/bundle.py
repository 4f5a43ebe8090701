"""Export the static JSON bundle that lets the dashboard render without a backend."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.analytics.airports import filter_active_notices, add_traffic_metrics
from flightmarts.analytics.airspace import select_map_positions
from flightmarts.analytics.delays import status_mix
from flightmarts.analytics.insights import insight_stories
from flightmarts.analytics.network import build_route_network
from flightmarts.analytics.stations import build_forecast_board, get_latest_observations
from flightmarts.functions.times import TimestampLike
from flightmarts.operators.conform import create_small_df
from flightmarts.quality.freshness import freshness
from flightmarts.serving.explorer import catalog, register_lake_views
from flightmarts.serving.mirrors import INCREMENTAL_TABLES, operations
from flightmarts.serving.summary import compute_headline_metrics
from flightmarts.session import map_concurrently
from flightmarts.storage.exports import BYTES_PER_DOCUMENT, write_json_documents
from flightmarts.storage.files import Folder, to_json, utc_now
from flightmarts.storage.lake import Lake
from flightmarts.streaming.live_state import filter_live_positions

BUNDLE_FORMAT = 1

BUNDLED_MARTS = (
    "airport_metrics",
    "airline_rankings",
    "delay_analysis",
    "weather_impact",
    "seasonal_trends",
    "fuel_price_series",
    "aircraft_class_mix",
    "emission_factors",
    "notice_summary",
)

# Sort keys for each dataset, applied across all its pages. A "-" prefix means descending.
SORT_KEYS = {
    "airport_metrics": "-total_flights airport_icao",
    "airline_rankings": "rank",
    "delay_analysis": "-flight_count status",
    "weather_impact": "-flight_count weather_condition",
    "seasonal_trends": "flight_date hour_of_day",
    "fuel_price_series": "price_date region",
    "aircraft_class_mix": "-aircraft aircraft_class",
    "emission_factors": "-co2_kg_per_hour aircraft_type",
    "notice_summary": "-notam_count icao_location notam_type",
    "stories": "story",
    "airports": "airport_icao",
    "routes": "-total_flights origin destination airline",
    "fleet": "type_icao",
    "status_mix": "-flight_count status",
    "positions": "icao24",
    "observations": "station_icao",
    "forecasts": "station_icao",
    "notices": "icao_location notam_id",
    "catalog": "table_name",
    "feed_health": "dataset",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def build_dashboard_datasets(
    warehouse: Mapping[str, DataFrame],
    marts: Mapping[str, DataFrame],
    live_positions: DataFrame,
    forecasts: DataFrame,
    now: TimestampLike,
) -> dict[str, DataFrame]:
    """Build the dashboard's datasets, keyed by the names it uses to load them."""
    airports = warehouse["dim_airport"]
    flights = warehouse["fact_flights"]
    return {
        **{name: marts[name] for name in BUNDLED_MARTS},
        "kpis": compute_headline_metrics(warehouse),
        "stories": insight_stories(warehouse, marts, live_positions),
        "airports": add_traffic_metrics(airports, marts["airport_metrics"]),
        "routes": build_route_network(warehouse["dim_route"], flights, airports),
        "fleet": warehouse["dim_aircraft"],
        "status_mix": status_mix(flights),
        "positions": select_map_positions(live_positions),
        "observations": get_latest_observations(warehouse["weather"]),
        "forecasts": build_forecast_board(forecasts, airports),
        "notices": filter_active_notices(warehouse["fact_notams"], now),
    }


def load_dashboard_datasets(lake: Lake, now: TimestampLike) -> dict[str, DataFrame]:
    """Build the dashboard datasets from a stored lake, adding job status, freshness and catalog."""
    silver = lake.silver_tables
    warehouse = dict(lake.warehouse)
    live_positions = filter_live_positions(silver["positions"])
    forecasts = silver["weather_forecast"]
    return build_dashboard_datasets(
        warehouse, dict(lake.gold), live_positions, forecasts, now
    ) | {
        "operations": operations(lake),
        "freshness": freshness(
            {name: warehouse[name] for name in INCREMENTAL_TABLES}, now
        ),
        "catalog": catalog(register_lake_views(lake)),
    }


def export_bundle(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    path: str,
    page_bytes: int = BYTES_PER_DOCUMENT,
) -> DataFrame:
    """Write the datasets to a new directory and return their record and file counts.

    Each dataset is split into one or more ``<name>/page-<n>.json`` files, each a sorted JSON
    array of up to roughly ``page_bytes``. ``manifest.json`` is written last, so its presence
    marks the bundle as complete.
    """

    def export_dataset(name: str) -> dict:
        sort_keys = SORT_KEYS.get(name, "").split()
        sort_order = [
            F.desc(key[1:]) if key[0] == "-" else F.asc_nulls_last(key)
            for key in sort_keys
        ]
        df = datasets[name].orderBy(*sort_order) if sort_order else datasets[name]
        json_rows = df.select(F.to_json(F.struct("*"), _JSON_OPTIONS))
        record_count, pages = write_json_documents(
            json_rows, f"{path}/{name}", "[]", bytes_per_document=page_bytes
        )
        return {"records": record_count, "files": [f"{name}/{page}" for page in pages]}

    manifest_entries = map_concurrently(spark, datasets, export_dataset)
    manifest = {
        "format": BUNDLE_FORMAT,
        "generated_at": utc_now(),
        "datasets": manifest_entries,
    }
    Folder(spark, path).write_text("manifest.json", to_json(manifest))
    rows = [
        (name, entry["records"], len(entry["files"]))
        for name, entry in manifest_entries.items()
    ]
    return create_small_df(spark, rows, "dataset string, records bigint, files int")
