"""Batch source definitions that normalise provider responses into input records for Silver."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.operators.conform import conform_to_schema, to_schema, union_all
from flightmarts.plans.views import Views
from flightmarts.providers import bulletins, csv_files, cubes, flights, weather
from flightmarts.silver.airports import Airports
from flightmarts.silver.dataset import Dataset
from flightmarts.silver.flights import Flights
from flightmarts.silver.notices import Notices
from flightmarts.silver.published import OfficialPassengers, Routes
from flightmarts.silver.side_sources import SIDE_SOURCES
from flightmarts.silver.weather import Forecasts, Weather
from flightmarts.sources.schemas import BUS_RECORD_SCHEMAS, RAW_TABLE_SCHEMAS

# Arrival order is defined by payload ID, then by the record's position within the payload.
ARRIVAL_ORDER_DDL = "seq struct<payload_id: bigint, item_no: bigint>"


class SnapshotAirports(Airports):
    """Airports from the collector's snapshots."""

    name = "recorded_airports"


class DownloadedAirports(Airports):
    """Airports from downloaded lists, used only when missing from the snapshots."""

    name = "listed_airports"


@dataclass(frozen=True)
class Source:
    """A dataset with its input feeds, Bronze schema and normalisation function."""

    dataset: Dataset
    feeds: tuple[str, ...]
    schema: str
    normalise: Callable[[DataFrame, Views], DataFrame]

    def records(self, payloads: DataFrame, views: Views) -> DataFrame:
        """Normalise payloads, casting reported timestamps to strings to match the raw tables."""
        normalised_df = self.normalise(payloads, views)
        timestamp_strings = {
            name: F.translate(F.col(name).cast("string"), " ", "T")
            for name, dtype in normalised_df.drop("collected_at").dtypes
            if dtype == "timestamp_ntz"
        }
        records_df = normalised_df.withColumns(
            {**timestamp_strings, "seq": F.struct("payload_id", "item_no")}
        )
        return conform_to_schema(records_df, self.schema)


def _flights(payloads: DataFrame, views: Views) -> DataFrame:
    schedule_reports = flights.parse_schedule_reports(
        payloads, views.silver["airports"]
    )
    return union_all([flights.parse_movement_reports(payloads), schedule_reports])


def _normalise_observations(payloads: DataFrame, _views: Views) -> DataFrame:
    # Cast to decimal to avoid scientific notation for large values, which Silver cannot parse.
    visibility = F.col("visibility_m").try_cast("decimal(38,6)")
    return weather.observations(payloads).withColumn("visibility_m", visibility)


def _forecasts(payloads: DataFrame, views: Views) -> DataFrame:
    return weather.forecasts(payloads, views.raw.code_lists)


def _normalise_passengers(payloads: DataFrame, _views: Views) -> DataFrame:
    column_renames = {"fetched_at": "collected_at", "cell": "item_no"}
    return cubes.parse_passenger_cells(payloads).withColumnsRenamed(column_renames)


def _airports(payloads: DataFrame, views: Views) -> DataFrame:
    airports = csv_files.airport_list(payloads, views.raw.code_lists)
    return airports.withColumnsRenamed({"airport_icao": "icao", "line_no": "item_no"})


def _normalise_routes(payloads: DataFrame, views: Views) -> DataFrame:
    routes = csv_files.route_list(payloads, views.silver["airports"])
    return routes.withColumnRenamed("line_no", "item_no")


def _normalise_notices(payloads: DataFrame, _views: Views) -> DataFrame:
    return bulletins.notices(payloads)


def _side_source(
    name: str, feed: str, normalise: Callable[[DataFrame], DataFrame]
) -> Source:
    """Build a source that wraps records as bus messages, so Silver's bus rules apply."""

    def to_messages(payloads: DataFrame, _views: Views) -> DataFrame:
        record_json = F.to_json(F.struct(*to_schema(BUS_RECORD_SCHEMAS[name]).names))
        return normalise(payloads).withColumns(
            {"topic": F.lit(feed), "payload": record_json}
        )

    return Source(
        SIDE_SOURCES[name], (feed,), _bronze_schema_for("bus_messages"), to_messages
    )


def _bronze_schema_for(raw_table: str) -> str:
    return RAW_TABLE_SCHEMAS[raw_table].replace("seq bigint", ARRIVAL_ORDER_DDL)


_FLIGHT_FEEDS = (*flights.MOVEMENT_FEEDS, flights.SCHEDULE_FEED)
_FORECAST = f"{ARRIVAL_ORDER_DDL}, collected_at timestamp_ntz, {BUS_RECORD_SCHEMAS['weather_forecast']}"

SOURCES = {
    source.dataset.name: source
    for source in (
        Source(
            Flights(), _FLIGHT_FEEDS, _bronze_schema_for("flight_reports"), _flights
        ),
        Source(
            Weather(),
            ("metar", "city_weather"),
            _bronze_schema_for("weather_reports"),
            _normalise_observations,
        ),
        Source(Forecasts(), ("forecast",), _FORECAST, _forecasts),
        Source(
            OfficialPassengers(),
            ("cube",),
            _bronze_schema_for("official_passengers"),
            _normalise_passengers,
        ),
        Source(
            DownloadedAirports(),
            ("airports_csv",),
            _bronze_schema_for("airport_records"),
            _airports,
        ),
        Source(
            Routes(),
            ("routes_csv",),
            _bronze_schema_for("route_records"),
            _normalise_routes,
        ),
        Source(
            Notices(),
            ("notams",),
            _bronze_schema_for("notice_reports"),
            _normalise_notices,
        ),
        _side_source("weather_taf", "taf", bulletins.terminal_forecasts),
        _side_source("fuel", "fuel", bulletins.fuel_quotes),
    )
}
