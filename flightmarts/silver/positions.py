"""Position reports, deduplicated to the latest position per aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.aircraft import classify_aircraft
from flightmarts.enrichment.emissions import estimate_emissions
from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.functions.geo import is_valid_coordinate
from flightmarts.functions.numbers import finite_or_null
from flightmarts.silver.dataset import Dataset

TELEMETRY_COLUMNS = ("altitude", "velocity", "heading", "vertical_rate")


def is_valid_position() -> Column:
    """Return whether a report has a non-null ``icao24`` and valid coordinates."""
    return F.col("icao24").isNotNull() & is_valid_coordinate("latitude", "longitude")


def with_finite_telemetry(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite telemetry values with null."""
    return df.withColumns({name: finite_or_null(name) for name in TELEMETRY_COLUMNS})


class LatestPositions(Dataset):
    """The latest valid report per ``icao24``. Nulls are not forward-filled from older reports."""

    name = "positions"
    keys = ("icao24",)
    quarantine_reason = "invalid icao24 or out-of-range coordinates"

    def is_valid(self) -> Column:
        return is_valid_position()

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return with_finite_telemetry(valid_df)


class Positions(LatestPositions):
    """The latest positions, enriched with aircraft class and CO2 emission rate."""

    def __init__(self, lookups: AircraftLookups):
        self._lookups = lookups

    def complete(self, deduped_df: DataFrame) -> DataFrame:
        classified_df = classify_aircraft(deduped_df, self._lookups)
        return estimate_emissions(classified_df, self._lookups.performance).select(
            "icao24",
            "callsign",
            "registration",
            "aircraft_type",
            "latitude",
            "longitude",
            *TELEMETRY_COLUMNS,
            "aircraft_class",
            "is_cargo",
            "is_military",
            "emitter_class",
            "operator_name",
            "fuel_burn_kg_per_hour",
            "co2_kg_per_hour",
            "co2_estimated",
            "data_source",
            "collected_at",
            "seq",
        )
