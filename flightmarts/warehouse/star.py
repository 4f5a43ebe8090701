"""Star schema table definitions and the job that loads them from Silver."""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.times import TimestampLike
from flightmarts.operators.conform import conform_to_schema, create_empty_df, union_all
from flightmarts.session import map_concurrently
from flightmarts.storage.table import Zone
from flightmarts.warehouse import dimensions, facts


@dataclass(frozen=True)
class StarTable:
    """A warehouse table's schema and Silver source table.

    Only dimensions have a key. Incremental fact tables use row-level transformations, and
    ``by_day_of`` names the timestamp column that partitions both the table and its source by date.
    """

    source: str | None
    schema: str
    key: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    by_day_of: str | None = None


TABLES = {
    "dim_date": StarTable(
        None,
        """calendar_date date, year int, month int, day int, day_of_week int, quarter int,
           is_weekend boolean, month_name string""",
        key=("calendar_date",),
    ),
    "dim_airport": StarTable(
        "airports",
        """airport_icao string, airport_name string, airport_type string, latitude_deg double,
           longitude_deg double, elevation_ft double, iso_country string, municipality string,
           iata_code string, scheduled_service string, collected_at timestamp_ntz, seq bigint""",
        key=("airport_icao",),
    ),
    "dim_airline": StarTable(
        "flights",
        "airline_icao string, airline_name string",
        key=("airline_icao",),
        derive=dimensions.airlines,
    ),
    "dim_aircraft": StarTable(
        "aircraft",
        """type_icao string, manufacturer string, family string, engine string, capacity int,
           range_km int""",
        key=("type_icao",),
    ),
    "dim_route": StarTable(
        "routes",
        """airline string, origin string, destination string, stops int, equipment string,
           distance_km double""",
        key=("airline", "origin", "destination"),
    ),
    "dim_fuel": StarTable(
        "fuel",
        "price_date date, region string, price_per_litre double, currency string",
        key=("price_date", "region"),
        derive=dimensions.fuel_prices,
    ),
    "fact_flights": StarTable(
        "flights",
        """flight_id string, callsign string, registration string, airline_icao string,
           departure_icao string, arrival_icao string, scheduled_departure timestamp_ntz,
           scheduled_arrival timestamp_ntz, actual_departure timestamp_ntz,
           actual_arrival timestamp_ntz, status string, delay_minutes double, cancelled boolean,
           data_source string, ingestion_date string, collected_at timestamp_ntz""",
        derive=facts.flights,
        by_day_of="collected_at",
    ),
    "fact_positions": StarTable(
        "positions",
        """icao24 string, callsign string, aircraft_type string, aircraft_class string,
           is_cargo boolean, is_military boolean, latitude double, longitude double,
           altitude double, velocity double, co2_kg_per_hour double, co2_estimated boolean,
           collected_at timestamp_ntz""",
        derive=facts.current_picture,
    ),
    "fact_emissions": StarTable(
        "emissions",
        """aircraft_type string, fuel_burn_liters_per_hour double, fuel_burn_kg_per_hour double,
           co2_kg_per_hour double, co2_tonnes_per_hour double""",
    ),
    "fact_notams": StarTable(
        "notams",
        """notam_id string, icao_location string, notam_type string, message string,
           qualification string, valid_from timestamp_ntz, valid_to timestamp_ntz,
           collected_at timestamp_ntz, seq bigint""",
    ),
    "weather": StarTable(
        "weather",
        """station_icao string, observed_at timestamp_ntz, temperature_c double, dewpoint_c double,
           humidity_pct double, wind_speed_ms double, wind_dir_deg double, gust_kt double,
           visibility_m double, pressure_hpa double, weather_condition string,
           flight_category string, raw_metar string, data_source string,
           collected_at timestamp_ntz, ingestion_date string, seq bigint""",
        by_day_of="observed_at",
    ),
}


def plan_table(
    spark: SparkSession,
    name: str,
    silver_tables: Mapping[str, DataFrame],
    now: TimestampLike,
) -> DataFrame:
    """Derive a table from Silver and conform it to its schema; empty if the source is missing."""
    spec = TABLES[name]
    if name == "dim_date":
        return dimensions.build_date_dimension(spark, now)
    if spec.source not in silver_tables:
        return create_empty_df(spark, spec.schema)
    df = silver_tables[spec.source]
    if name == "dim_route":
        df = dimensions.routes(df, plan_table(spark, "dim_airport", silver_tables, now))
    return conform_to_schema(spec.derive(df) if spec.derive else df, spec.schema)


def load_table(
    warehouse: Zone, name: str, df: DataFrame, metadata: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write one table: upsert a dimension by key (SCD Type 1), or overwrite a fact table."""
    target_table = warehouse.table(name)
    key = TABLES[name].key
    return (
        target_table.upsert(df, key, notes=metadata)
        if key
        else target_table.replace(df, metadata)
    )


def build_warehouse(
    silver_tables: Mapping[str, DataFrame],
    warehouse: Zone,
    now: TimestampLike,
    names: Iterable[str] = TABLES,
) -> dict[str, DataFrame]:
    """Load the named tables, all by default, and return them as stored."""
    spark = warehouse.spark
    return map_concurrently(
        spark,
        names,
        lambda name: load_table(
            warehouse, name, plan_table(spark, name, silver_tables, now)
        ),
    )


def refresh_warehouse(
    silver: Zone,
    warehouse: Zone,
    now: datetime | None = None,
    completed: Mapping[str, DataFrame] | None = None,
    names: Iterable[str] = TABLES,
) -> list[str]:
    """Refresh the warehouse incrementally from Silver and return the names of the tables written.

    Incremental fact tables reload only changed date partitions. Other tables are fully reloaded
    when a source has a new version. ``completed`` holds Silver tables enriched with extra columns.
    """
    sources = ChainMap(dict(completed or {}), silver)
    source_versions = silver.versions()

    def refresh_table(name: str) -> bool:
        spec = TABLES[name]
        target_version = warehouse.table(name).version()
        if spec.by_day_of and spec.source in source_versions:
            return _load_changed_days(silver, warehouse, name)
        dependencies = (
            (spec.source, "airports") if name == "dim_route" else (spec.source,)
        )
        metadata = {
            source: source_versions[source].number
            for source in dependencies
            if source in source_versions
        }
        if name == "dim_date":
            metadata = {"until": str(now and now.date())}
        if target_version and target_version.notes == metadata:
            return False
        load_table(
            warehouse, name, plan_table(warehouse.spark, name, sources, now), metadata
        )
        return True

    was_refreshed = map_concurrently(warehouse.spark, names, refresh_table)
    return sorted(name for name in was_refreshed if was_refreshed[name])


def _load_changed_days(silver: Zone, warehouse: Zone, name: str) -> bool:
    spec = TABLES[name]
    fact_table = warehouse.table(name, cluster_by=spec.by_day_of)
    previous_state = (version := fact_table.version()) and version.notes.get("days")
    changes = silver.table(spec.source).read_changes(previous_state or {})
    df = plan_table(warehouse.spark, name, {spec.source: changes.rows}, None)
    if previous_state is None:
        fact_table.replace(df, {"days": changes.state})
    elif changes.parts:
        fact_table.overwrite_dates(df, changes.parts, {"days": changes.state})
    return previous_state is None or bool(changes.parts)


def build_table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name, layer (inferred from the name prefix) and row count."""
    counts_df = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    name = F.col("table_name")
    layer_conditions = [
        (layer, name.startswith(f"{layer}_")) for layer in ("dim", "fact", "gold")
    ]
    return counts_df.select(
        name,
        first_matching_label(layer_conditions, otherwise="raw").alias("layer"),
        "row_count",
    )
