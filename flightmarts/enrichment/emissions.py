"""Estimate fuel flow and CO2 emissions per aircraft type and per position report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.numbers import finite_or_null, round_half_up

FUEL_KG_PER_LITRE = 0.8
KG_CO2_PER_KG_FUEL = 2.52

# Default for types with no performance data, based on a typical narrow-body airliner.
FALLBACK_FUEL_KG_PER_HOUR = 2000.0

# Type codes used by transponders on ground vehicles and towers.
NON_FLYING_TYPES = ("GND", "GRND", "TWR", "TOWER")

# Axes of a type's fuel-flow grid in row-major order. Each entry holds the telemetry column, its
# bands and the default for missing values (level cruise).
FLOW_GRID_AXES = (
    ("vertical_rate", (-1500, 0, 1500), 0),
    ("altitude", tuple(range(0, 40_001, 5_000)), 40_000),
    ("velocity", (150, 250, 350, 450), 450),
)


def emission_factors(aircraft_types: DataFrame) -> DataFrame:
    """Compute hourly fuel mass and CO2 emissions for each type with a known burn rate."""
    fuel_litres = F.col("fuel_burn_liters_per_hour")
    fuel_kg = fuel_litres * FUEL_KG_PER_LITRE
    co2_kg = fuel_kg * KG_CO2_PER_KG_FUEL
    return aircraft_types.where(finite_or_null(fuel_litres).isNotNull()).select(
        F.col("type_code").alias("aircraft_type"),
        fuel_litres,
        round_half_up(fuel_kg, 1).alias("fuel_burn_kg_per_hour"),
        round_half_up(co2_kg, 1).alias("co2_kg_per_hour"),
        round_half_up(co2_kg / 1000, 3).alias("co2_tonnes_per_hour"),
    )


def add_fuel_rates(co2_rates: DataFrame) -> DataFrame:
    """Derive the remaining ``emission_factors`` rate columns from ``co2_kg_per_hour``."""
    co2_kg = finite_or_null("co2_kg_per_hour")
    fuel_kg = co2_kg / KG_CO2_PER_KG_FUEL
    return co2_rates.withColumns(
        {
            "fuel_burn_liters_per_hour": round_half_up(fuel_kg / FUEL_KG_PER_LITRE, 1),
            "fuel_burn_kg_per_hour": round_half_up(fuel_kg, 1),
            "co2_tonnes_per_hour": round_half_up(co2_kg / 1000, 3),
        }
    )


def estimate_emissions(reports: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Add fuel and CO2 rates using the best data available for each report's aircraft type.

    Prefer the type's ground flow or fuel-flow grid, then its average burn rate, then the default
    for a typical airliner. ``co2_estimated`` is true only when that default is used.
    """
    performance = aircraft_types.select(
        F.col("type_code").alias("_type_code"),
        finite_or_null("ground_flow").alias("_ground_flow"),
        F.col("flow_grid").alias("_flow_grid"),
        (finite_or_null("fuel_burn_liters_per_hour") * FUEL_KG_PER_LITRE).alias(
            "_average_flow"
        ),
    )
    has_telemetry = F.coalesce(
        finite_or_null("altitude"), finite_or_null("velocity")
    ).isNotNull()
    current_flow = (
        F.when(F.col("_type").isin(*NON_FLYING_TYPES), 0.0)
        .when(F.col("on_ground"), F.col("_ground_flow"))
        .when(has_telemetry, finite_or_null(F.get("_flow_grid", F.col("_grid_place"))))
    )
    fuel_kg = F.round(F.coalesce("_flow", F.lit(FALLBACK_FUEL_KG_PER_HOUR)), 1)
    co2_kg = F.round(F.col("fuel_burn_kg_per_hour") * KG_CO2_PER_KG_FUEL, 1)
    return (
        reports.withColumns(
            {"_type": F.upper("aircraft_type"), "_grid_place": _grid_place()}
        )
        .join(performance, F.col("_type") == F.col("_type_code"), "left")
        .withColumn("_flow", F.coalesce(current_flow, "_average_flow"))
        .withColumn("fuel_burn_kg_per_hour", fuel_kg)
        .select(
            *reports.columns,
            "fuel_burn_kg_per_hour",
            co2_kg.alias("co2_kg_per_hour"),
            F.col("_flow").isNull().alias("co2_estimated"),
        )
    )


def _grid_place() -> Column:
    flat_index = F.lit(0)
    for column, bands, default in FLOW_GRID_AXES:
        flat_index = flat_index * len(bands) + _nearest_band_index(
            F.coalesce(finite_or_null(column), F.lit(default)), bands
        )
    return flat_index


def _nearest_band_index(value: Column, bands: Sequence[int]) -> Column:
    """Return the index of the nearest band, rounding ties down. Bands must be evenly spaced."""
    step = bands[1] - bands[0]
    clamped = F.least(F.greatest(value, F.lit(bands[0])), F.lit(bands[-1]))
    return F.ceil((clamped - (bands[0] + step / 2)) / step).cast("int")
