"""Current airspace metrics by operational aircraft class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.numbers import round_half_up


def class_mix(fact_positions: DataFrame) -> DataFrame:
    """Aggregate count, altitude, speed and CO2 rate by class, including fallback estimates."""
    return fact_positions.groupBy("aircraft_class").agg(
        F.count("*").alias("aircraft"),
        round_half_up(F.avg("altitude"), 0).alias("avg_altitude_ft"),
        round_half_up(F.avg("velocity"), 0).alias("avg_ground_speed_kt"),
        F.sum("co2_kg_per_hour").alias("total_co2_kg_per_hour"),
        F.avg("co2_kg_per_hour").alias("avg_co2_kg_per_hour"),
        F.count_if("is_cargo").alias("cargo_aircraft"),
        F.count_if("is_military").alias("military_aircraft"),
    )
