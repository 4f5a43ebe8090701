"""Route performance and fleet utilization marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.numbers import round_half_up
from flightmarts.marts.tallies import mean, on_time_rate, with_measures

AIRPORT_PAIR_KEY = ["origin", "destination"]


def aggregate_pair_traffic(fact_flights: DataFrame) -> DataFrame:
    """Aggregate flight count, unrounded mean delay and on-time rate by origin and destination.

    Several airlines can publish the same pair, so aggregate before joining routes to avoid fan-out.
    """
    return (
        with_measures(fact_flights)
        .groupBy(
            F.col("departure_icao").alias("origin"),
            F.col("arrival_icao").alias("destination"),
        )
        .agg(
            F.sum("flights").alias("total_flights"),
            mean("delay").alias("avg_delay_minutes"),
            on_time_rate(),
        )
    )


def route_performance(routes: DataFrame, fact_flights: DataFrame) -> DataFrame:
    """Return metrics for each published route that was flown, counting flights by any airline."""
    return routes.join(aggregate_pair_traffic(fact_flights), AIRPORT_PAIR_KEY).select(
        *AIRPORT_PAIR_KEY,
        "airline",
        "total_flights",
        round_half_up("avg_delay_minutes", 2).alias("avg_delay_minutes"),
        "on_time_rate",
        F.col("distance_km").alias("avg_distance_km"),
    )


def aircraft_utilization(
    fleet: DataFrame, routes: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Return route metrics and emission rates for each aircraft type.

    A route counts only if the type is its sole listed equipment.
    """
    route_metrics = routes.groupBy(F.col("equipment").alias("type_icao")).agg(
        F.count("*").alias("routes_served"),
        F.count_distinct(*AIRPORT_PAIR_KEY).alias("airport_pairs"),
        F.avg("distance_km").alias("avg_route_distance_km"),
    )
    emission_rates = emissions.selectExpr(
        "aircraft_type AS type_icao", "co2_kg_per_hour", "fuel_burn_liters_per_hour"
    )
    return (
        fleet.join(route_metrics, "type_icao", "left")
        .join(emission_rates, "type_icao", "left")
        .fillna(0, ["routes_served", "airport_pairs"])
    )
