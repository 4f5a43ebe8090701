"""Route network analytics: map data and graph reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import is_cancelled
from flightmarts.marts.network import AIRPORT_PAIR_KEY, aggregate_pair_traffic
from flightmarts.operators.graph import compute_reachability
from flightmarts.operators.ranking import rank_top_n
from flightmarts.storage.scratch import truncate_lineage

MAX_MAP_ARCS = 120


def build_route_network(
    routes: DataFrame,
    fact_flights: DataFrame,
    airports: DataFrame,
    max_arcs: int = MAX_MAP_ARCS,
) -> DataFrame:
    """Add traffic and coordinates to all published routes; ``arc_rank`` marks those to draw."""
    locations = airports.select("airport_icao", "latitude_deg", "longitude_deg")
    coordinates = [
        f"{endpoint}_{axis}" for endpoint in AIRPORT_PAIR_KEY for axis in ("lat", "lon")
    ]
    network = routes.join(
        aggregate_pair_traffic(fact_flights), AIRPORT_PAIR_KEY, "left"
    ).fillna(0, ["total_flights"])
    for endpoint in AIRPORT_PAIR_KEY:
        network = network.join(
            locations.toDF(endpoint, f"{endpoint}_lat", f"{endpoint}_lon"),
            endpoint,
            "left",
        )
    columns = [
        *AIRPORT_PAIR_KEY,
        "airline",
        "distance_km",
        "total_flights",
        "avg_delay_minutes",
        *coordinates,
    ]
    network = truncate_lineage(network.select(*columns)).withColumn(
        "route", F.struct(*AIRPORT_PAIR_KEY, "airline")
    )

    candidate_routes = network.where("total_flights > 0").dropna(subset=coordinates)
    sort_order = [
        F.desc("total_flights"),
        *AIRPORT_PAIR_KEY,
        F.asc_nulls_last("airline"),
    ]
    top_routes = rank_top_n(
        candidate_routes, max_arcs, sort_order, rank="arc_rank"
    ).select("route", "arc_rank")
    return network.join(top_routes, "route", "left").drop("route")


def network_reach(fact_flights: DataFrame) -> DataFrame:
    """Compute each airport's reachable airport count and shortest path lengths on flown routes."""
    edges = truncate_lineage(
        fact_flights.where(~is_cancelled().eqNullSafe(True))
        .selectExpr("departure_icao AS source", "arrival_icao AS target")
        .where("source != '' AND target != ''")
        .distinct()
    )
    out_degrees = edges.groupBy(F.col("source").alias("node")).count()
    return out_degrees.join(compute_reachability(edges), "node").select(
        F.col("node").alias("airport_icao"),
        F.col("count").alias("direct_destinations"),
        F.col("reachable").alias("reachable_airports"),
        F.try_divide("total_hops", "reachable").alias("avg_legs"),
        F.col("max_hops").alias("max_legs"),
    )
