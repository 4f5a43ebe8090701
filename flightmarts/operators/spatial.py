"""Spatial joins implemented as equi-joins on grid cells.

Sites have the columns ``site`` (a unique code), ``site_lat`` and ``site_lon``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.geo import EARTH_RADIUS_KM, great_circle_km

# Pad the search range slightly so that floating-point error never drops a candidate.
_MARGIN = 1 + 1e-9


def join_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    *,
    latitude: Column,
    longitude: Column,
    radius_km: Column,
    box_degrees: float,
    alias: str,
) -> DataFrame:
    """Add each point's nearest site as a (``distance_km``, ``site``) struct, or null if unmatched.

    A site qualifies if both coordinates differ by at most ``box_degrees`` and it lies strictly
    within the point's radius. Ties go to the smallest code. Candidate sites are collected per grid
    cell, so each point joins at most one row and no aggregation is needed after the join.
    """

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees / box_degrees)

    def explode_nearby_cells(name: str) -> Column:
        max_offset = box_degrees * _MARGIN
        return F.explode(
            F.sequence(
                to_cell_index(F.col(name) - max_offset),
                to_cell_index(F.col(name) + max_offset),
            )
        )

    # Deduplicate sites with equal coordinates, such as a default 0/0: only the smallest code can match.
    unique_sites_df = (
        sites_df.dropna()
        .groupBy("site_lat", "site_lon")
        .agg(F.min("site").alias("site"))
    )
    grid_df = (
        unique_sites_df.withColumn("_row", explode_nearby_cells("site_lat"))
        .withColumn("_column", explode_nearby_cells("site_lon"))
        .groupBy("_row", "_column")
        .agg(
            F.collect_list(F.struct("site", "site_lat", "site_lon")).alias(
                "_candidates"
            )
        )
    )
    lat = F.col("_lat")
    lon = F.col("_lon")
    radius = F.col("_radius")

    def is_in_bounding_box(site: Column) -> Column:
        offset = F.greatest(
            F.abs(site["site_lat"] - lat), F.abs(site["site_lon"] - lon)
        )
        return offset <= box_degrees

    def to_distance_struct(site: Column) -> Column:
        distance = great_circle_km(lat, lon, site["site_lat"], site["site_lon"])
        return F.struct(distance.alias("distance_km"), site["site"].alias("site"))

    query_points_df = points_df.withColumns(
        {"_lat": latitude, "_lon": longitude, "_radius": radius_km}
    )
    join_condition = [
        to_cell_index(lat) == F.col("_row"),
        to_cell_index(lon) == F.col("_column"),
        radius.isNotNull(),
    ]
    nearest_expr = F.array_min(
        F.transform(F.filter("_candidates", is_in_bounding_box), to_distance_struct)
    )
    nearest = F.col(alias)
    return (
        query_points_df.join(grid_df, join_condition, "left")
        .withColumn(alias, with_pushdown_barrier(nearest_expr))
        .select(
            *points_df.columns,
            F.when(nearest["distance_km"] < radius, nearest).alias(alias),
        )
    )


def find_neighbours_within(sites_df: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``site`` with every ``neighbour`` at most ``radius_km`` away, adding ``distance_km``.

    Sites are indexed in a 3D Cartesian grid, so the poles and antimeridian need no special handling,
    and each site is only compared with those in the surrounding 27 cells. Self-pairs are excluded.
    """
    chord_length = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * _MARGIN
    lat = F.radians("site_lat")
    lon = F.radians("site_lon")
    axes = {
        "_x": F.cos(lat) * F.cos(lon),
        "_y": F.cos(lat) * F.sin(lon),
        "_z": F.sin(lat),
    }
    indexed_df = sites_df.withColumns(
        {axis: F.floor(coord / chord_length) for axis, coord in axes.items()}
    )
    neighbours_df = indexed_df.withColumnsRenamed(
        {"site": "neighbour", "site_lat": "neighbour_lat", "site_lon": "neighbour_lon"}
    )
    for axis in axes:
        neighbours_df = neighbours_df.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = great_circle_km("site_lat", "site_lon", "neighbour_lat", "neighbour_lon")
    return (
        indexed_df.join(neighbours_df, list(axes))
        .select("site", "neighbour", distance.alias("distance_km"))
        .where(
            (F.col("site") != F.col("neighbour")) & (F.col("distance_km") <= radius_km)
        )
    )
