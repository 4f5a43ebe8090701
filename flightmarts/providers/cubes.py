"""Parsers for the statistics office's passenger counts, published as JSON-stat data cubes.

Cells are indexed from 0 in row-major order (the last dimension varies fastest). A cell's coordinate
on an axis is ``(cell // stride) % size``, where the stride is the product of all later axis sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.json_values import as_numeric, parse_object
from flightmarts.functions.text import full_match
from flightmarts.operators.dedup import keep_first
from flightmarts.providers.responses import filter_by_feeds
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table


def get_latest_monthly_passengers(payloads: DataFrame) -> DataFrame:
    """Return the latest fetched count per month and airport, excluding totals and missing values."""
    latest_first = [F.desc("fetched_at"), F.desc("payload_id"), F.desc("cell")]
    latest_df = keep_first(
        parse_passenger_cells(payloads), ["report_month", "airport_icao"], latest_first
    )
    return latest_df.drop("payload_id", "cell")


def parse_passenger_cells(payloads: DataFrame) -> DataFrame:
    """Return one row per cube cell that holds an airport's monthly passenger count."""
    parsed_cube = with_pushdown_barrier(
        parse_object("body", values=["id", "size", "dimension", "value"])
    )
    cubes = (
        filter_by_feeds(payloads, "cube")
        .withColumn("cube", parsed_cube)
        .withColumn("names", F.col("cube.id").try_cast("array<string>"))
        .withColumn("sizes", F.col("cube.size").try_cast("array<bigint>"))
        .withColumns(
            {
                "months": _build_axis_index("time"),
                "airports": _build_axis_index("rep_airp"),
            }
        )
        .withColumn("cell_count", _array_product(F.col("sizes")))
    )
    counts = F.col("cube.value").try_cast("map<string,variant>")
    airport_icao = F.upper(
        F.substring_index(_lookup_axis_code(F.col("airports")), "_", -1)
    )
    cells = (
        cubes.select("*", F.explode(counts).alias("cell_text", "count"))
        .withColumn("cell", F.col("cell_text").try_cast("bigint"))
        .where("cell >= 0 AND cell < cell_count")
        .select(
            _lookup_axis_code(F.col("months")).alias("report_month"),
            airport_icao.alias("airport_icao"),
            as_numeric("count").try_cast("bigint").alias("passengers"),
            F.col("collected_at").alias("fetched_at"),
            "payload_id",
            "cell",
        )
    )
    return cells.dropna().where(full_match("airport_icao", "[A-Z0-9]{4}"))


def store_benchmark(passengers: DataFrame, table: Table) -> DataFrame:
    """Overwrite the stored counts unless the input is empty, so an outage cannot erase them."""
    passengers = truncate_lineage(passengers)
    return (
        table.read(passengers.schema)
        if passengers.isEmpty()
        else table.replace(passengers)
    )


def _build_axis_index(dimension: str) -> Column:
    """Build a lookup struct of a dimension's size, stride and category codes, once per cube."""
    position = F.array_position("names", dimension).cast("int")
    category_index = F.try_variant_get(
        "cube.dimension", f"$.{dimension}.category.index", "variant"
    )
    code_to_coordinate = category_index.try_cast("map<string,bigint>")
    axis = F.struct(
        F.get("sizes", position - 1).alias("size"),
        _array_product(F.slice("sizes", position + 1, F.size("sizes"))).alias("stride"),
        category_index.try_cast("array<string>").alias("listed_codes"),
        F.map_keys(code_to_coordinate).alias("mapped_codes"),
        F.map_values(code_to_coordinate).alias("mapped_places"),
    )
    return F.when(position > 0, axis)


def _lookup_axis_code(axis: Column) -> Column:
    stride = F.when(axis["stride"] > 0, axis["stride"])
    coordinate = F.try_mod(F.call_function("div", F.col("cell"), stride), axis["size"])
    mapped_index = (F.array_position(axis["mapped_places"], coordinate) - 1).cast("int")
    return F.coalesce(
        F.get(axis["listed_codes"], coordinate.try_cast("int")),
        F.get(axis["mapped_codes"], mapped_index),
    )


def _array_product(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(1).cast("bigint"), F.try_multiply)
