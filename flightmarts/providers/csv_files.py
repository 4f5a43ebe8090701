"""Parsers for downloaded airport and route lists: headerless CSV with ``\\N`` as the null marker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.csv_lines import get_field, split_fields, split_lines
from flightmarts.functions.numbers import parse_plain_decimal, small_count
from flightmarts.functions.text import lookup_label, normalise_code, strip
from flightmarts.providers.responses import iata_to_icao, explode_items, filter_by_feeds
from flightmarts.sources.code_lists import CodeLists

AIRPORT_FIELD_COUNT = 14
ROUTE_FIELD_COUNT = 9
NULL_MARKER = "\\N"


def is_in_region(airport_code: Column, code_lists: CodeLists) -> Column:
    """Return whether an airport code starts with a home region prefix."""
    return F.substring(airport_code, 1, 2).isin(code_lists.codes("region_prefix"))


def lookup_country(airport_code: Column, code_lists: CodeLists) -> Column:
    """Return the country for an airport code's prefix, or null outside the home region."""
    return lookup_label(
        F.substring(airport_code, 1, 2), code_lists.meanings("region_prefix")
    )


def airport_list(payloads: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Parse airports in the home region, deriving the country from the ICAO code."""
    icao = get_field("fields", 6)
    iata = get_field("fields", 5)
    lines = _lines(payloads, "airports_csv", AIRPORT_FIELD_COUNT)
    return lines.where(is_in_region(icao, code_lists)).select(
        "payload_id",
        "line_no",
        icao.alias("airport_icao"),
        F.when(iata != NULL_MARKER, iata).alias("iata_code"),
        get_field("fields", 2).alias("airport_name"),
        get_field("fields", 3).alias("city"),
        lookup_country(icao, code_lists).alias("iso_country"),
        parse_plain_decimal(get_field("fields", 7)).alias("latitude"),
        parse_plain_decimal(get_field("fields", 8)).alias("longitude"),
        parse_plain_decimal(get_field("fields", 9))
        .try_cast("bigint")
        .alias("altitude_ft"),
        "collected_at",
    )


def route_list(payloads: DataFrame, airports: DataFrame) -> DataFrame:
    """Parse routes with at least one known airport, mapping IATA codes to ICAO where possible."""
    routes = _lines(payloads, "routes_csv", ROUTE_FIELD_COUNT).select(
        "payload_id",
        "line_no",
        strip(get_field("fields", 1)).alias("airline"),
        normalise_code(get_field("fields", 3)).alias("origin"),
        normalise_code(get_field("fields", 5)).alias("destination"),
        F.coalesce(small_count(strip(get_field("fields", 8))), F.lit(0)).alias("stops"),
        strip(get_field("fields", 9)).alias("equipment"),
        "collected_at",
    )
    lookup_df = _build_code_lookup(airports)
    resolved_df = routes
    for endpoint in ("origin", "destination"):
        resolved_df = resolved_df.join(
            lookup_df.toDF(endpoint, f"known_{endpoint}"), endpoint, "left"
        ).withColumn(endpoint, F.coalesce(f"known_{endpoint}", endpoint))
    match_count = F.expr(
        "int(known_origin IS NOT NULL) + int(known_destination IS NOT NULL)"
    )
    return resolved_df.select(*routes.columns, match_count.alias("known_ends")).where(
        "known_ends > 0"
    )


def _lines(payloads: DataFrame, feed: str, min_fields: int) -> DataFrame:
    """Parse a feed's CSV lines. Short and blank lines are dropped but count towards ``line_no``."""
    lines = explode_items(filter_by_feeds(payloads, feed), split_lines("body")).select(
        "payload_id",
        (F.col("item_no") + 1).alias("line_no"),
        with_pushdown_barrier(split_fields("item")).alias("fields"),
        "collected_at",
    )
    return lines.where(F.size("fields") >= min_fields)


def _build_code_lookup(airports: DataFrame) -> DataFrame:
    """Map each known IATA or ICAO code to its airport's ICAO code; IATA matches take precedence."""
    by_iata = iata_to_icao(airports, F.upper("iata_code")).selectExpr(
        "iata AS code", "icao"
    )
    by_icao = airports.selectExpr("airport_icao AS code", "string(NULL) AS icao")
    return (
        by_iata.unionByName(by_icao)
        .groupBy("code")
        .agg(F.coalesce(F.min("icao"), "code"))
    )
