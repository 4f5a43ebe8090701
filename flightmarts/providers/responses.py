"""Shared helpers for filtering, parsing and exploding provider responses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.json_values import (
    allow_duplicate_json_keys,
    as_struct_array,
    parse_object,
    parse_value,
)

ENVELOPE_COLUMNS = ("payload_id", "feed", "subject", "collected_at")


def filter_by_feeds(payloads: DataFrame, *feeds: str) -> DataFrame:
    """Filter responses to the given feeds and allow duplicate JSON keys when parsing them."""
    return allow_duplicate_json_keys(payloads).where(F.col("feed").isin(*feeds))


def parse_body(field: str | None = None) -> Column:
    """Parse the body, or one top-level field, as a variant; null if the body is malformed."""
    return parse_object("body", values=[field])[field] if field else parse_value("body")


def explode_items(responses: DataFrame, items: Column) -> DataFrame:
    """Explode an array into one row per ``item``, with its zero-based index in ``item_no``."""
    return responses.select(
        *ENVELOPE_COLUMNS, F.posexplode(items).alias("item_no", "item")
    )


def explode_objects(
    responses: DataFrame,
    array_field: str | None,
    text_fields: Iterable[str],
    value_fields: Iterable[str] = (),
) -> DataFrame:
    """Explode the array of JSON objects in ``array_field``, or at the body's root if None."""
    return explode_items(
        responses, as_struct_array(parse_body(array_field), text_fields, value_fields)
    )


def iata_to_icao(airports: DataFrame, iata_code: Column) -> DataFrame:
    """Build an (``iata``, ``icao``) lookup. A shared IATA code maps to the lowest ICAO code."""
    code_pairs = airports.select(iata_code.alias("iata"), "airport_icao").where(
        F.col("iata") != ""
    )
    return code_pairs.groupBy("iata").agg(F.min("airport_icao").alias("icao"))
