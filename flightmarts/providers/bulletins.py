"""Parsers for low-frequency feeds: terminal forecasts (TAFs), NOTAMs and fuel prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.json_values import as_array, as_numeric, as_struct_array
from flightmarts.functions.text import first_non_empty
from flightmarts.functions.times import to_utc_date
from flightmarts.providers.responses import (
    parse_body,
    explode_items,
    explode_objects,
    filter_by_feeds,
)

TAF_TEXTS = ("icaoId", "issueTime", "rawTAF")
TAF_NUMBERS = ("validTimeFrom", "validTimeTo")

# Candidate source fields for each NOTAM column; the feed's field names have changed over time.
NOTICE_FIELDS = {
    "notam_id": ("id", "notamId", "number"),
    "message": ("text", "message"),
    "qualification": ("qualification",),
    "valid_from": ("validFrom", "startDate"),
    "valid_to": ("validTo", "endDate"),
}

FUEL_TEXTS = ("date", "region", "currency")
FUEL_NUMBERS = ("price_per_litre", "price")
DEFAULT_FUEL_REGION = "EU"
DEFAULT_CURRENCY = "EUR"


def terminal_forecasts(payloads: DataFrame) -> DataFrame:
    """Parse the ``taf`` feed into the bus schema for terminal forecasts."""
    forecasts = explode_objects(
        filter_by_feeds(payloads, "taf"), None, TAF_TEXTS, TAF_NUMBERS
    )
    return forecasts.where(F.col("item.icaoId") != "").select(
        "payload_id",
        "item_no",
        F.col("item.icaoId").alias("station_icao"),
        F.col("item.issueTime").alias("issue_time"),
        as_numeric("item.validTimeFrom").try_cast("bigint").alias("valid_from"),
        as_numeric("item.validTimeTo").try_cast("bigint").alias("valid_to"),
        F.col("item.rawTAF").alias("raw_taf"),
        "collected_at",
    )


def notices(payloads: DataFrame) -> DataFrame:
    """Parse ``notams`` payloads (array or single object) into reports for the ``subject`` location."""
    fields = [field for aliases in NOTICE_FIELDS.values() for field in aliases]
    responses = filter_by_feeds(payloads, "notams").withColumn(
        "document", with_pushdown_barrier(parse_body())
    )
    notice_array = F.coalesce(as_array("document"), F.array("document"))
    reports = explode_items(responses, as_struct_array(notice_array, fields)).select(
        "payload_id",
        "item_no",
        F.col("subject").alias("icao_location"),
        *(
            first_non_empty(*(f"item.{field}" for field in aliases)).alias(column)
            for column, aliases in NOTICE_FIELDS.items()
        ),
        "collected_at",
    )
    return reports.where(F.col("notam_id").isNotNull())


def fuel_quotes(payloads: DataFrame) -> DataFrame:
    """Parse the ``fuel`` feed into its bus schema. Missing dates default to the collection date."""
    price_date = first_non_empty(
        "item.date", to_utc_date("collected_at").cast("string")
    )
    price = F.coalesce(as_numeric("item.price_per_litre"), as_numeric("item.price"))
    quotes = explode_objects(
        filter_by_feeds(payloads, "fuel"), "data", FUEL_TEXTS, FUEL_NUMBERS
    )
    return quotes.where("item IS NOT NULL").select(
        "payload_id",
        "item_no",
        price_date.alias("price_date"),
        F.coalesce("item.region", F.lit(DEFAULT_FUEL_REGION)).alias("region"),
        F.coalesce("item.currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        price.alias("price_per_litre"),
        "collected_at",
    )
