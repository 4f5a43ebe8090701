"""Parse flight reports from the tracking and schedule providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import clip_at_zero
from flightmarts.functions.json_values import as_numeric
from flightmarts.functions.text import (
    first_non_empty,
    lookup_label,
    non_empty,
    normalise_code,
    strip,
)
from flightmarts.functions.times import from_epoch_seconds, parse_timetable_time
from flightmarts.providers.responses import (
    iata_to_icao,
    explode_objects,
    filter_by_feeds,
)

MOVEMENT_FEEDS = ("movements", "departures", "arrivals")
MOVEMENT_FIELDS = ("icao24", "callsign", "estDepartureAirport", "estArrivalAirport")
CONTACT_FIELDS = ("firstSeen", "lastSeen")

SCHEDULE_FEED = "schedules"
DELAY_FIELDS = ("arr_delayed", "dep_delayed", "delayed")
SCHEDULE_FIELDS = (
    *"flight_icao flight_iata dep_icao arr_icao arr_iata status".split(),
    *"dep_time_utc arr_time_utc dep_time arr_time dep_actual_utc arr_actual_utc".split(),
)

# Maps the schedule provider's statuses to canonical ones; unmapped values default to "scheduled".
SCHEDULE_STATUSES = {
    "landed": "landed",
    "cancelled": "cancelled",
    "diverted": "diverted",
    "active": "en-route",
}


def parse_movement_reports(payloads: DataFrame) -> DataFrame:
    """Parse tracked movements. The delay is null because this provider has no schedule data."""

    def contact_epoch(field: str) -> Column:
        epoch_seconds = as_numeric(f"item.{field}").try_cast("bigint")
        return F.when(epoch_seconds != 0, epoch_seconds)

    def resolve_airport(field: str, airport_feed: str) -> Column:
        estimated = F.col(f"item.{field}")
        estimated_or_requested = F.coalesce(non_empty(estimated), "subject")
        return F.when(F.col("feed") == airport_feed, estimated_or_requested).otherwise(
            estimated
        )

    icao24 = F.col("item.icao24")
    arrival_icao = resolve_airport("estArrivalAirport", "arrivals")
    first_contact = F.coalesce(
        contact_epoch("firstSeen"), contact_epoch("lastSeen"), F.lit(0)
    )
    responses = filter_by_feeds(payloads, *MOVEMENT_FEEDS)
    movements = explode_objects(responses, None, MOVEMENT_FIELDS, CONTACT_FIELDS)
    return movements.where(icao24 != "").select(
        "payload_id",
        "item_no",
        F.concat_ws("_", icao24, first_contact.cast("string")).alias("flight_id"),
        F.upper(icao24).alias("icao24"),
        F.coalesce(strip("item.callsign"), F.lit("")).alias("callsign"),
        resolve_airport("estDepartureAirport", "departures").alias("departure_icao"),
        arrival_icao.alias("arrival_icao"),
        from_epoch_seconds(contact_epoch("firstSeen")).alias("actual_departure"),
        from_epoch_seconds(contact_epoch("lastSeen")).alias("actual_arrival"),
        F.when(arrival_icao != "", "landed").otherwise("en-route").alias("status"),
        F.lit(None).cast("double").alias("delay_minutes"),
        F.lit("movement").alias("data_source"),
        "collected_at",
    )


def parse_schedule_reports(payloads: DataFrame, airports: DataFrame) -> DataFrame:
    """Parse schedule entries that have a callsign and resolve their arrival ICAO code."""

    def coalesce_fields(*fields: str) -> Column:
        return first_non_empty(*(f"item.{field}" for field in fields))

    delays = (as_numeric(f"item.{field}") for field in DELAY_FIELDS)
    status = lookup_label(F.lower(strip("item.status")), SCHEDULE_STATUSES)
    responses = filter_by_feeds(payloads, SCHEDULE_FEED)
    entries = explode_objects(
        responses, "response", SCHEDULE_FIELDS, DELAY_FIELDS
    ).select(
        "payload_id",
        "item_no",
        strip(coalesce_fields("flight_icao", "flight_iata")).alias("callsign"),
        F.upper(F.coalesce(coalesce_fields("dep_icao"), non_empty("subject"))).alias(
            "departure_icao"
        ),
        F.upper(coalesce_fields("arr_icao")).alias("arrival_icao"),
        normalise_code("item.arr_iata").alias("iata"),
        parse_timetable_time(coalesce_fields("dep_time_utc", "dep_time")).alias(
            "scheduled_departure"
        ),
        parse_timetable_time(coalesce_fields("arr_time_utc", "arr_time")).alias(
            "scheduled_arrival"
        ),
        parse_timetable_time(coalesce_fields("dep_actual_utc")).alias(
            "actual_departure"
        ),
        parse_timetable_time(coalesce_fields("arr_actual_utc")).alias("actual_arrival"),
        F.coalesce(status, F.lit("scheduled")).alias("status"),
        clip_at_zero(F.greatest(*delays)).alias("delay_minutes"),
        "collected_at",
    )
    scheduled_time = F.coalesce("scheduled_departure", "collected_at").cast("string")
    scheduled_minute = F.translate(F.substring(scheduled_time, 1, 16), " -:", "T")
    airline_icao = F.when(F.length("callsign") >= 3, F.substring("callsign", 1, 3))
    return (
        entries.where(F.col("callsign") != "")
        .join(iata_to_icao(airports, normalise_code("iata_code")), "iata", "left")
        .select(
            "payload_id",
            "item_no",
            F.concat_ws("_", F.lit("schedule"), "callsign", scheduled_minute).alias(
                "flight_id"
            ),
            "callsign",
            airline_icao.alias("airline_icao"),
            "departure_icao",
            F.coalesce("arrival_icao", "icao").alias("arrival_icao"),
            "scheduled_departure",
            "scheduled_arrival",
            "actual_departure",
            "actual_arrival",
            "status",
            "delay_minutes",
            (F.col("status") == "cancelled").alias("cancelled"),
            F.lit("schedule").alias("data_source"),
            "collected_at",
        )
    )
