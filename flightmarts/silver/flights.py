"""Flight reports, deduplicated to one report per provider and flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import clip_at_zero
from flightmarts.functions.numbers import finite_or_null
from flightmarts.functions.text import strip
from flightmarts.functions.times import parse_utc
from flightmarts.operators.dedup import latest_first_order
from flightmarts.silver.dataset import Dataset

TIME_COLUMNS = (
    "scheduled_departure",
    "scheduled_arrival",
    "actual_departure",
    "actual_arrival",
)

# Alternate provider spellings that are normalized to the status "en-route".
EN_ROUTE_SPELLINGS = ("en_route", "enroute", "en route")


class Flights(Dataset):
    """One row per ``flight_id``. A flight with only a departure or arrival airport is valid.

    ``fill_unknown_delay`` replaces unknown delays with 0 for consumers that cannot handle nulls.
    It biases average delays downward, so it is disabled by default.
    """

    name = "flights"
    keys = ("flight_id",)
    quarantine_reason = "missing or invalid flight/departure/arrival keys"
    cluster_by = "collected_at"

    def __init__(self, fill_unknown_delay: bool = False):
        self._fill_unknown_delay = fill_unknown_delay

    def is_valid(self) -> Column:
        departure = F.col("departure_icao")
        arrival = F.col("arrival_icao")
        has_any_airport = (departure != "") | (arrival != "")
        return (
            (F.col("flight_id") != "")
            & has_any_airport
            & ~departure.eqNullSafe(arrival)
        )

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            "flight_id",
            "callsign",
            "registration",
            "airline_icao",
            "airline_name",
            "departure_icao",
            "departure_iata",
            "arrival_icao",
            "arrival_iata",
            *TIME_COLUMNS,
            "status",
            "delay_minutes",
            "cancelled",
            "data_source",
            "collected_at",
            "ingestion_date",
            "seq",
        )

    def prefer(self) -> list[Column]:
        """Rank reports that have both airports first, then order by recency."""
        is_missing_airport = (
            F.col("departure_icao").isNull() | F.col("arrival_icao").isNull()
        )
        return [is_missing_airport.asc(), *latest_first_order()]

    def complete(self, deduped_df: DataFrame) -> DataFrame:
        status = F.lower(strip("status"))
        delay = clip_at_zero(finite_or_null("delay_minutes"))
        if self._fill_unknown_delay:
            delay = F.coalesce(delay, F.lit(0.0))
        return deduped_df.withColumns(
            {
                **{name: parse_utc(name) for name in TIME_COLUMNS},
                "status": F.when(
                    status.isin(*EN_ROUTE_SPELLINGS), "en-route"
                ).otherwise(status),
                "delay_minutes": delay,
                "cancelled": F.coalesce("cancelled", F.lit(False)),
            }
        )
