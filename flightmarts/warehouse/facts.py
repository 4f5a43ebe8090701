"""Fact tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.text import non_empty
from flightmarts.functions.times import to_utc_date, hours

STATUSES = ("landed", "scheduled", "cancelled", "diverted", "active", "en-route")

SNAPSHOT_WINDOW_HOURS = 1
SNAPSHOT_MAX_ROWS = 5_000


def flights(silver_flights: DataFrame) -> DataFrame:
    """Null out unrecognised flight statuses and fill missing airline codes from callsigns.

    The tracking provider has no schedule data, so its delays are placeholders and are set to
    null. Flights are not deduplicated across providers.
    """
    callsign_prefix = non_empty(F.substring(F.upper(F.trim("callsign")), 1, 3))
    is_movement_source = F.col("data_source").eqNullSafe("movement")
    return silver_flights.withColumns(
        {
            "airline_icao": F.coalesce("airline_icao", callsign_prefix),
            "status": F.when(F.col("status").isin(*STATUSES), F.col("status")),
            "delay_minutes": F.when(~is_movement_source, F.col("delay_minutes")),
            "ingestion_date": F.coalesce(
                "ingestion_date", to_utc_date("collected_at").cast("string")
            ),
        }
    )


def filter_last_hour(positions_df: DataFrame) -> DataFrame:
    """Keep positions within an hour of the latest ``collected_at``, ignoring wall-clock time."""
    cutoff = positions_df.agg(
        F.max("collected_at") - hours(SNAPSHOT_WINDOW_HOURS)
    ).scalar()
    return positions_df.where(F.col("collected_at") >= cutoff)


def current_picture(
    silver_positions: DataFrame, size: int = SNAPSHOT_MAX_ROWS
) -> DataFrame:
    """Return the last hour's most recent positions, limited to ``size`` rows for map display."""
    return (
        filter_last_hour(silver_positions)
        .orderBy(F.desc("collected_at"), "icao24")
        .limit(size)
    )
