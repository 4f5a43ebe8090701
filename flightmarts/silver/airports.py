"""Silver tables for airport snapshots and their runways, frequencies, navaids and stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.geo import is_valid_coordinate
from flightmarts.functions.numbers import finite_or_null
from flightmarts.functions.text import first_non_empty, full_match, non_empty
from flightmarts.operators.dedup import latest_first_order
from flightmarts.silver.dataset import Dataset


def with_airport_code(df: DataFrame) -> DataFrame:
    """Add ``airport_icao`` from ``icao`` or ``ident``, dropping records that have neither."""
    with_code_df = df.withColumn("airport_icao", first_non_empty("icao", "ident"))
    return with_code_df.where(F.col("airport_icao").isNotNull())


def filter_valid_coordinates(airports_df: DataFrame) -> DataFrame:
    """Return the Silver airports with non-null, in-range coordinates."""
    return airports_df.where(is_valid_coordinate("latitude_deg", "longitude_deg"))


class Airports(Dataset):
    """One current record per airport. Lightweight records use alternate names for some columns."""

    name = "airports"
    keys = ("airport_icao",)

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return with_airport_code(valid_df).select(
            "airport_icao",
            "airport_name",
            "airport_type",
            finite_or_null(F.coalesce("latitude_deg", "latitude")).alias(
                "latitude_deg"
            ),
            finite_or_null(F.coalesce("longitude_deg", "longitude")).alias(
                "longitude_deg"
            ),
            "elevation_ft",
            F.coalesce(non_empty("iso_country"), "country").alias("iso_country"),
            F.coalesce(non_empty("municipality"), "city").alias("municipality"),
            F.coalesce(non_empty("iata_code"), "iata").alias("iata_code"),
            "scheduled_service",
            "collected_at",
            "seq",
        )


class AirportEquipment(Dataset):
    """An exploded array column, deduplicated by ``id``. Shared equipment keeps only one airport."""

    keys = ("id",)

    def __init__(self, name: str, list_column: str):
        self.name = name
        self._list_column = list_column

    def clean(self, valid_df: DataFrame) -> DataFrame:
        exploded_df = with_airport_code(valid_df).select(
            "airport_icao",
            F.posexplode(self._list_column).alias("list_place", "element"),
            "collected_at",
            "seq",
        )
        return exploded_df.where("element IS NOT NULL").select(
            "airport_icao", "element.*", "list_place", "collected_at", "seq"
        )

    def prefer(self) -> list[Column]:
        return [*latest_first_order(), F.desc("list_place")]


class AirportStations(Dataset):
    """The weather stations that have served each airport."""

    name = "stations"
    keys = ("airport_icao", "station_key")

    def clean(self, valid_df: DataFrame) -> DataFrame:
        stations_df = with_airport_code(valid_df).where("station IS NOT NULL")
        station_key = F.coalesce("station.icao_code", F.lit("")).alias("station_key")
        return stations_df.select(
            "airport_icao", station_key, "station.*", "collected_at", "seq"
        )


AIRPORT_CHILDREN = (
    AirportEquipment("runways", "runways"),
    AirportEquipment("frequencies", "freqs"),
    AirportEquipment("navaids", "navaids"),
    AirportStations(),
)


def normalize_child_table(name: str, df: DataFrame) -> DataFrame:
    """Project a child table onto the schema shared by all four: key, detail and measure."""
    key = F.col("id").cast("string")
    length = F.when(full_match("length_ft", "[0-9]+"), F.col("length_ft"))
    key, detail, measure = {
        "runways": (key, "surface", length),
        "frequencies": (key, "kind", F.col("frequency_mhz")),
        "navaids": (key, "kind", F.col("frequency_khz")),
        "stations": (
            F.concat_ws(":", "airport_icao", "station_key"),
            "icao_code",
            F.col("distance_km"),
        ),
    }[name]
    return df.select(
        F.lit(name).alias("child_table"),
        key.alias("child_key"),
        "airport_icao",
        F.col(detail).alias("detail"),
        measure.cast("double").alias("measure"),
    )
