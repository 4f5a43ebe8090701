"""Auxiliary message bus datasets, each with its own required fields and key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.json_values import as_numeric, as_text, has_value
from flightmarts.silver.dataset import Dataset
from flightmarts.sources.bus import record_fields, with_record
from flightmarts.sources.schemas import BUS_RECORD_SCHEMAS


class SideSource(Dataset):
    """The latest valid message per ``record_id``, with its raw payload and typed fields.

    The ID is prefixed with the dataset name to prevent key collisions across datasets.
    """

    keys = ("record_id",)

    def __init__(
        self, name: str, required: tuple[str, ...], key_fields: tuple[str, ...]
    ):
        self.name = name
        self.quarantine_reason = f"missing {' or '.join(required)}"
        self._required = required
        self._identified_by = key_fields

    def parse(self, raw_df: DataFrame) -> DataFrame:
        return with_record(raw_df, BUS_RECORD_SCHEMAS[self.name])

    def is_valid(self) -> Column:
        return F.least(
            *(has_value(f"record.{name}") for name in self._required), F.lit(True)
        )

    def clean(self, valid_df: DataFrame) -> DataFrame:
        key_cols = (
            F.coalesce(as_text(f"record.{name}"), F.lit(""))
            for name in self._identified_by
        )
        return valid_df.select(
            F.concat_ws(":", F.lit(self.name), *key_cols).alias("record_id"),
            *record_fields(BUS_RECORD_SCHEMAS[self.name]),
            "payload",
            "collected_at",
            "seq",
        )


class _Fleet(SideSource):
    """Aircraft types. Rows with capacity <= 0 are valid but unused: dropped, not quarantined."""

    def clean(self, valid_df: DataFrame) -> DataFrame:
        has_no_seats = as_numeric("record.capacity") <= 0
        return super().clean(valid_df.where(~has_no_seats.eqNullSafe(True)))


class _RouteMessages(SideSource):
    """Route records. Origin and destination must be non-null and different."""

    def __init__(self):
        super().__init__(
            "routes", ("origin", "destination"), ("airline", "origin", "destination")
        )
        self.quarantine_reason = "missing origin/destination or same origin/dest"

    def is_valid(self) -> Column:
        return as_text("record.origin") != as_text("record.destination")


SIDE_SOURCES = {
    source.name: source
    for source in (
        SideSource(
            "weather_taf", ("station_icao", "raw_taf"), ("station_icao", "issue_time")
        ),
        SideSource(
            "holidays",
            ("country", "holiday_date", "holiday_name"),
            ("country", "holiday_date"),
        ),
        SideSource("fuel", ("price_date", "price_per_litre"), ("price_date", "region")),
        _Fleet("aircraft", ("type_icao", "manufacturer", "capacity"), ("type_icao",)),
        _RouteMessages(),
        SideSource(
            "emissions", ("aircraft_type", "co2_kg_per_hour"), ("aircraft_type",)
        ),
    )
}
